"""Models trained on cleaned events. All predictions are out-of-sample to avoid target leakage."""
