"""Spark jobs for product usage reporting and analytics on raw clickstream logs."""

from clickledger.settings import DEFAULTS, Settings, SizeOverride

__all__ = ["DEFAULTS", "Settings", "SizeOverride"]
