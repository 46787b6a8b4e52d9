"""Table I/O: declared schemas, validated reads and idempotent writes."""
