"""Type validation, auditing and repair of source data."""
