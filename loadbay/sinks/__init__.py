"""Writers with atomic, exactly-once output."""
