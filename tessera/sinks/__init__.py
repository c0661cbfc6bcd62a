"""Writers: CSV exports and validated appends to tables."""
