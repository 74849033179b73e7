"""Data quality checks for missing, duplicate, changed or inconsistent records, files and tables."""
