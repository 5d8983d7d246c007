"""Data sources: Parquet tables, message logs, exported files and synthetic load."""
