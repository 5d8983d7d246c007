"""Idempotent sinks: Parquet tables and custom row writers."""
