"""Batch jobs that write tables. Each job is idempotent, so it is safe to rerun."""
