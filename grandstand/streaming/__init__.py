"""Structured Streaming jobs. Each takes a streaming input and resumes from its checkpoint."""
