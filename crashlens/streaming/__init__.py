"""Structured Streaming versions of the incremental crash jobs."""
