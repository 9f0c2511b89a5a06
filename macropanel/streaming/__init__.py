"""Structured Streaming jobs that incrementally update stored tables from API responses and revisions."""
