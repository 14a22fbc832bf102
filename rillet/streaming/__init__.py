"""Structured Streaming jobs over access-log files."""
