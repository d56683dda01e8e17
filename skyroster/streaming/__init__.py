"""Structured Streaming jobs over the raw feeds."""
