"""Structured Streaming jobs that update tables incrementally as ratings and requests arrive."""
