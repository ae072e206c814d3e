"""Structured Streaming jobs that incrementally update stored totals, pyramids and tiles."""
