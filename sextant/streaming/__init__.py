"""Structured Streaming jobs over arriving text lines."""
