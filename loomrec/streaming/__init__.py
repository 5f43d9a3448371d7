"""Structured Streaming jobs over arriving feed files and score requests."""
