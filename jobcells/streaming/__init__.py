"""Structured Streaming jobs over landing quarterly records."""
