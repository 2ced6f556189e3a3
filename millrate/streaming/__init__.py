"""Structured Streaming jobs over arriving roll files."""
