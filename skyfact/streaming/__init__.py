"""Structured Streaming jobs over flight records landing as files."""
