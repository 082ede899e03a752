"""Structured Streaming jobs over landing feed files."""
