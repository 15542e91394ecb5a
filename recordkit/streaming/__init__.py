"""Structured Streaming jobs over delivered lines and landing files."""
