"""Structured Streaming jobs over order files as they arrive."""
