"""Structured Streaming jobs over landed responses as they arrive."""
