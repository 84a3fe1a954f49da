"""Structured Streaming jobs over the raw feeds read as streams in load order."""
