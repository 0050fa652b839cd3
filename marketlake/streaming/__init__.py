"""Structured Streaming jobs over landed broker responses."""
