"""Structured Streaming jobs over the passage change feed."""
