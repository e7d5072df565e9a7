"""Structured Streaming jobs over the correction feed."""
