"""Structured Streaming jobs over the ratings feed."""
