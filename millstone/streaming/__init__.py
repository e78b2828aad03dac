"""Structured Streaming jobs over the sales extract."""
