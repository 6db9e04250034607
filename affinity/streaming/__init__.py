"""Structured Streaming jobs over the feed of rental insert batches."""
