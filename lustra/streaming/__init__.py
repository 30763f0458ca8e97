"""Structured Streaming jobs that keep results current as the feeds land."""
