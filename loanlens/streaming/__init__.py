"""Structured Streaming jobs over the application intake."""
