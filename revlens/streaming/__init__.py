"""Structured Streaming jobs over landed store records."""
