"""Structured Streaming jobs over arriving billed-procedure records."""
