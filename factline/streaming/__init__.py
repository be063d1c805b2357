"""Structured Streaming jobs over arriving item, header and customer files."""
