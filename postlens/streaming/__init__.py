"""Structured Streaming jobs over an export that arrives as a stream of files."""
