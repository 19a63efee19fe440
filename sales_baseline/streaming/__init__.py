"""Structured Streaming jobs over the fact load stream."""
