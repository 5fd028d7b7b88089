"""Structured Streaming jobs over the arriving event log."""
