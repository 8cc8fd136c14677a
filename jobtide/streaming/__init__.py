"""Structured Streaming jobs that incrementally maintain tables as responses and updates arrive."""
