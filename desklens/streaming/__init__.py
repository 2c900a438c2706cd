"""Structured Streaming jobs that incrementally update live tables as files land."""
