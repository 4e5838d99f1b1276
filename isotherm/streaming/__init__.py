"""Restartable Structured Streaming jobs over polls and topic messages."""
