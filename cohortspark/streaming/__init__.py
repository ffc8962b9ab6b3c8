"""Structured Streaming jobs over a folder where feed files land."""
