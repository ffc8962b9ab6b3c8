"""Readers and writers: store tables, the raw feed, and the versioned store."""
