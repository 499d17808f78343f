"""Structured Streaming paths: landing a stream of delivered files, refreshing the index."""
