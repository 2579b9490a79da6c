"""Structured Streaming imports, deduplication, lateness and windowed monitors."""
