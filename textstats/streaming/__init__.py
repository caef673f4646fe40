"""Structured Streaming forms of the word-statistics jobs."""
