"""Structured Streaming forms of the click and payment jobs."""
