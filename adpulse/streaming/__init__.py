"""Structured Streaming forms of the tracking job."""
