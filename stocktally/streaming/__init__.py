"""Structured Streaming forms of the counter job."""
