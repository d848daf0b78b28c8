"""Structured Streaming versions of the landing and cleanup jobs."""
