"""Structured Streaming versions of the trade jobs."""
