"""Structured Streaming versions of the ingest and two feature tables."""

__all__ = [
]
