"""Structured Streaming versions of the audits, deduplication and merges."""
