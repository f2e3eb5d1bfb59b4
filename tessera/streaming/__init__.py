"""Structured Streaming versions of the panel's rollups and enrichment."""
