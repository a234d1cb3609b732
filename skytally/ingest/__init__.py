"""Ingest feed responses and topic messages into typed, deduplicated position reports."""
