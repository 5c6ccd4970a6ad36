"""Structured Streaming ingestion of the click log."""
