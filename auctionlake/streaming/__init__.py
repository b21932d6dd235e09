"""Structured Streaming ingestion of landing files into the stored tables."""
