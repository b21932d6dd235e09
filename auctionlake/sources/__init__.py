"""Readers and decoders: landed responses, fetched pages and stored tables."""
