"""Incremental ingest of post lines and incrementally maintained asker profiles."""
