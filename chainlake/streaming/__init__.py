"""Structured Streaming jobs: follow the feeds, notify inserts, ingest metrics."""
