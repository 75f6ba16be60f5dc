"""Readers and writers: raw feeds, payload archives and the index store."""
