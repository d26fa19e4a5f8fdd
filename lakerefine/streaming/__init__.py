"""Structured Streaming versions of ingest, cleaning, counting and lookups."""
