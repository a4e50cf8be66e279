"""Structured Streaming jobs: feed ingest, de-duplication and keyed state."""
