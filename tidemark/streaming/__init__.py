"""Incremental jobs on Structured Streaming: landing ingest, staged state, event deduplication."""
