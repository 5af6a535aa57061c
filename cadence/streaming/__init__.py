"""Structured Streaming versions of the ingest, enrichment and counting jobs."""
