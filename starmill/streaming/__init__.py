"""Structured Streaming jobs: keyed merges, continuous aggregates and ingestion with quarantine."""
