"""Structured Streaming jobs: incremental landing ingest, continuous hits and daily counts."""
