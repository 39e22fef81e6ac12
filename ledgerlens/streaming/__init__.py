"""Structured Streaming jobs: live branch revenue and incremental report ingest."""
