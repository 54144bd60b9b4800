"""Structured Streaming jobs: landing ingest, label counts, hourly changes, merge and scoring."""
