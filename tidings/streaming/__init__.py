"""Structured Streaming jobs: ingest, scoring, feedback learning and bounded feeds."""
