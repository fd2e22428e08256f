"""Structured Streaming jobs: incremental ingest, staging append and running reports."""
