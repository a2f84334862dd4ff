"""Structured Streaming jobs: ingest view lines, refresh the model, serve requests."""
