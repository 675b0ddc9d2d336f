"""Structured Streaming jobs: clean, count, score and ingest flows as they land."""
