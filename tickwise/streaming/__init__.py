"""Structured Streaming jobs: feed ingestion, live features, running scores and published rankings."""
