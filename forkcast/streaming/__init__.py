"""Structured Streaming jobs: checkpointed ingest of delivered submission
files and stream-served search answers."""
