"""Structured Streaming jobs: checkpointed ingest, stream joins and keyed state across micro-batches."""
