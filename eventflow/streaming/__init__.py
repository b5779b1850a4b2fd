"""Structured Streaming jobs: checkpointed ingestion, stateful per-key
operators and micro-batch jobs that keep a per-batch carry."""
