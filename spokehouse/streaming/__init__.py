"""Structured Streaming jobs that ingest new files incrementally and resume from checkpoints."""
