"""Structured Streaming jobs that ingest delivered order lines."""
