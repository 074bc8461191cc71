"""Structured Streaming jobs that update tables from a topic with exactly-once semantics."""
