"""Structured Streaming jobs that update tables from change events, messages and responses."""
