"""Structured Streaming jobs. Each one returns its running query."""
