"""Structured Streaming jobs that compute per micro-batch."""
