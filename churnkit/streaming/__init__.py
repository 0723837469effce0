"""Structured Streaming jobs: request-log monitoring and request scoring."""
