"""Structured Streaming jobs that commit each micro-batch exactly once."""
