"""Structured Streaming jobs that load and monitor the order feeds."""
