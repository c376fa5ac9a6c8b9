"""Structured Streaming jobs: ingestion, monitoring, windows and live state."""
