"""Structured Streaming jobs: ingestion, alerts and live tables."""
