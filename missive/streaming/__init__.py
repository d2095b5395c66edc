"""Structured Streaming jobs: incremental ingest of landed files and live gold tables."""
