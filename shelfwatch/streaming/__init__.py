"""Structured Streaming jobs: the change stream and the page and feed ingestion streams."""
