"""Continuous ingest of delivered listing files with Structured Streaming."""
