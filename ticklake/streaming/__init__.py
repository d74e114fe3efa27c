"""Structured Streaming jobs: ingest into the three output tables and running views."""
