"""Continuous ingest of captured pages with Structured Streaming."""
