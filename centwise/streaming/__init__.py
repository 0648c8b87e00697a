"""Continuous ingest of arriving uploads with Structured Streaming."""
