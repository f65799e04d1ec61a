"""Structured Streaming jobs that keep clean tables and running results current."""
