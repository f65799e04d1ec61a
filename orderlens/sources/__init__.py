"""Declared schemas, readers and writers for the raw and result tables."""
