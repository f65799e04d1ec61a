"""Preparation of training text: scoring, deduplication, scanning, mixing, packing."""
