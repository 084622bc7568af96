"""Preparation of training text: deduplication, filtering, tokenising, packing and sharding."""
