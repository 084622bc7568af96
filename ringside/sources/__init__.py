"""Readers and writers for raw, typed and store tables."""
