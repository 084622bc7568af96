"""Whole jobs and table-level entry points built from the operators."""
