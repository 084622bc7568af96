"""Names for helper columns beside the columns that a table already has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it until no column of ``docs`` has that name in any case."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
