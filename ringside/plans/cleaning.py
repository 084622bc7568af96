"""The whole cleaning job: raw tables in, four typed tables written as a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringside.plans import artifacts as A
from ringside.plans.stages import Stages
from ringside.session import new_version_path

TYPED_TABLES = ["events", "results", "profiles", "rounds"]


def clean_all(stages: Stages, out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Write events, results, profiles and rounds under a new version folder.

    Raw tables are read with their declared all-text schemas. Each typed table
    is written once and counted from what was written, so the counts describe
    the stored tables. A rerun writes another version and never touches
    earlier ones; the folder is marked finished only after all four tables.
    Returns (table, rows) and the version folder.
    """
    spark = stages.spark
    root = out_dir or new_version_path(spark, "typed")
    counts = []
    for name in TYPED_TABLES:
        path = f"{root}/{name}"
        getattr(stages, name).write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    A.mark_done(spark, root, {"tables": TYPED_TABLES})
    return spark.createDataFrame(counts, "table string, rows long"), root
