"""Distribution profiles of the bout-side tables: summaries and approximate quartiles.

Both work on a long ``(column, value)`` view made with one ``unpivot``, so
the number of columns profiled never multiplies the number of scans or
shuffles. Counts, means, deviations and extremes are partial aggregates that
combine map-side. The exact median ranks distinct values per column after
collapsing repeats to (value, count) pairs, which keeps the ranked rows far
fewer than the input for count-like measures, and ranks them with a
range-partitioned running total, so no column's values meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ringside.operators.clean import MEASURES
from ringside.operators.ordering import running_total

SUMMARY_COLUMNS = ["column", "n", "mean", "stddev", "min", "max", "median"]
QUANTILE_COLUMNS = ["weightclass", "measure", "q25", "q50", "q75"]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                name: str = "column") -> DataFrame:
    """``df`` as (keep..., name, value) rows with values as doubles; NULL values dropped."""
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(keep), list(columns), name, "value").where(
        F.col("value").isNotNull())


def summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact median of each numeric column.

    The median is the value at rank ``ceil(n / 2)`` of the sorted non-NULL
    values; the deviation is NULL for fewer than two values.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    long = long_values(df, cols)
    moments = long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    counts = long.groupBy("column", "value").agg(F.count("*").alias("k"))
    ranked = running_total(counts, "column", "value", "k")
    median = (
        ranked.join(moments.select("column", "n"), "column")
        .where((F.col("upto") >= F.ceil(F.col("n") / 2)) & (F.col("upto") - F.col("k") < F.ceil(F.col("n") / 2)))
        .select("column", F.col("value").alias("median"))
    )
    return moments.join(median, "column", "left").select(*SUMMARY_COLUMNS)


def quartiles_by_class(totals_with_class: DataFrame, measures: Sequence[str] = MEASURES,
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of each measure per weight class.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    map-side and merged after the shuffle; with ``accuracy`` 10,000 each
    returned value's rank is within 0.01% of the group size of the exact one.
    """
    long = long_values(totals_with_class, measures, keep=["weightclass"], name="measure")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        long.groupBy("weightclass", "measure").agg(q.alias("q"))
        .select("weightclass", "measure",
                F.get("q", 0).alias("q25"), F.get("q", 1).alias("q50"), F.get("q", 2).alias("q75"))
    )
