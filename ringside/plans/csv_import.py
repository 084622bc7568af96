"""Take over the six raw tables from CSV files, and report what came in.

Records are kept to the letter: quotes, outer spaces and line breaks inside a
field stay, only empty fields become NULL. A record with more or fewer fields
than its table is set apart with its text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ringside.plans import artifacts as A
from ringside.plans.raw_log import RAW_TABLES
from ringside.sources.raw import RAW_SCHEMAS

RECORD = "_record"  # text of a record that has another number of fields than its table


def csv_columns(table: str) -> list[str]:
    """Columns of a table's CSV files, in order; when a row was scraped is not among them."""
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name != "scraped_at"]


def read_csv_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Records of CSV files with a header line each; ``_record`` is set where the number of fields is wrong.

    Columns go by position, whatever the header calls them. Fields may span
    lines, so a file is read by one task: large tables should come in many files.
    """
    columns = csv_columns(table)
    schema = StructType([StructField(c, StringType()) for c in [*columns, RECORD]])
    records = spark.read.schema(schema).csv(
        path, header=True, quote='"', escape='"', multiLine=True, lineSep="\n", mode="PERMISSIVE",
        columnNameOfCorruptRecord=RECORD, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return records.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns], RECORD)


def import_tables(spark: SparkSession, csv_folder: str, root: str) -> DataFrame:
    """Import ``<csv_folder>/<table>`` for all six tables as a new version under ``root``.

    The version holds a Parquet table each and ``rejects/<table>`` with the
    text of rejected records; it is marked finished last. Returns, per table
    and column: rows, rejected, filled, distinct_values and chars.
    """
    folder = A.next_version(root)
    reports = []
    for table in RAW_TABLES:
        # Written as read: Spark sets the rejected text only where all columns are read.
        read_csv_records(spark, f"{csv_folder}/{table}", table).write.parquet(f"{folder}/_records/{table}")
        records = spark.read.parquet(f"{folder}/_records/{table}")
        records.where(F.col(RECORD).isNull()).drop(RECORD).write.parquet(f"{folder}/{table}")
        records.where(F.col(RECORD).isNotNull()).select(F.col(RECORD).alias("record")).write.parquet(
            f"{folder}/rejects/{table}")
        reports.append(column_report(spark.read.parquet(f"{folder}/{table}"), table,
                                     spark.read.parquet(f"{folder}/rejects/{table}")))
    A.mark_done(spark, folder)
    return reduce(DataFrame.union, reports)


def column_report(rows: DataFrame, table: str, rejects: DataFrame) -> DataFrame:
    """Rows, rejected records, and per column filled fields, different values and characters."""
    columns = rows.columns
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    values = rows.select(F.inline(cells)).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n"))
    filled = values.groupBy("column").agg(
        F.sum("n").alias("filled"), F.count("*").alias("distinct_values"),
        F.sum(F.length("value") * F.col("n")).alias("chars"))
    totals = rows.agg(F.count("*").alias("rows")).join(rejects.agg(F.count("*").alias("rejected")))
    zero = F.lit(0).cast("long")
    return totals.select("*", F.explode(F.array(*map(F.lit, columns))).alias("column")).join(
        filled, "column", "left").select(
            F.lit(table).alias("table"), "column", "rows", "rejected",
            *[F.coalesce(c, zero).alias(c) for c in ("filled", "distinct_values", "chars")])
