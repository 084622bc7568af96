"""All six raw tables kept current from a stream of stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringside.plans.raw_log import RawLog
from ringside.sources.raw import conform


def stream_raw_tables(spark: SparkSession, pages_path: str, log: RawLog, checkpoint_path: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Add all pages stored under ``pages_path`` since the last run to the raw tables in ``log``.

    Each micro-batch is one commit of all six tables, named by its number. A
    batch that is replayed after a stop finds its commit and writes nothing.
    Returns what pages have added so far: table, url, rows, scraped_at.
    """

    def commit(batch: DataFrame, number: int) -> None:
        name = f"batch-{number}"
        if not log.commits(name):
            log.add(conform(batch, "web_pages"), name)

    reader = spark.readStream.schema(spark.read.parquet(pages_path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reader.parquet(pages_path).writeStream.foreachBatch(commit).option(
        "checkpointLocation", checkpoint_path).trigger(availableNow=True).start().awaitTermination()
    return log.summary()
