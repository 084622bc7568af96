"""Page jobs: backfill, scheduled refresh and quarantine.

Written tables are never overwritten in place: each run writes a new version
folder under the cluster's shared folder (``spark.checkpoint.dir``) and
returns or records that path, so a job that is stopped half-way leaves the
previous versions intact and can simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.functions import parse as P
from ringside.plans import artifacts as A
from ringside.plans.raw_log import RawLog
from ringside.session import new_version_path, shared_dir
from ringside.sources import pages as PG
from ringside.sources.raw import conform

# The six raw tables a page corpus is turned into, and the extractor of each.
RAW_FROM_PAGES = {
    "event_details": lambda parsed: PG.event_index(parsed).drop("page_url"),
    "fight_details": PG.event_bouts,
    "fight_results": PG.fight_results,
    "fight_stats": lambda parsed: PG.round_stats(parsed).drop("url"),
    "fighter_details": PG.fighter_index,
    "fighter_tott": PG.fighter_profiles,
}

INDEX_COLUMNS = ["event", "url", "date", "location"]


def _stamp(df: DataFrame, name: str) -> DataFrame:
    """Give extracted rows the raw table's layout; they were scraped when their page was fetched."""
    return conform(df.withColumnRenamed("fetched_at", "scraped_at"), name)


def unseen_events(index_rows: DataFrame, event_details: DataFrame,
                  pages: DataFrame) -> DataFrame:
    """Index entries whose cleaned name is not in the raw event table, once per url."""
    known = event_details.select(P.key_text(F.col("event")).alias("_k")).distinct()
    rows = index_rows.withColumn("_k", P.key_text(F.col("event")))
    fresh = rows.join(known, "_k", "left_anti")
    first = fresh.groupBy("url").agg(F.min(F.struct("page_url", "event")).alias("m"))
    stored = pages.select("url").distinct().withColumn("has_page", F.lit(True))
    return first.join(stored, "url", "left").select(
        F.col("m.event").alias("event"), "url",
        F.coalesce("has_page", F.lit(False)).alias("has_page"),
    )


def unseen_fighters(pages: DataFrame, fighter_details: DataFrame) -> DataFrame:
    """Stored fighter pages whose url is not in the raw fighter index."""
    fighter_pages = pages.where(F.col("url").contains("/fighter-details/"))
    known = fighter_details.select("url").distinct()
    return (
        fighter_pages.join(known, "url", "left_anti")
        .groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    )


def backfill(spark: SparkSession, pages: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Turn every stored page into the six raw tables plus a quarantine table.

    Pages are parsed once and the parse is written as an intermediate table,
    so the six projections read it instead of re-parsing. Returns one row per
    written table with its path and row count.
    """
    root = out_dir or new_version_path(spark, "backfill")
    parsed_path = f"{root}/_parsed"
    PG.parsed_pages(pages).write.mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    written = []
    for name, extract in RAW_FROM_PAGES.items():
        path = f"{root}/{name}"
        _stamp(extract(parsed), name).write.mode("errorifexists").parquet(path)
        written.append((name, path))
    PG.bad_pages(parsed).write.mode("errorifexists").parquet(f"{root}/quarantine")
    written.append(("quarantine", f"{root}/quarantine"))
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(rows, "table string, path string, rows long")


def raw_log(spark: SparkSession, raw: dict[str, DataFrame], name: str = "raw_log") -> RawLog:
    """The raw tables of this delivery with what pages have added to them since."""
    return RawLog(spark, raw, f"{shared_dir(spark)}/{name}/{A.input_key(raw.values())}")


def refresh(spark: SparkSession, pages: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """Add what unread pages hold to the raw tables and return the events that were not known before.

    ``raw`` holds the six raw tables as delivered. A second run over the same
    pages reads and writes nothing and returns no rows; a page that is stored
    after its event was listed is read by the next run.
    """
    log = raw_log(spark, raw)
    before = log.commits()
    folder = log.add(pages)
    if folder is None:
        return log.added("event_details", []).select(*INDEX_COLUMNS)
    known = log.added("event_details", before).select("url")
    return log.added("event_details", [folder]).join(known, "url", "left_anti").select(*INDEX_COLUMNS)
