"""Incremental refresh of the point-in-time record.

The refresh keeps two tables per state folder: the bout sides the record was
computed from (keys, fighter, day, outcome and method) and the record itself.
A run compares the current bout sides with the stored ones; every side that
is new, changed or gone marks its fighter as affected from that side's day.
Only affected fighters' histories are recomputed, over their whole careers
(a late bout changes every later row of its fighters), and their old rows are
replaced. Unaffected rows are carried over unchanged. Each run writes a new
finished version, so a stopped run leaves the previous version current, and
a run with nothing new writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.functions import parse as P
from ringside.operators import features as FT
from ringside.operators import history as H
from ringside.plans import artifacts as A
from ringside.plans.raw_log import RawLog
from ringside.plans.stages import Stages
from ringside.sources.raw import conform

SIDE_COLUMNS = ["event", "bout", "fighter", "date", "outcome", "method"]
RECORD_COLUMNS = ["event", "bout", "fighter", "date", *H.RECORD_COLUMNS]


def _changed_sides(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Sides present in only one of the two tables (new, changed or removed)."""
    added = current.join(previous, SIDE_COLUMNS, "left_anti")
    removed = previous.join(current, SIDE_COLUMNS, "left_anti")
    return added.unionByName(removed)


def refresh_record(spark: SparkSession, root: str, bouts: DataFrame,
                   spec: H.FeatureSpec | None = None) -> tuple[DataFrame, str]:
    """Bring the stored record under ``root`` up to date with ``bouts``.

    ``bouts`` is the current bout-side table. Returns the new record and its
    version folder. The result always equals ``career_record(bouts)``.
    """
    spec = spec or H.FeatureSpec(measures=())
    sides = bouts.select(*SIDE_COLUMNS)
    previous = A.latest_version(spark, root)
    folder = A.next_version(root)
    if previous is None:
        record = FT.career_record(bouts, spec)
    else:
        old_sides = spark.read.parquet(f"{previous}/sides")
        old_record = spark.read.parquet(f"{previous}/record")
        affected = _changed_sides(sides, old_sides).select("fighter").distinct()
        kept = old_record.join(affected, "fighter", "left_anti")
        redo = FT.career_record(sides.join(affected, "fighter", "left_semi"), spec)
        record = kept.unionByName(redo.select(*RECORD_COLUMNS))
    sides.write.mode("errorifexists").parquet(f"{folder}/sides")
    record.select(*RECORD_COLUMNS).write.mode("errorifexists").parquet(f"{folder}/record")
    A.mark_done(spark, folder, {"previous": previous})
    return spark.read.parquet(f"{folder}/record"), folder


def record_with_pages(log: RawLog, pages: DataFrame) -> DataFrame:
    """Take what unread ``pages`` hold into the raw tables and bring the record up to date with them.

    Equals ``career_record`` over the extended tables; ``from_page`` tells
    whether the bout's result came from a page. Profiles of fighters that the
    delivered fighter index already lists are not taken from pages.
    """
    log.add(pages)
    tables = log.tables()
    listed = log.delivered["fighter_details"].select("url").distinct()
    tables["fighter_tott"] = conform(log.delivered["fighter_tott"], "fighter_tott").unionByName(
        conform(log.added("fighter_tott").join(listed, "url", "left_anti"), "fighter_tott"))
    record, _ = refresh_record(log.spark, f"{log.folder}/_record", Stages(log.spark, "", tables=tables).bouts)
    keys = [P.key_text(F.col(c)).alias(c) for c in ("event", "bout")]
    delivered = log.delivered["fight_results"].select(*keys)
    new = log.added("fight_results").select(*keys).join(delivered, ["event", "bout"], "left_anti").distinct()
    return record.join(new.withColumn("from_page", F.lit(True)), ["event", "bout"], "left").select(
        *RECORD_COLUMNS, F.coalesce("from_page", F.lit(False)).alias("from_page"))
