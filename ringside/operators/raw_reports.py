"""Reports on the raw tables: what a scrape left incomplete, and names that several fighters bear."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions import parse as P


def scrape_gaps(raw: Mapping[str, DataFrame], pages: DataFrame) -> DataFrame:
    """Pages to read again: one row per kind of missing data and url.

    ``has_page`` tells whether a stored page with content has that url, so the
    gap can be closed without fetching it.
    """
    def keyed(name: str, *columns: str) -> DataFrame:
        return raw[name].select("url" if "url" in raw[name].columns else F.lit(None).alias("url"),
                                *[P.key_text(F.col(c)).alias(c) for c in columns])

    gaps = {
        "bouts": keyed("event_details", "event").join(keyed("fight_details", "event"), "event", "left_anti"),
        "result": raw["fight_details"].join(raw["fight_results"], "url", "left_anti"),
        "round_stats": keyed("fight_results", "event", "bout").join(
            keyed("fight_stats", "event", "bout"), ["event", "bout"], "left_anti"),
        "profile": raw["fighter_details"].join(raw["fighter_tott"], "url", "left_anti"),
    }
    rows = None
    for missing, gap in gaps.items():
        part = gap.where("url IS NOT NULL").select(F.lit(missing).alias("missing"), "url")
        rows = part if rows is None else rows.union(part)
    stored = pages.where("html != ''").select("url", F.lit(True).alias("has_page")).distinct()
    return rows.distinct().join(stored, "url", "left").select(
        "missing", "url", F.coalesce("has_page", F.lit(False)).alias("has_page"))


def shared_names(fighter_tott: DataFrame, results: DataFrame) -> DataFrame:
    """Names that profiles with different urls carry, with the bouts a join on names would mix.

    They are candidates for the deny list of the profile cleaning.
    """
    names = fighter_tott.select(P.squish(F.col("fighter")).alias("fighter"), "url",
                                P.birth_date(F.col("dob")).alias("dob")).where("fighter IS NOT NULL").groupBy(
        "fighter").agg(F.count_distinct("url").alias("profiles"), F.count_distinct("dob").alias("birth_dates")).where(
        "profiles > 1")
    bouts = results.select(F.explode(F.array_distinct(F.array("fighter_a", "fighter_b"))).alias("fighter")).groupBy(
        "fighter").agg(F.count("*").alias("bouts"))
    return names.join(bouts, "fighter", "left").select(
        "fighter", "profiles", "birth_dates", F.coalesce("bouts", F.lit(0)).alias("bouts"))
