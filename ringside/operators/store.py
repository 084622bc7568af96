"""The statistics store: fighters, profile facts, fights and long-format fight facts.

Store tables are Parquet snapshots. An upsert is a set operation (old rows
whose key is not in the new batch, plus the new batch) written as a new
snapshot; ids are 64-bit hashes of the natural key, stable across reruns,
with colliding names rejected rather than merged. NULL modifiers compare
equal through a sentinel key column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.operators.clean import FAMILIES

# Domains of the store's enumerated columns.
WEIGHT_CLASSES = ["unknown", "flyweight", "bantamweight", "featherweight", "lightweight",
                  "welterweight", "middleweight", "light_heavyweight", "heavyweight"]
PROFILE_PROPERTIES = ["height", "weight", "reach"]
STAT_TYPES = ["total", "zscore", "percentile", "differential"]
METHODS = ["decision", "submission", "ko/tko", "draw", "no_contest"]
MODIFIERS = ["attempted", "landed", "defended", "absorbed"]

# Store property name of each strike and takedown family.
FAMILY_PROPERTY = {
    "total_str": "total_strikes", "sig_str": "significant_strikes", "td": "takedowns",
    "head": "head_strikes", "body": "body_strikes", "leg": "leg_strikes",
    "distance": "distance_strikes", "clinch": "clinch_strikes", "ground": "ground_strikes",
}

# The 23 long-format facts per fighter and fight: (property, modifier, source column).
FIGHT_FACTS = (
    [(FAMILY_PROPERTY[f], m, f"{f}_{m}") for f in FAMILIES for m in ("landed", "attempted")]
    + [("submissions", "attempted", "sub_attempted"), ("reversals", "landed", "reversals"),
       ("knockdowns", "landed", "knockdowns"), ("control_time", None, "control_time"),
       ("age", None, "age")]
)

NULL_KEY = "\u0000"


def modifier_key(c: Column) -> Column:
    """A join key on which NULL modifiers are equal to each other."""
    return F.coalesce(c, F.lit(NULL_KEY))


def name_id(c: Column) -> Column:
    return F.xxhash64(c)


def upsert(old: DataFrame | None, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` plus rows of ``old`` whose key is not in ``new``."""
    if old is None:
        return new
    return old.select(*new.columns).join(new.select(*keys), list(keys), "left_anti").unionByName(new)


def fighters(profiles_with_class: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Upsert fighters on name; an existing name keeps its id, new facts replace old."""
    new = profiles_with_class.select(
        name_id(F.col("fighter")).alias("id"),
        F.col("fighter").alias("name"),
        F.col("dob").alias("date_of_birth"),
        "weight_class",
    )
    if previous is not None:
        kept = previous.select("name", F.col("id").alias("_old_id"))
        new = new.join(kept, "name", "left").select(
            F.coalesce("_old_id", "id").alias("id"), "name", "date_of_birth", "weight_class")
    return upsert(previous, new.select("id", "name", "date_of_birth", "weight_class"), ["name"])


def id_collisions(fighters_df: DataFrame) -> DataFrame:
    """Names whose id is shared with a different name."""
    shared = fighters_df.groupBy("id").agg(F.count_distinct("name").alias("_names")) \
        .where(F.col("_names") > 1).select("id")
    return fighters_df.join(shared, "id").select("id", "name")


def without_collisions(fighters_df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Fighters without names that share an id; a name that is stored already keeps its id and stays."""
    names = id_collisions(fighters_df).select("name")
    if stored is not None:
        names = names.join(stored, "name", "left_anti")
    return fighters_df.join(names, "name", "left_anti").select(*fighters_df.columns)


def changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows_before, added, changed and rows_after between two versions of a table.

    NULL keys equal each other; numbers differ from one part in a billion on.
    """
    values = [f for f in after.schema.fields if f.name not in keys]
    old = before.select(*[F.col(k).alias(f"_{k}") for k in keys],
                        F.struct(F.lit(1).alias("_stored"), *[f.name for f in values]).alias("old"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    differs = F.lit(False)
    for f in values:
        a, b = F.col(f.name), F.col(f"old.{f.name}")
        equal = a.eqNullSafe(b)
        if f.dataType.typeName() == "double":
            equal = equal | F.coalesce(F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9, F.lit(False))
        differs = differs | ~equal
    counts = after.join(old, same, "left").agg(
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("old").isNotNull() & differs).alias("changed"), F.count("*").alias("rows_after"))
    return before.agg(F.count("*").alias("rows_before")).join(counts).select(
        "rows_before", "added", "changed", "rows_after")


def fighter_stats(profiles_with_class: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Height, weight and reach as 'total' facts, plus z-scores within weight class.

    Class means and sample deviations are one row per class (a fixed, small
    domain), broadcast back to the fighters; a class with one fighter or no
    spread writes no z-score.
    """
    p = profiles_with_class.select(
        name_id(F.col("fighter")).alias("fighter_id"), "weight_class",
        F.inline(F.array(*[F.struct(F.lit(k).alias("property"), F.col(k).cast("double")
                                     .alias("value")) for k in PROFILE_PROPERTIES])),
    )
    stats = p.groupBy("weight_class", "property").agg(
        F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"),
        F.count("value").alias("_n"))
    totals = p.select("fighter_id", "property", F.lit("total").alias("type"), "value")
    z = p.join(F.broadcast(stats), ["weight_class", "property"]).where(
        (F.col("_n") > 1) & (F.col("_sd") > 0)
    ).select("fighter_id", "property", F.lit("zscore").alias("type"),
             ((F.col("value") - F.col("_mean")) / F.col("_sd")).alias("value"))
    return upsert(previous, totals.unionByName(z), ["fighter_id", "property", "type"])


def fight_candidates(results: DataFrame, fighters_df: DataFrame) -> DataFrame:
    """Store-bound fights: one per (date, unordered pair), first seen kept."""
    ids = fighters_df.select(F.col("name"), F.col("id"))
    a = ids.select(F.col("name").alias("fighter_a"), F.col("id").alias("a_id"))
    b = ids.select(F.col("name").alias("fighter_b"), F.col("id").alias("b_id"))
    r = results.join(a, "fighter_a").join(b, "fighter_b")
    keyed = r.select(
        "date", F.least("a_id", "b_id").alias("lo"), F.greatest("a_id", "b_id").alias("hi"),
        "scraped_at", "url", "method", F.col("total_time").cast("double").alias("duration"),
        F.col("a_id").alias("fighter_id"), F.col("b_id").alias("opponent_id"),
        F.when(F.col("outcome") == 1, F.col("a_id")).otherwise(F.col("b_id")).alias("winner_id"),
    )
    first = keyed.groupBy("date", "lo", "hi").agg(F.min(F.struct(
        "scraped_at", "url", "method", "duration", "fighter_id", "opponent_id", "winner_id"
    )).alias("m"))
    return first.select(
        F.xxhash64("date", "lo", "hi").alias("id"), "date", "m.method", "m.duration",
        "m.fighter_id", "m.opponent_id", "m.winner_id", "m.scraped_at", "m.url",
        "lo", "hi",
    )


FIGHT_COLUMNS = ["id", "date", "method", "duration", "fighter_id", "opponent_id", "winner_id"]


def fights(candidates: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Append only fights whose (date, unordered pair) is not stored yet.

    The result keeps ``scraped_at`` and ``url`` of the source result, which
    give the insertion order within one load.
    """
    new = candidates
    if previous is not None:
        seen = previous.select("date", F.least("fighter_id", "opponent_id").alias("lo"),
                               F.greatest("fighter_id", "opponent_id").alias("hi"))
        new = candidates.join(seen, ["date", "lo", "hi"], "left_anti")
        prev = previous
        for c in ("scraped_at", "url"):
            if c not in prev.columns:
                prev = prev.withColumn(c, F.lit(None).cast("timestamp" if c == "scraped_at"
                                                           else "string"))
        return prev.select(*FIGHT_COLUMNS, "scraped_at", "url").unionByName(
            new.select(*FIGHT_COLUMNS, "scraped_at", "url"))
    return new.select(*FIGHT_COLUMNS, "scraped_at", "url")


def fight_fact_candidates(totals: DataFrame, fights_df: DataFrame, profiles: DataFrame,
                          fighters_df: DataFrame) -> DataFrame:
    """The 23 long-format 'total' facts per fighter of each stored fight.

    ``totals`` are bout sides carrying the url of their result. When a pair met
    more than once on a day, only the bout that the fight was stored from gives
    facts, or the one with the smallest url if that bout has no statistics.
    """
    ids = fighters_df.select(F.col("name").alias("fighter"), F.col("id").alias("fighter_id"))
    opp = fighters_df.select(F.col("name").alias("opponent"), F.col("id").alias("opponent_id"))
    dob = profiles.select("fighter", "dob")
    t = totals.join(ids, "fighter").join(opp, "opponent").join(dob, "fighter", "left")
    t = t.withColumn("age", F.datediff("date", "dob") / F.lit(365.25))
    keyed = t.select(
        "*", F.xxhash64("date", F.least("fighter_id", "opponent_id"),
                        F.greatest("fighter_id", "opponent_id")).alias("fight_id"))
    stored = fights_df.select(F.col("id").alias("fight_id"), F.col("url").alias("stored_url"))
    bout = F.struct(~F.col("url").eqNullSafe(F.col("stored_url")), "url")
    own = keyed.join(stored, "fight_id").withColumn(
        "_own", bout == F.min(bout).over(Window.partitionBy("fight_id"))).where("_own")
    # The same bout seeded twice (or from both pages) keeps one fact per key, so sides are merged before they are unpivoted.
    least = [F.min(F.struct(F.col(c).cast("double").alias("value"))).alias(c) for _, _, c in FIGHT_FACTS]
    return own.groupBy("fight_id", "fighter_id").agg(*least).select(
        "fight_id", "fighter_id",
        F.inline(F.array(*[
            F.struct(F.lit(p).alias("property"), F.lit(m).cast("string").alias("modifier"),
                     F.lit("total").alias("type"), F.col(f"{c}.value").alias("value"))
            for p, m, c in FIGHT_FACTS
        ])),
    )


def by_side(facts: DataFrame) -> DataFrame:
    """One row per fight and fighter with its ``facts`` as a list.

    Facts of a side are written next to each other, so Spark packs most of them
    before the shuffle; what is joined on a fight or fighter then moves one row
    instead of 23.
    """
    rest = [c for c in facts.columns if c not in ("fight_id", "fighter_id")]
    return facts.groupBy("fight_id", "fighter_id").agg(F.collect_list(F.struct(*rest)).alias("facts"))


FACT_KEYS = ["fight_id", "fighter_id", "property", "_mk", "type"]


def fight_stats(candidates: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Null-safe upsert of long-format facts on (fight, fighter, property, modifier, type)."""
    new = candidates.withColumn("_mk", modifier_key(F.col("modifier")))
    old = None if previous is None else previous.withColumn("_mk", modifier_key(F.col("modifier")))
    return upsert(old, new, FACT_KEYS).drop("_mk")


def constraint_rejects(
    fighters_df: DataFrame,
    fighter_stats_df: DataFrame | None = None,
    fights_df: DataFrame | None = None,
    fight_stats_df: DataFrame | None = None,
) -> DataFrame:
    """Candidate store rows breaking an enum, not-null, unique or foreign-key rule.

    Each rejected row appears once, under the first rule it breaks in that
    order, with the offending column and its natural key as text. Tables left out
    are not judged; facts of fights need the fights.
    """
    fighter_ids = fighters_df.select(F.col("id").alias("_fid")).distinct()

    def judge(df: DataFrame, table: str, key: Column,
              checks: list[tuple[str, str, Column]]) -> DataFrame:
        rule = None
        column = None
        for name, col_name, ok in checks:
            bad = ~F.coalesce(ok, F.lit(False))
            rule = F.when(bad, name) if rule is None else rule.when(bad, name)
            column = F.when(bad, col_name) if column is None else column.when(bad, col_name)
        return df.select(F.lit(table).alias("table"), key.alias("natural_key"),
                         rule.alias("rule"), column.alias("column")).where(F.col("rule").isNotNull())

    def copies(*keys: str) -> Column:
        """Rows with the same keys; NULL equals NULL, so no row is lost before it is judged."""
        return F.count("*").over(Window.partitionBy(*keys))

    def known(column: str, values: list[str]) -> Column:
        return F.col(column).isNull() | F.col(column).isin(values)

    def present(*columns: str) -> list[tuple[str, str, Column]]:
        return [("not_null", c, F.col(c).isNotNull()) for c in columns]

    of_id = Window.partitionBy("id")
    f = fighters_df.withColumn("_n", copies("name")).withColumn(
        "_one_name", F.min("name").over(of_id) == F.max("name").over(of_id))
    out = judge(f, "fighters", F.col("name"), [
        ("enum", "weight_class", known("weight_class", WEIGHT_CLASSES)),
        *present("name", "id", "date_of_birth", "weight_class"),
        ("unique", "name", F.col("_n") == 1),
        ("unique", "id", F.col("_one_name")),
    ])

    if fighter_stats_df is not None:
        fs = fighter_stats_df.withColumn("_n", copies("fighter_id", "property", "type")).join(
            fighter_ids, F.col("fighter_id") == F.col("_fid"), "left")
        out = out.unionByName(judge(
            fs, "fighter_stats",
            F.concat_ws("|", F.col("fighter_id").cast("string"), "property", "type"), [
                ("enum", "property", known("property", list(PROFILE_PROPERTIES))),
                ("enum", "type", known("type", STAT_TYPES)),
                *present("fighter_id", "property", "type", "value"),
                ("unique", "fighter_id", F.col("_n") == 1),
                ("foreign_key", "fighter_id", F.col("_fid").isNotNull()),
            ]))

    if fights_df is not None:
        fi = fights_df.withColumn("lo", F.least("fighter_id", "opponent_id")) \
            .withColumn("hi", F.greatest("fighter_id", "opponent_id"))
        fi = fi.withColumn("_n", copies("date", "lo", "hi"))
        for c in ("fighter_id", "opponent_id", "winner_id"):
            fi = fi.join(fighter_ids.withColumnRenamed("_fid", f"_{c}"),
                         F.col(c) == F.col(f"_{c}"), "left")
        out = out.unionByName(judge(
            fi, "fights",
            F.concat_ws("|", F.col("date").cast("string"), F.col("lo").cast("string"),
                        F.col("hi").cast("string")), [
                ("enum", "method", known("method", METHODS)),
                *present("date", "method", "duration", "fighter_id", "opponent_id", "winner_id"),
                ("unique", "date", F.col("_n") == 1),
                ("foreign_key", "fighter_id", F.col("_fighter_id").isNotNull()),
                ("foreign_key", "opponent_id", F.col("_opponent_id").isNotNull()),
                ("foreign_key", "winner_id", F.col("_winner_id").isNotNull()),
            ]))

    if fight_stats_df is not None:
        fight_ids = fights_df.select(F.col("id").alias("_fight")).distinct()
        st = by_side(fight_stats_df.select("fight_id", "fighter_id", "property", "modifier", "type", "value")) \
            .join(fighter_ids, F.col("fighter_id") == F.col("_fid"), "left") \
            .join(fight_ids, F.col("fight_id") == F.col("_fight"), "left") \
            .select("fight_id", "fighter_id", "_fid", "_fight", F.inline("facts")) \
            .withColumn("_mk", modifier_key(F.col("modifier"))).withColumn("_n", copies(*FACT_KEYS))
        out = out.unionByName(judge(
            st, "fight_stats",
            F.concat_ws("|", F.col("fight_id").cast("string"), F.col("fighter_id").cast("string"),
                        "property", F.coalesce("modifier", F.lit("")), "type"), [
                ("enum", "modifier", known("modifier", MODIFIERS)),
                ("enum", "type", known("type", STAT_TYPES)),
                *present("fight_id", "fighter_id", "property", "type", "value"),
                ("unique", "property", F.col("_n") == 1),
                ("foreign_key", "fighter_id", F.col("_fid").isNotNull()),
                ("foreign_key", "fight_id", F.col("_fight").isNotNull()),
            ]))
    return out
