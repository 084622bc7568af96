"""Cleaning: raw display-text tables to typed events, results, profiles and rounds.

Each function is a pure DataFrame transformation. Deduplication keeps the
earliest scraped copy of a key (ties by the smaller url, then by content), via
an aggregate of ``min(struct(...))`` so duplicates are collapsed map-side
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import parse as P

# Divisions whose bouts are kept, with their weight limit in pounds.
FEATURE_DIVISIONS = {
    "Flyweight": 125,
    "Bantamweight": 135,
    "Featherweight": 145,
    "Lightweight": 155,
    "Welterweight": 170,
    "Middleweight": 185,
    "Light Heavyweight": 205,
}
# The store also keeps heavyweight bouts.
STORE_DIVISIONS = {**FEATURE_DIVISIONS, "Heavyweight": 255}

# The promotion's name as it appears in title-bout labels.
PROMOTION = "GCL"

# Cleaned methods that never count as decided bouts.
DROPPED_METHODS = ["dq", "tko - doctor's stoppage"]
UNDECIDED_OUTCOMES = ["D/D", "NC/NC"]

# The nine strike and takedown families recorded as ``x of y`` per round.
FAMILIES = ["total_str", "sig_str", "td", "head", "body", "leg", "distance", "clinch", "ground"]
# Per-round counters and the raw cell each comes from.
COUNTERS = {"knockdowns": "kd", "sub_attempted": "sub_att", "reversals": "rev"}
MEASURES = (
    [f"{f}_{s}" for f in FAMILIES for s in ("landed", "attempted")]
    + ["knockdowns", "sub_attempted", "reversals", "control_time"]
)
ROUND_MEASURES = (
    ["knockdowns", "sub_attempted", "reversals", "control_time"]
    + [f"{f}_{s}" for f in FAMILIES for s in ("landed", "attempted")]
)


def division_labels(divisions: dict[str, int], promotion: str = PROMOTION) -> dict[str, int]:
    """The exact raw labels of the kept divisions: regular, title and interim title."""
    labels = {}
    for name, pounds in divisions.items():
        labels[f"{name} Bout"] = pounds
        labels[f"{promotion} {name} Title Bout"] = pounds
        labels[f"{promotion} Interim {name} Title Bout"] = pounds
    return labels


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the smallest by ``order``, then by the other columns."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, "_first.*").select(*df.columns)


def clean_events(event_details: DataFrame) -> DataFrame:
    """Typed events: cleaned lower-case name and parsed date, one row per name."""
    typed = event_details.select(
        P.key_text(F.col("event")).alias("event"),
        P.event_date(F.col("date")).alias("date"),
        "scraped_at",
        "url",
    ).where(F.col("event").isNotNull() & F.col("date").isNotNull())
    return first_per_key(typed, ["event"], ["scraped_at", "url"]).select("event", "date")


def _results_typed(
    fight_results: DataFrame, divisions: dict[str, int], promotion: str
) -> DataFrame:
    labels = division_labels(divisions, promotion)
    pounds = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    method = P.key_text(F.col("method"))
    names = F.split(F.col("bout"), " vs. ")
    return fight_results.select(
        "url",
        "scraped_at",
        F.col("outcome").alias("raw_outcome"),
        F.col("weightclass").alias("raw_weightclass"),
        P.key_text(F.col("event")).alias("event"),
        P.key_text(F.col("bout")).alias("bout"),
        F.when(F.col("outcome") == "W/L", 1).otherwise(0).alias("outcome"),
        F.try_element_at(pounds, F.col("weightclass")).alias("weightclass"),
        F.when(method.contains("decision"), F.lit("decision")).otherwise(method).alias("method"),
        F.trim(F.col("round")).try_cast("int").alias("round"),
        P.clock_seconds(F.col("time")).alias("time"),
        P.squish(F.get(names, 0)).alias("fighter_a"),
        P.squish(F.get(names, 1)).alias("fighter_b"),
    )


def _results_filters(t: DataFrame) -> list[tuple[str, Column]]:
    """(reason, keep-condition) pairs, in the order rows are judged."""
    return [
        ("null_field", F.col("raw_outcome").isNotNull()
         & F.col("raw_weightclass").isNotNull()
         & F.col("bout").isNotNull() & F.col("event").isNotNull()),
        ("no_decision", ~F.col("raw_outcome").isin(UNDECIDED_OUTCOMES)),
        ("division", F.col("weightclass").isNotNull()),
        ("method", ~F.coalesce(F.col("method"), F.lit("")).isin(DROPPED_METHODS)),
    ]


def total_time(round_: Column, time: Column, missing_clock: str = "original") -> Column:
    """Seconds fought: clock plus five minutes per earlier round.

    With no clock the ``original`` reading is ``(2*round - 1) * 300``, the
    ``corrected`` one ``round * 300``.
    """
    if missing_clock == "corrected":
        fallback = round_ * 300
    else:
        fallback = (round_ * 2 - 1) * 300
    return F.coalesce(time + (round_ - 1) * 300, fallback)


def results_with_scrape(
    fight_results: DataFrame,
    events: DataFrame,
    divisions: dict[str, int] | None = None,
    promotion: str = PROMOTION,
    missing_clock: str = "original",
    every_division: bool = False,
) -> DataFrame:
    """Typed decided results with ``scraped_at`` kept, one row per url.

    With ``every_division`` bouts of other divisions stay too, without a weight limit.
    """
    t = _results_typed(fight_results, divisions or FEATURE_DIVISIONS, promotion)
    for reason, keep in _results_filters(t):
        if not (every_division and reason == "division"):
            t = t.where(keep)
    t = t.join(events, "event")
    t = t.withColumn("total_time", total_time(F.col("round"), F.col("time"), missing_clock))
    cols = ["url", "event", "bout", "outcome", "weightclass", "method", "round", "time",
            "fighter_a", "fighter_b", "date", "total_time", "scraped_at"]
    return first_per_key(t.select(*cols), ["url"], ["scraped_at"])


def clean_results(
    fight_results: DataFrame,
    events: DataFrame,
    divisions: dict[str, int] | None = None,
    promotion: str = PROMOTION,
    missing_clock: str = "original",
) -> DataFrame:
    """Typed decided bouts in the kept divisions with both names and event date."""
    return results_with_scrape(
        fight_results, events, divisions, promotion, missing_clock
    ).drop("scraped_at")


def _profiles_typed(fighter_tott: DataFrame) -> DataFrame:
    return fighter_tott.select(
        P.squish(F.col("fighter")).alias("fighter"),
        P.height_inches(F.col("height")).alias("height"),
        P.weight_pounds(F.col("weight")).alias("weight"),
        P.reach_inches(F.col("reach")).alias("reach"),
        P.birth_date(F.col("dob")).alias("dob"),
        F.col("dob").alias("raw_dob"),
        "scraped_at",
        "url",
    )


def _profiles_filters(deny: Iterable[str]) -> list[tuple[str, Column]]:
    deny = list(deny)
    not_denied = ~F.col("fighter").isin(deny) if deny else F.lit(True)
    return [
        ("denied", F.col("fighter").isNotNull() & not_denied),
        ("short_dob", F.coalesce(F.length("raw_dob") > 3, F.lit(False))),
        ("unparsed", F.col("height").isNotNull() & F.col("weight").isNotNull()
         & F.col("reach").isNotNull() & F.col("dob").isNotNull()),
    ]


def clean_profiles(fighter_tott: DataFrame, deny: Iterable[str] = ()) -> DataFrame:
    """One valid profile per cleaned name: sizes in inches and pounds, birth date."""
    t = _profiles_typed(fighter_tott)
    for _, keep in _profiles_filters(deny):
        t = t.where(keep)
    t = t.select("fighter", "height", "weight", "reach", "dob", "scraped_at", "url")
    return first_per_key(t, ["fighter"], ["scraped_at", "url"]).select(
        "fighter", "height", "weight", "reach", "dob"
    )


def _rounds_typed(fight_stats: DataFrame) -> DataFrame:
    cols = [
        P.key_text(F.col("event")).alias("event"),
        P.key_text(F.col("bout")).alias("bout"),
        P.round_number(F.col("round")).alias("round"),
        P.squish(F.col("fighter")).alias("fighter"),
    ]
    cols += [P.number(F.col(raw)).alias(name) for name, raw in COUNTERS.items()]
    cols.append(P.clock_seconds(F.col("ctrl")).try_cast("double").alias("control_time"))
    for fam in FAMILIES:
        landed, attempted = P.landed_attempted(F.col(fam))
        cols += [landed.alias(f"{fam}_landed"), attempted.alias(f"{fam}_attempted")]
    raw = [F.col(c).alias(f"raw_{c}") for c in fight_stats.columns]
    return fight_stats.select(*cols, *raw)


ROUND_COLUMNS = ["event", "bout", "round", "fighter"] + ROUND_MEASURES


def clean_rounds(fight_stats: DataFrame) -> DataFrame:
    """Typed per-round statistics; exact repeated raw rows count once.

    Rows are hash-partitioned by (event, bout, fighter) before deduplication so
    that the roll-up to bout sides reuses the same partitioning with no
    further exchange. Incomplete rows are dropped after deduplication: a
    filter on the parsed values placed before it would be pushed under the
    parsing projection and parse every cell twice.
    """
    t = _rounds_typed(fight_stats)
    t = t.repartition("event", "bout", "fighter")
    key = ["event", "bout", "fighter"] + [c for c in t.columns if c.startswith("raw_")]
    # A cleaned key is NULL exactly when its raw text is, so the key checks read
    # the raw columns and need no second pass of the white-space clean-up.
    complete = F.lit(True)
    for c in ROUND_COLUMNS:
        source = f"raw_{c}" if c in ("event", "bout", "fighter") else c
        complete = complete & F.col(source).isNotNull()
    return t.dropDuplicates(key).where(complete).select(*ROUND_COLUMNS)


def fighter_weight_classes(profiles: DataFrame) -> DataFrame:
    """Weight class of each profiled fighter by inclusive upper limits."""
    return profiles.select(
        "fighter", "weight", P.weight_class(F.col("weight")).alias("weight_class")
    )


def bout_durations(results: DataFrame) -> DataFrame:
    """Seconds fought in each kept bout."""
    return results.select("url", "round", "time", "total_time")


def _first_failure(reasons: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, keep in reasons:
        cond = ~F.coalesce(keep, F.lit(False))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def _repeat_counts(typed: DataFrame, key: Sequence[str], table: str, reason: str) -> DataFrame:
    """Rows beyond the first of each key among rows that passed every filter."""
    return (
        typed.groupBy(*key).count()
        .select(F.lit(table).alias("table"), F.lit(reason).alias("reason"),
                (F.col("count") - 1).alias("extra"))
    )


def raw_row_rejects(
    event_details: DataFrame,
    fight_results: DataFrame,
    fighter_tott: DataFrame,
    fight_stats: DataFrame,
    deny: Iterable[str] = (),
) -> DataFrame:
    """Rows each cleaning step drops, per raw table and first failing reason."""
    parts = []

    ev = event_details.select(
        P.key_text(F.col("event")).alias("event"),
        P.event_date(F.col("date")).alias("date"),
    )
    ev_reasons = [("null_field", F.col("event").isNotNull()),
                  ("unparsed_date", F.col("date").isNotNull())]
    ev = ev.withColumn("reason", _first_failure(ev_reasons))
    parts.append(ev.where(F.col("reason").isNotNull())
                 .select(F.lit("events").alias("table"), "reason", F.lit(1).alias("extra")))
    parts.append(_repeat_counts(ev.where(F.col("reason").isNull()), ["event"],
                                "events", "repeat_name"))

    events = clean_events(event_details)
    res = _results_typed(fight_results, FEATURE_DIVISIONS, PROMOTION)
    known = events.select("event", F.lit(True).alias("_known"))
    res = res.join(known, "event", "left")
    res_reasons = _results_filters(res) + [("unknown_event", F.col("_known").isNotNull())]
    res = res.withColumn("reason", _first_failure(res_reasons))
    parts.append(res.where(F.col("reason").isNotNull())
                 .select(F.lit("results").alias("table"), "reason", F.lit(1).alias("extra")))
    parts.append(_repeat_counts(res.where(F.col("reason").isNull()), ["url"],
                                "results", "repeat"))

    prof = _profiles_typed(fighter_tott)
    prof = prof.withColumn("reason", _first_failure(_profiles_filters(deny)))
    parts.append(prof.where(F.col("reason").isNotNull())
                 .select(F.lit("profiles").alias("table"), "reason", F.lit(1).alias("extra")))
    parts.append(_repeat_counts(prof.where(F.col("reason").isNull()), ["fighter"],
                                "profiles", "repeat_name"))

    rnd = _rounds_typed(fight_stats)
    complete = F.lit(True)
    for c in ROUND_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    rnd = rnd.withColumn("reason", F.when(~complete, "null_stat"))
    parts.append(rnd.where(F.col("reason").isNotNull())
                 .select(F.lit("rounds").alias("table"), "reason", F.lit(1).alias("extra")))
    raw_cols = [c for c in rnd.columns if c.startswith("raw_")]
    parts.append(_repeat_counts(rnd.where(F.col("reason").isNull()), raw_cols,
                                "rounds", "repeat"))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (
        out.groupBy("table", "reason").agg(F.sum("extra").cast("long").alias("rows"))
        .where(F.col("rows") > 0)
    )
