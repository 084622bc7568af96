"""History queries over the bout-side table, and the full feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.operators import bouts as B
from ringside.operators import history as H

KEYS = ["event", "bout", "fighter"]


def career_record(bouts: DataFrame, spec: H.FeatureSpec | None = None) -> DataFrame:
    """Win-loss record going into each bout, over the career and the last 730 days."""
    spec = spec or H.FeatureSpec()
    return H.attach_history(bouts, spec, H.RECORD_COLUMNS).select(
        *KEYS, "date", *H.RECORD_COLUMNS
    )


def method_record(bouts: DataFrame, spec: H.FeatureSpec | None = None) -> DataFrame:
    """Wins and losses by knockout, submission and decision going into each bout."""
    spec = spec or H.FeatureSpec()
    cols = H.method_columns()
    return H.attach_history(bouts, spec, cols).select(*KEYS, "date", *cols)


def career_means(bouts: DataFrame, spec: H.FeatureSpec | None = None) -> DataFrame:
    """Career and recent means of the chosen measures going into each bout."""
    spec = spec or H.FeatureSpec()
    cols = H.mean_columns(spec.measures)
    return H.attach_history(bouts, spec, cols).select(*KEYS, "date", *cols)


def peak_valley_form(bouts: DataFrame, spec: H.FeatureSpec | None = None) -> DataFrame:
    """Career best and worst of each measure and how the means compare with them."""
    spec = spec or H.FeatureSpec()
    cols = H.peak_columns(spec.measures)
    return H.attach_history(bouts, spec, cols).select(*KEYS, "date", *cols)


def opponent_history_gaps(bouts: DataFrame, spec: H.FeatureSpec | None = None) -> DataFrame:
    """Own history minus the opponent's for the same bout: means, peaks and valleys."""
    spec = spec or H.FeatureSpec()
    gaps = spec.gaps()
    cols = H.gap_columns(gaps)
    joined = H.history_with_opponent(bouts, spec, cols)
    return joined.select(*KEYS, "opponent", *H.opponent_gaps(joined, gaps))


def days_since_last_bout(bouts: DataFrame, spec: H.FeatureSpec | None = None) -> DataFrame:
    """Days each fighter rested before each bout; NULL before a first bout."""
    spec = spec or H.FeatureSpec(measures=())
    return H.attach_history(bouts, spec, ["gap_days"]).select(*KEYS, "date", "gap_days")


def cumulative_fight_time(totals: DataFrame, results: DataFrame) -> DataFrame:
    """Seconds each fighter and their opponent had fought before each bout.

    ``totals`` are bout sides with the url of their result; opponents are
    probed on the bout day, so an opponent without stats for this bout still
    gets their earlier seconds.
    """
    spec = H.FeatureSpec(measures=())
    t = totals.join(results.select("url", "total_time"), "url")
    t = H.with_day(t).withColumn("total_time", F.col("total_time").cast("long"))
    probes = t.select(F.col("opponent").alias("fighter"), "day").where(F.col("fighter").isNotNull())
    hist = H.daily_history(t, spec, probes=probes, seconds="total_time").select(
        "fighter", "day", "prior_seconds")
    opp = hist.select(F.col("fighter").alias("opponent"), "day",
                      F.col("prior_seconds").alias("opponent_prior_seconds"))
    return (
        t.join(hist, ["fighter", "day"])
        .join(opp, ["opponent", "day"])
        .select(*KEYS, "opponent", "date", "prior_seconds",
                F.coalesce("opponent_prior_seconds", F.lit(0)).cast("long")
                .alias("opponent_prior_seconds"))
    )


def hot_fighter_career(bouts: DataFrame, top: int = 10,
                       spec: H.FeatureSpec | None = None) -> DataFrame:
    """Every point-in-time row of the ``top`` busiest fighters (record and means)."""
    spec = spec or H.FeatureSpec(measures=("sig_str_landed",))
    cols = ["wins", "losses", "avg_sig_str_landed", "recent_avg_sig_str_landed"]
    rows = H.attach_history(bouts, spec, cols)
    busiest = (
        bouts.groupBy("fighter").count()
        .orderBy(F.desc("count"), F.asc("fighter")).limit(top).select("fighter")
    )
    # ``busiest`` holds exactly ``top`` rows, so broadcasting it is bounded.
    return rows.join(F.broadcast(busiest), "fighter").select(*KEYS, "date", *cols)


def feature_table(bouts: DataFrame, spec: H.FeatureSpec | None = None) -> DataFrame:
    """The full feature table: bout columns, own and opponent history, and gaps.

    With the default measures this is 120 + 711 + 711 + 272 = 1,814 columns.
    Own and opponent history come from one daily table joined twice; its ratios
    are computed after the joins, so they are not shuffled.
    """
    spec = spec or H.FeatureSpec(measures=H.ALL_MEASURES, gap_measures=H.GAP_MEASURES)
    cols = H.history_columns(spec.measures)
    b = H.with_day(bouts)
    state = H.daily_state(b, spec).drop("prev_day")
    known = [c for c in state.columns if c not in (spec.entity, "day")]
    own = state.select(spec.entity, "day", *[F.col(c).alias(f"own_{c}") for c in known])
    opp = state.select(F.col(spec.entity).alias("opponent"), "day", *[F.col(c).alias(f"other_{c}") for c in known])
    joined = b.join(own, [spec.entity, "day"]).join(opp, ["opponent", "day"]).select(
        *b.columns, *H.history_values(spec, "own_", "precomp_"), *H.history_values(spec, "other_", "opponent_precomp_"))
    gaps = H.opponent_gaps(joined, spec.gaps(), own="precomp_", opp="opponent_precomp_",
                           out_prefix="precomp_")
    bout_cols = B.BOUT_COLUMNS + B.DIFF_COLUMNS
    return joined.select(
        *bout_cols,
        *[f"precomp_{c}" for c in cols],
        *[f"opponent_precomp_{c}" for c in cols],
        *gaps,
    )


def matchup_history(requests: DataFrame, bouts: DataFrame,
                    spec: H.FeatureSpec | None = None,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """As-of history for requested (fighter, opponent, date) matchups, fought or not.

    Requests are added to the daily history as probe days without outcome or
    measures, so they see exactly the bouts before their date; a name with no
    bouts gets all zeros.
    """
    spec = spec or H.FeatureSpec(measures=("sig_str_landed",))
    cols = list(columns or ["wins", "losses", "win_ratio", "avg_sig_str_landed",
                            "recent_avg_sig_str_landed", "sig_str_landed_peak"])
    req = H.with_day(requests)
    probes = req.select(F.col("fighter").alias(spec.entity), "day").unionByName(
        req.select(F.col("opponent").alias(spec.entity), "day")
    ).distinct()
    hist = H.daily_history(H.with_day(bouts), spec, probes=probes).select(
        spec.entity, "day", *cols
    )
    own = hist.withColumnRenamed(spec.entity, "fighter")
    opp = hist.select(F.col(spec.entity).alias("opponent"), "day",
                      *[F.col(c).alias(f"opponent_{c}") for c in cols])
    out = req.join(own, ["fighter", "day"]).join(opp, ["opponent", "day"])
    extra = []
    if "avg_sig_str_landed" in cols:
        extra = [(F.col("avg_sig_str_landed") - F.col("opponent_avg_sig_str_landed"))
                 .alias("avg_sig_str_landed_vs_opp")]
    return out.select("fighter", "opponent", "date", *cols, *extra,
                      *[f"opponent_{c}" for c in cols])


def as_of_snapshot(fighter_requests: DataFrame, bouts: DataFrame,
                   spec: H.FeatureSpec | None = None) -> DataFrame:
    """Latest bout row of each requested fighter strictly before the request date.

    Bout rows are first reduced to the last one per (fighter, day) (larger bout
    text wins), so the as-of window holds at most one row per day per fighter;
    probes sort before real rows of their own day and therefore only see
    earlier days.
    """
    spec = spec or H.FeatureSpec(measures=("sig_str_landed",))
    b = H.with_day(bouts)
    hist = H.daily_history(b, spec).select("fighter", "day", "avg_sig_str_landed")
    last = b.groupBy("fighter", "day").agg(
        F.max(F.struct("bout", "date", "age", "weight", "reach")).alias("r")
    ).join(hist, ["fighter", "day"])
    snap = last.select(
        "fighter", "day", F.lit(1).alias("_real"),
        F.struct(F.col("r.date").alias("last_bout_date"), "r.age", "r.weight", "r.reach",
                 "avg_sig_str_landed").alias("snap"),
    )
    req = H.with_day(fighter_requests).select("fighter", "day", "date")
    probes = req.select("fighter", "day", F.lit(0).alias("_real"),
                        F.lit(None).cast(snap.schema["snap"].dataType).alias("snap"))
    w = (Window.partitionBy("fighter").orderBy("day", "_real")
         .rowsBetween(Window.unboundedPreceding, -1))
    seen = snap.unionByName(probes).select(
        "fighter", "day", "_real", F.last("snap", ignorenulls=True).over(w).alias("asof")
    ).where(F.col("_real") == 0).dropDuplicates(["fighter", "day"])
    return (
        req.join(seen, ["fighter", "day"])
        .where(F.col("asof").isNotNull())
        .select("fighter", "date", "asof.last_bout_date", "asof.age", "asof.weight",
                "asof.reach", "asof.avg_sig_str_landed")
    )


def matchup_features(requests: DataFrame, bouts: DataFrame,
                     spec: H.FeatureSpec | None = None) -> DataFrame:
    """Full-width model inputs for requested (fighter, opponent, date) matchups.

    The columns are named as in the feature table (``precomp_*``,
    ``opponent_precomp_*`` and ``precomp_*_vs_opp``), so a model trained on
    the feature table scores them directly. For a real bout the values equal
    its feature row; a name without bouts gets all zeros.
    """
    spec = spec or H.FeatureSpec(measures=H.ALL_MEASURES, gap_measures=H.GAP_MEASURES)
    cols = H.history_columns(spec.measures)
    req = H.with_day(requests)
    probes = req.select(F.col("fighter").alias(spec.entity), "day").unionByName(
        req.select(F.col("opponent").alias(spec.entity), "day")
    ).distinct()
    hist = H.daily_history(H.with_day(bouts), spec, probes=probes).select(
        spec.entity, "day", *[F.col(c).alias(f"precomp_{c}") for c in cols]
    )
    own = hist.withColumnRenamed(spec.entity, "fighter")
    opp = hist.select(
        F.col(spec.entity).alias("opponent"), "day",
        *[F.col(f"precomp_{c}").alias(f"opponent_precomp_{c}") for c in cols],
    )
    joined = req.join(own, ["fighter", "day"]).join(opp, ["opponent", "day"])
    gaps = H.opponent_gaps(joined, spec.gaps(), own="precomp_", opp="opponent_precomp_",
                           out_prefix="precomp_")
    return joined.select(
        "fighter", "opponent", "date",
        *[f"precomp_{c}" for c in cols],
        *[f"opponent_precomp_{c}" for c in cols],
        *gaps,
    )
