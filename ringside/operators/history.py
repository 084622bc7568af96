"""Point-in-time history: what was known about each fighter before each bout.

For a bout of fighter ``f`` on day ``d`` the *career* is f's bouts with a
date before ``d`` and the *recent* frame those with ``d - 730 <= date < d``.
Bouts on the same day are never in each other's history.

Design for scale: bout sides are first reduced to one row per
(fighter, day) holding sums, counts, maxima and minima. A fighter's window
partition therefore holds at most one row per calendar day, however many
bouts a very busy fighter has, and the frames run over those daily rows
(``ROWS`` up to the previous day for the career, ``RANGE -730..-1`` days for
the recent frame). The finished daily history is joined back to bout sides on
(fighter, day), once for the fighter and once for the opponent; both joins
read the same exchange of the history table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import parse as P
from ringside.operators.bouts import SCALARS
from ringside.operators.clean import FAMILIES

# Measures summarised by the history features, in the feature table's order.
ALL_MEASURES = tuple(
    [x for s in SCALARS for x in (s, f"{s}_diff")]
    + [f"{f}_{s}" for f in FAMILIES for s in ("landed_diff", "attempted_diff", "absorbed_diff",
                                               "defended_diff", "landed", "attempted",
                                               "absorbed", "defended")]
)
# Measures compared with the opponent's history in the feature table.
GAP_MEASURES = tuple(
    m for m in ALL_MEASURES if not (m.endswith("_absorbed_diff") or m.endswith("_defended_diff"))
)
# Default measures of the narrow history queries.
DEFAULT_MEASURES = ("sig_str_landed", "sig_str_attempted", "td_landed", "knockdowns",
                    "control_time", "sig_str_landed_diff", "sig_str_absorbed")

# Method groups of the win-loss record by method, and their cleaned method text.
METHOD_GROUPS = {"ko": "ko/tko", "sub": "submission", "dec": "decision"}
# The older feature code looked the knockout method up under this spelling.
ORIGINAL_KO_METHOD = "t/ko"

SEMANTICS = ("original", "serving", "corrected")


@dataclass(frozen=True)
class FeatureSpec:
    """What the history features summarise and how.

    ``semantics`` picks one consistent reading of the original feature code:
    ``original`` keeps its numbers (knockout counts are always 0 and career
    losses by method are always 0), ``corrected`` fixes both, and ``serving``
    is ``original`` without the peak/valley swap for absorbed measures and
    with ratios taken only over positive divisors.
    """

    measures: Sequence[str] = DEFAULT_MEASURES
    gap_measures: Sequence[str] | None = None
    recent_days: int = 730
    semantics: str = "corrected"
    entity: str = "fighter"
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.semantics not in SEMANTICS:
            raise ValueError(f"semantics must be one of {SEMANTICS}")

    def gaps(self) -> list[str]:
        if self.gap_measures is not None:
            return list(self.gap_measures)
        return [m for m in self.measures if not m.endswith("_diff")]


def with_day(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn("day", F.unix_date(F.col(date_col)))


def _swapped(spec: FeatureSpec, measure: str) -> bool:
    return "absorbed" in measure and spec.semantics != "serving"


def _ratio(spec: FeatureSpec, a: Column, b: Column) -> Column:
    if spec.semantics == "serving":
        return F.when(b > 0, F.try_divide(a, b)).otherwise(F.lit(0.0)) + F.lit(0.0)
    return F.when(b != 0, F.try_divide(a, b)).otherwise(F.lit(0.0)) + F.lit(0.0)


def daily_history(
    bouts: DataFrame,
    spec: FeatureSpec,
    probes: DataFrame | None = None,
    seconds: str | None = None,
) -> DataFrame:
    """History features per (fighter, day), each over strictly earlier days; see ``daily_state``."""
    state = daily_state(bouts, spec, probes, seconds)
    out = [F.col(spec.entity), F.col("day"), (F.col("day") - F.col("prev_day")).cast("int").alias("gap_days"),
           *history_values(spec)]
    if seconds:
        out.append(F.coalesce(F.col("prior_secs"), F.lit(0)).cast("long").alias("prior_seconds"))
    return state.select(*out)


def daily_state(
    bouts: DataFrame,
    spec: FeatureSpec,
    probes: DataFrame | None = None,
    seconds: str | None = None,
) -> DataFrame:
    """What ``history_values`` needs per (fighter, day), each over strictly earlier days.

    It has half as many columns as the features, so wide features are best
    computed after the state was joined.

    ``bouts`` needs the entity, ``day``, ``outcome``, ``method`` and the
    measures. ``probes`` (entity, day) adds as-of rows for days without a bout;
    they carry no outcome or measures, so they never count as history.
    ``seconds`` names a duration column whose prior total is also returned.
    """
    e = spec.entity
    measures = list(spec.measures)
    cols = [e, "day", "outcome", "method", *measures] + ([seconds] if seconds else [])
    base = bouts.select(*cols)
    if probes is not None:
        empty = [F.lit(None).cast("int").alias("outcome"), F.lit(None).cast("string").alias("method")]
        empty += [F.lit(None).cast("double").alias(m) for m in measures]
        if seconds:
            empty.append(F.lit(None).cast("long").alias(seconds))
        base = base.unionByName(probes.select(e, "day", *empty))

    ko_text = METHOD_GROUPS["ko"] if spec.semantics == "corrected" else ORIGINAL_KO_METHOD
    methods = {**METHOD_GROUPS, "ko": ko_text}
    won, lost = F.col("outcome") == 1, F.col("outcome") == 0
    day_aggs = [F.count_if(won).alias("w"), F.count_if(lost).alias("l")]
    for g, text in methods.items():
        is_m = F.col("method") == text
        day_aggs += [F.count_if(is_m & won).alias(f"{g}_w"), F.count_if(is_m & lost).alias(f"{g}_l")]
    for i, m in enumerate(measures):
        c = F.col(m)
        day_aggs += [F.sum(c).alias(f"s{i}"), F.count(c).alias(f"c{i}"),
                     F.max(c).alias(f"mx{i}"), F.min(c).alias(f"mn{i}")]
    if seconds:
        day_aggs.append(F.sum(seconds).alias("secs"))
    # Dealt out before the aggregation, a row holds each measure once and not its four aggregates.
    daily = base.repartition(e, "day").groupBy(e, "day").agg(*day_aggs)

    order = Window.partitionBy(e).orderBy("day")
    career = order.rowsBetween(Window.unboundedPreceding, -1)
    recent = order.rangeBetween(-spec.recent_days, -1)

    win = [F.col(e), F.col("day"), F.lag("day").over(order).alias("prev_day")]
    win += [F.sum("w").over(career).alias("wins"), F.sum("l").over(career).alias("losses"),
            F.sum("w").over(recent).alias("recent_wins"),
            F.sum("l").over(recent).alias("recent_losses")]
    for g in methods:
        win += [F.sum(f"{g}_w").over(career).alias(f"{g}_wins"),
                F.sum(f"{g}_l").over(career).alias(f"{g}_losses"),
                F.sum(f"{g}_w").over(recent).alias(f"recent_{g}_wins"),
                F.sum(f"{g}_l").over(recent).alias(f"recent_{g}_losses")]
    for i, m in enumerate(measures):
        win += [
            F.try_divide(F.sum(f"s{i}").over(career), F.sum(f"c{i}").over(career)).alias(f"a{i}"),
            F.try_divide(F.sum(f"s{i}").over(recent), F.sum(f"c{i}").over(recent)).alias(f"r{i}"),
            F.max(f"mx{i}").over(career).alias(f"hi{i}"),
            F.min(f"mn{i}").over(career).alias(f"lo{i}"),
        ]
    if seconds:
        win.append(F.sum("secs").over(career).alias("prior_secs"))
    return daily.select(*win)


def history_values(spec: FeatureSpec, source: str = "", prefix: str = "") -> list[Column]:
    """The history features, named with ``prefix``, from the columns of ``daily_state`` named with ``source``."""
    zero = F.lit(0.0)

    def z(c: str) -> Column:
        return F.coalesce(F.col(f"{source}{c}").cast("double"), zero)

    out = {"wins": z("wins"), "losses": z("losses"),
           "recent_wins": z("recent_wins"), "recent_losses": z("recent_losses"),
           "win_ratio": P.safe_ratio(z("wins"), z("wins") + z("losses"))}
    for g in METHOD_GROUPS:
        wins = z(f"{g}_wins")
        losses = zero if spec.semantics == "original" or spec.semantics == "serving" else z(f"{g}_losses")
        out |= {f"{g}_wins": wins, f"{g}_losses": losses,
                f"{g}_win_ratio": P.safe_ratio(wins, wins + losses),
                f"{g}_loss_ratio": P.safe_ratio(losses, wins + losses),
                f"recent_{g}_wins": z(f"recent_{g}_wins"),
                f"recent_{g}_losses": z(f"recent_{g}_losses")}
    for i, m in enumerate(spec.measures):
        avg, rec = z(f"a{i}"), z(f"r{i}")
        hi, lo = z(f"hi{i}"), z(f"lo{i}")
        peak, valley = (lo, hi) if _swapped(spec, m) else (hi, lo)
        out |= {
            f"avg_{m}": avg, f"recent_avg_{m}": rec,
            f"{m}_peak": peak + zero, f"{m}_valley": valley + zero,
            f"avg_{m}_vs_peak": _ratio(spec, avg, peak),
            f"avg_{m}_vs_valley": _ratio(spec, avg, valley),
            f"recent_avg_{m}_vs_peak": _ratio(spec, rec, peak),
            f"recent_avg_{m}_vs_valley": _ratio(spec, rec, valley),
        }
    return [value.alias(f"{prefix}{name}") for name, value in out.items()]


RECORD_COLUMNS = ["wins", "losses", "recent_wins", "recent_losses", "win_ratio"]


def method_columns() -> list[str]:
    cols = []
    for g in METHOD_GROUPS:
        cols += [f"{g}_wins", f"{g}_losses", f"{g}_win_ratio", f"{g}_loss_ratio",
                 f"recent_{g}_wins", f"recent_{g}_losses"]
    return cols


def mean_columns(measures: Sequence[str]) -> list[str]:
    return [x for m in measures for x in (f"avg_{m}", f"recent_avg_{m}")]


def peak_columns(measures: Sequence[str]) -> list[str]:
    return [x for m in measures for x in (
        f"{m}_peak", f"{m}_valley", f"avg_{m}_vs_peak", f"avg_{m}_vs_valley",
        f"recent_avg_{m}_vs_peak", f"recent_avg_{m}_vs_valley")]


def history_columns(measures: Sequence[str]) -> list[str]:
    """The per-measure history columns of the feature table, then record and methods."""
    cols = []
    for m in measures:
        cols += [f"avg_{m}", f"recent_avg_{m}", f"{m}_peak", f"{m}_valley",
                 f"avg_{m}_vs_peak", f"avg_{m}_vs_valley",
                 f"recent_avg_{m}_vs_peak", f"recent_avg_{m}_vs_valley"]
    return cols + RECORD_COLUMNS + method_columns()


def gap_columns(measures: Sequence[str]) -> list[str]:
    means = [x for m in measures for x in (f"avg_{m}", f"recent_avg_{m}")]
    peaks = [x for m in measures for x in (f"{m}_peak", f"{m}_valley")]
    return means + peaks


def attach_history(bouts: DataFrame, spec: FeatureSpec, columns: Sequence[str]) -> DataFrame:
    """Bout sides with the fighter's history ``columns`` as of the bout day."""
    b = with_day(bouts)
    hist = daily_history(b, spec).select(spec.entity, "day", *columns)
    return b.join(hist, [spec.entity, "day"]).drop("day")


def history_with_opponent(
    bouts: DataFrame, spec: FeatureSpec, columns: Sequence[str], prefix: str = "opponent_"
) -> DataFrame:
    """Bout sides with own history and the opponent's history for the same day."""
    b = with_day(bouts)
    hist = daily_history(b, spec).select(spec.entity, "day", *columns)
    opp = hist.select(
        F.col(spec.entity).alias("opponent"), "day",
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    return b.join(hist, [spec.entity, "day"]).join(opp, ["opponent", "day"]).drop("day")


def opponent_gaps(df: DataFrame, measures: Sequence[str], own: str = "", opp: str = "opponent_",
                  out_prefix: str = "") -> list[Column]:
    return [
        (F.col(f"{own}{c}") - F.col(f"{opp}{c}")).alias(f"{out_prefix}{c}_vs_opp")
        for c in gap_columns(measures)
    ]
