"""Point-in-time records of referees, title bouts and form that fades with time.

Every record is first summed per holder and day, so a window partition holds at
most one row per calendar day, and bouts of one day never count for each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import parse as P
from ringside.operators.bouts import result_sides
from ringside.operators.history import DEFAULT_MEASURES, METHOD_GROUPS

KEYS = ["event", "bout", "fighter"]
# Below this half-life the weights of late dates leave the range of a double.
SHORTEST_HALF_LIFE = 30


def _sums_before(rows: DataFrame, holder: str, sums: dict[str, Column]) -> DataFrame:
    """Per ``holder`` and date, each sum over the strictly earlier dates; 0 if there are none."""
    daily = rows.groupBy(holder, "date").agg(*[c.alias(n) for n, c in sums.items()])
    before = Window.partitionBy(holder).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(holder, "date", *[
        F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in sums])


def referee_finish_rates(results: DataFrame, fight_results: DataFrame) -> DataFrame:
    """For each bout, how its referee's earlier bouts ended.

    ``results`` are typed results of any division, ``fight_results`` the raw
    rows that name the referee. Bouts without a referee are left out.
    """
    referees = fight_results.select("url", P.squish(F.col("referee")).alias("referee")).where(
        "referee != ''").groupBy("url").agg(F.min("referee").alias("referee"))
    bouts = results.select("url", "date", "method").join(referees, "url")
    earlier = _sums_before(bouts, "referee", {
        "earlier_bouts": F.count("*"),
        **{g: F.count_if(F.col("method") == text) for g, text in METHOD_GROUPS.items()}})
    return bouts.join(earlier, ["referee", "date"]).select(
        "url", "referee", "date", "earlier_bouts",
        *[F.coalesce(F.try_divide(g, "earlier_bouts"), F.lit(0.0)).alias(f"{g}_share") for g in METHOD_GROUPS])


def title_bout_record(bouts: DataFrame, results: DataFrame, fight_results: DataFrame) -> DataFrame:
    """Each fighter's wins and losses in title bouts, interim ones included, before each bout."""
    titles = fight_results.where(P.squish(F.col("weightclass")).endswith("Title Bout")).select("url").distinct()
    title_sides = result_sides(results).join(titles, "url", "left_semi").select(*KEYS, F.lit(True).alias("title"))
    rows = bouts.select(*KEYS, "date", "outcome").join(title_sides, KEYS, "left")
    record = _sums_before(rows, "fighter", {
        "title_wins": F.count_if(F.col("title") & (F.col("outcome") == 1)),
        "title_losses": F.count_if(F.col("title") & (F.col("outcome") == 0))})
    return rows.join(record, ["fighter", "date"]).select(
        *KEYS, "date", F.col("title_wins").cast("double"), F.col("title_losses").cast("double"))


def rest_adjusted_form(bouts: DataFrame, measures: Sequence[str] = DEFAULT_MEASURES,
                       half_life: float = 365, recent_days: int = 730) -> DataFrame:
    """Means of the last ``recent_days`` in which a bout counts half after ``half_life`` days.

    ``activity`` is the sum of those weights: high for fighters who fought
    often and lately. A weight 0.5**((d - e) / half_life) splits into a factor
    of the earlier day e, summed in the window, and one of the current day d,
    which a mean does not need.
    """
    if half_life < SHORTEST_HALF_LIFE:
        raise ValueError(f"half_life must be at least {SHORTEST_HALF_LIFE} days")
    rows = bouts.select(*KEYS, "date", F.unix_date("date").alias("day"), *measures)
    weight = F.pow(F.lit(2.0), F.col("day") / F.lit(float(half_life)))
    daily = rows.groupBy("fighter", "day").agg(
        F.count("*").alias("n"), *[F.sum(m).alias(f"sum_{m}") for m in measures],
        *[F.count(m).alias(f"n_{m}") for m in measures])
    recent = Window.partitionBy("fighter").orderBy("day").rangeBetween(-recent_days, -1)

    def weighed(c: str) -> Column:
        return F.sum(F.col(c) * weight).over(recent)

    form = daily.select(
        "fighter", "day",
        *[F.coalesce(F.try_divide(weighed(f"sum_{m}"), weighed(f"n_{m}")), F.lit(0.0)).alias(f"rested_avg_{m}")
          for m in measures],
        F.coalesce(weighed("n") / weight, F.lit(0.0)).alias("activity"))
    return rows.select(*KEYS, "date", "day").join(form, ["fighter", "day"]).select(
        *KEYS, "date", *[f"rested_avg_{m}" for m in measures], "activity")
