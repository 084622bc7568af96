"""How both sides of a planned matchup did against the opponents they have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def common_opponents(results: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request and common opponent, with wins and losses of both sides before the date.

    ``results`` are decided bouts (fighter_a, fighter_b, date, outcome = 1 when
    a won) and ``requests`` hold fighter, opponent and date. Bouts with a missing
    name or with one name on both sides are left out.

    Each request starts from the side that has met fewer names and looks those up
    with the other side, so a very long career costs no more than its opponent's.
    """
    a, b = F.col("fighter_a"), F.col("fighter_b")
    sides = results.where((a != "") & (b != "") & (a != b)).select("date", F.inline(F.array(
        F.struct(a.alias("name"), b.alias("common"), (F.col("outcome") == 1).alias("won")),
        F.struct(b.alias("name"), a.alias("common"), (F.col("outcome") != 1).alias("won")))))
    # One row per pair; its list holds at most one entry per day on which the two met.
    met = sides.groupBy("name", "common", "date").agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"),
    ).groupBy("name", "common").agg(
        F.collect_list(F.struct("date", "wins", "losses")).alias("days")).checkpoint(eager=True)
    # Both grow with the number of fighters, so neither is ever sent to every task.
    known = met.groupBy("name").agg(F.count("*").alias("names")).hint("merge")

    def before(side: str) -> DataFrame:
        """``met`` as the record of ``side``, for a join that knows the date asked for."""
        return met.select(F.col("name").alias(side), "common", F.col("days").alias(f"{side}_days")).hint("merge")

    def counted(side: str, what: str) -> Column:
        return F.aggregate(F.filter(f"{side}_days", lambda day: day["date"] < F.col("date")), F.lit(0).cast("long"),
                           lambda total, day: total + day[what]).alias(f"{side}_{what}")

    asked = requests.select("fighter", "opponent", "date").distinct()
    for side in ("fighter", "opponent"):
        asked = asked.join(known.select(F.col("name").alias(side), F.col("names").alias(f"{side}_names")), side)
    swapped = F.col("fighter_names") > F.col("opponent_names")
    asked = asked.select("date", swapped.alias("swapped"), F.when(swapped, F.col("opponent")).otherwise(F.col("fighter")).alias("few"),
                         F.when(swapped, F.col("fighter")).otherwise(F.col("opponent")).alias("many"))
    few = asked.join(before("few"), "few").where((F.col("common") != F.col("few")) & (F.col("common") != F.col("many"))).select(
        *asked.columns, "common", counted("few", "wins"), counted("few", "losses")).where("few_wins + few_losses > 0")
    both = few.join(before("many"), ["many", "common"]).select(
        *few.columns, counted("many", "wins"), counted("many", "losses")).where("many_wins + many_losses > 0")

    def of(first: str, second: str, what: str = "") -> Column:
        return F.when(F.col("swapped"), F.col(second + what)).otherwise(F.col(first + what))

    return both.select(
        of("few", "many").alias("fighter"), of("many", "few").alias("opponent"), "date", "common",
        *[of(*pair, f"_{what}").alias(f"{side}_{what}") for side, pair in (("fighter", ("few", "many")), ("opponent", ("many", "few")))
          for what in ("wins", "losses")])
