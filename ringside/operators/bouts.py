"""Bout sides: rounds rolled up per fighter and bout, oriented against the opponent.

A bout has two sides. Each side is matched to the result whose bout names it,
summed over its rounds, and joined to both fighters' profiles. Pairing the two
sides of a bout is an equi-join on (event, bout, opponent = fighter); there is
no "either side" theta join anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions import parse as P
from ringside.operators.clean import FAMILIES, MEASURES

# Measures compared with the opponent's as normalised differentials.
SCALARS = ["knockdowns", "reversals", "control_time", "age", "weight", "reach", "height"]
FAMILY_DERIVED = ["landed_diff", "attempted_diff", "absorbed", "defended",
                  "absorbed_diff", "defended_diff"]
DIFF_COLUMNS = (
    [f"{s}_diff" for s in SCALARS]
    + [f"{f}_{d}" for f in FAMILIES for d in FAMILY_DERIVED]
)


def result_sides(results: DataFrame) -> DataFrame:
    """Each result as two rows, one per named fighter, with the own-side outcome.

    When several results name the same fighter in the same event and bout,
    the one with the smaller url is kept.
    """
    sides = results.select(
        "event", "bout", "url", "date", "method",
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("fighter_a").alias("fighter"),
                     F.col("fighter_b").alias("opponent"), F.col("outcome").alias("outcome")),
            F.struct(F.lit(1).alias("side"), F.col("fighter_b").alias("fighter"),
                     F.col("fighter_a").alias("opponent"),
                     (F.lit(1) - F.col("outcome")).alias("outcome")),
        )).alias("s"),
    ).select("event", "bout", "url", "date", "method", "s.*").where(F.col("fighter").isNotNull())
    best = F.min(F.struct("url", "side", "opponent", "date", "method", "outcome")).alias("m")
    return sides.groupBy("event", "bout", "fighter").agg(best).select(
        "event", "bout", "fighter", "m.opponent", "m.date", "m.method", "m.outcome", "m.url"
    )


TOTALS_COLUMNS = ["event", "bout", "fighter", "opponent", "date", "method", "outcome"] + MEASURES


def bout_side_totals(rounds: DataFrame, results: DataFrame, keep_url: bool = False) -> DataFrame:
    """The 22 round measures summed per fighter and bout, with opponent and outcome.

    Rounds arrive hash-partitioned by (event, bout, fighter), so the sum runs
    without a further exchange; the result side table is small and is either
    shuffled to match or broadcast at run time by adaptive execution.
    """
    sums = rounds.groupBy("event", "bout", "fighter").agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )
    cols = TOTALS_COLUMNS + (["url"] if keep_url else [])
    return sums.join(result_sides(results), ["event", "bout", "fighter"]).select(*cols)


def _age(dob, date):
    return F.datediff(date, dob) / F.lit(365.25)


SIDES_COLUMNS = ["event", "bout", "fighter", "opponent", "date", "outcome", "method",
                 "weight", "height", "reach", "age", "opponent_weight", "opponent_height",
                 "opponent_reach", "opponent_age"]


def paired_sides(totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Bout sides with own and opponent totals and profiles, both sides complete.

    A side survives only when its fighter and opponent both have a profile and
    the opponent's side exists; then the opponent's side survives as well.
    """
    own = totals.alias("own")
    opp = totals.select(
        "event", "bout", F.col("fighter").alias("opponent"),
        *[F.col(m).alias(f"opponent_{m}") for m in MEASURES],
    )
    prof = profiles.select("fighter", "height", "weight", "reach", "dob")
    opp_prof = profiles.select(
        F.col("fighter").alias("opponent"),
        F.col("height").alias("opponent_height"),
        F.col("weight").alias("opponent_weight"),
        F.col("reach").alias("opponent_reach"),
        F.col("dob").alias("opponent_dob"),
    )
    paired = (
        own.join(opp, ["event", "bout", "opponent"])
        .join(prof, "fighter")
        .join(opp_prof, "opponent")
    )
    return paired.withColumn("age", _age(F.col("dob"), F.col("date"))).withColumn(
        "opponent_age", _age(F.col("opponent_dob"), F.col("date"))
    ).drop("dob", "opponent_dob")


def bout_sides_with_profiles(totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Kept bout sides with sizes and ages on the day, own and opponent's."""
    return paired_sides(totals, profiles).select(*SIDES_COLUMNS)


def differential_columns(df: DataFrame) -> list:
    """Per-bout comparisons with the opponent, as column expressions."""
    cols = [
        P.differential(F.col(s), F.col(f"opponent_{s}")).alias(f"{s}_diff") for s in SCALARS
    ]
    for fam in FAMILIES:
        landed, attempted = F.col(f"{fam}_landed"), F.col(f"{fam}_attempted")
        o_landed, o_attempted = F.col(f"opponent_{fam}_landed"), F.col(f"opponent_{fam}_attempted")
        absorbed = o_landed
        defended = F.greatest(o_attempted - o_landed, F.lit(0.0))
        cols += [
            P.differential(landed, o_landed).alias(f"{fam}_landed_diff"),
            P.differential(attempted, o_attempted).alias(f"{fam}_attempted_diff"),
            absorbed.alias(f"{fam}_absorbed"),
            defended.alias(f"{fam}_defended"),
            P.differential(absorbed, defended).alias(f"{fam}_absorbed_diff"),
            F.when(absorbed + defended == 0, F.lit(0.0))
            .otherwise(F.try_divide(defended, absorbed + defended))
            .alias(f"{fam}_defended_diff"),
        ]
    return cols


BOUT_COLUMNS = (
    ["date", "event", "bout", "fighter", "weight", "height", "reach", "age", "outcome",
     "method", "opponent"]
    + MEASURES
    + [f"opponent_{m}" for m in MEASURES]
    + ["opponent_weight", "opponent_height", "opponent_reach", "opponent_age"]
)


def bout_table(totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """The bout-side table: identity, own and opponent totals, and differentials.

    This is the input of every history feature: one row per kept
    (event, bout, fighter) with 120 columns.
    """
    paired = paired_sides(totals, profiles)
    return paired.select(*BOUT_COLUMNS, *differential_columns(paired))


def bout_differentials(totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Only the keys and the per-bout differential columns of the bout table."""
    return bout_table(totals, profiles).select("event", "bout", "fighter", *DIFF_COLUMNS)


def feature_drop_report(results: DataFrame, totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Bout sides lost while building features, by first failing reason."""
    sides = results.select(
        "event", "bout",
        F.explode(F.array(
            F.struct(F.col("fighter_a").alias("fighter"), F.col("fighter_b").alias("opponent")),
            F.struct(F.col("fighter_b").alias("fighter"), F.col("fighter_a").alias("opponent")),
        )).alias("s"),
    ).select("event", "bout", "s.fighter", "s.opponent")
    have = totals.select("event", "bout", "fighter").distinct()
    own_rounds = have.withColumn("_own_rounds", F.lit(True))
    opp_rounds = have.select("event", "bout", F.col("fighter").alias("opponent"),
                             F.lit(True).alias("_opp_rounds"))
    names = profiles.select("fighter").distinct()
    own_prof = names.withColumn("_own_prof", F.lit(True))
    opp_prof = names.select(F.col("fighter").alias("opponent"), F.lit(True).alias("_opp_prof"))
    judged = (
        sides.join(own_rounds, ["event", "bout", "fighter"], "left")
        .join(opp_rounds, ["event", "bout", "opponent"], "left")
        .join(own_prof, "fighter", "left")
        .join(opp_prof, "opponent", "left")
    )
    reason = (
        F.when(F.col("_own_rounds").isNull(), "own_rounds")
        .when(F.col("_own_prof").isNull() | F.col("fighter").isNull(), "own_profile")
        .when(F.col("_opp_rounds").isNull(), "opponent_rounds")
        .when(F.col("_opp_prof").isNull() | F.col("opponent").isNull(), "opponent_profile")
        .otherwise("kept")
    )
    return judged.groupBy(reason.alias("reason")).agg(F.count("*").alias("sides"))
