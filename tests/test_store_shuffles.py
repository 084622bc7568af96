"""What store queries move between tasks: a list per fight side, and only facts that were asked for."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ringside.operators import store as S
from tests.conftest import most_rows

SHUFFLED = "shuffleRecordsWritten"


@pytest.fixture(scope="module")
def store(spark):
    """Made-up store: 200 fights, the n-th between fighters 2n and 2n + 1, with 23 facts a side."""
    day = F.date_add(F.lit(date(2020, 1, 1)), F.col("id").cast("int"))
    fights = spark.range(0, 200, 1, 1).select(
        "id", day.alias("date"), F.lit("decision").alias("method"), F.lit(900.0).alias("duration"),
        (F.col("id") * 2).alias("fighter_id"), (F.col("id") * 2 + 1).alias("opponent_id"), (F.col("id") * 2).alias("winner_id"))
    fighters = spark.range(400).select("id", F.concat(F.lit("N"), "id").alias("name"), F.lit(date(1990, 1, 1)).alias("date_of_birth"),
                                       F.lit("lightweight").alias("weight_class"))
    facts = spark.range(0, 400, 1, 4).select(
        F.floor(F.col("id") / 2).alias("fight_id"), F.col("id").alias("fighter_id"),
        F.inline(F.array(*[F.struct(F.lit(p).alias("property"), F.lit(m).cast("string").alias("modifier"),
                                    F.lit("total").alias("type"), (F.col("id") % 2 + 1.0).alias("value"))
                           for p, m, _ in S.FIGHT_FACTS])))
    return fighters, fights, facts


def test_facts_are_judged_side_by_side(store):
    fighters, fights, facts = store
    orphan = facts.where("fight_id = 3").withColumn("fight_id", F.lit(999).cast("long"))
    rejects = S.constraint_rejects(fighters, None, fights, facts.unionByName(orphan))
    assert {(r.rule, r.column) for r in rejects.collect()} == {("foreign_key", "fight_id")} and len(rejects.collect()) == 46
    assert most_rows(rejects, SHUFFLED) < 1000
