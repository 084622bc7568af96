"""Store rules on small built rows: one bout's facts per fight, each reject rule, rejects that cascade."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

from pyspark.sql import functions as F

from ringside.operators import store as S
from ringside.operators.clean import MEASURES
from ringside.plans.store_build import STORE_TABLES, valid_rows

DAY, BORN = date(2020, 1, 1), date(1990, 1, 1)
FIGHTERS = "id long, name string, date_of_birth date, weight_class string"
FIGHTS = ("id long, date date, method string, duration double, fighter_id long, opponent_id long, winner_id long, "
          "url string")
FACTS = "fight_id long, fighter_id long, property string, modifier string, type string, value double"


def test_pair_that_meets_twice_a_day_stores_one_bout(spark):
    fighters = spark.range(1).select(F.explode(F.array(F.lit("A"), F.lit("B"))).alias("name")).select(
        S.name_id(F.col("name")).alias("id"), "name")
    profiles = spark.createDataFrame([("A", BORN), ("B", BORN)], "fighter string, dob date")
    totals = spark.createDataFrame(
        [("A", "B", DAY, "u1", 10.0), ("B", "A", DAY, "u1", 5.0), ("A", "B", DAY, "u2", 3.0), ("B", "A", DAY, "u2", 9.0)],
        "fighter string, opponent string, date date, url string, v double")
    totals = totals.select("*", *[F.col("v").alias(m) for m in MEASURES]).drop("v")
    ids = {r["name"]: r["id"] for r in fighters.collect()}
    fight = spark.createDataFrame([(DAY, min(ids.values()), max(ids.values()))], "date date, lo long, hi long").select(
        F.xxhash64("date", "lo", "hi").alias("id"))
    for stored, want in (("u2", {"A": 3.0, "B": 9.0}), ("u1", {"A": 10.0, "B": 5.0}), ("gone", {"A": 10.0, "B": 5.0})):
        facts = S.fight_fact_candidates(totals, fight.withColumn("url", F.lit(stored)), profiles, fighters)
        got = {(r["fighter_id"], r["value"]) for r in facts.where("property != 'age'").collect()}
        assert got == {(ids[n], v) for n, v in want.items()}, stored


def test_each_rule_rejects_and_takes_dependants_along(spark):
    fighters = spark.createDataFrame(
        [(1, "A", BORN, "lightweight"), (2, "B", BORN, "lightweight"), (3, "C", None, "lightweight"),
         (4, None, BORN, "lightweight"), (5, "E", BORN, "giant")], FIGHTERS)
    stats = spark.createDataFrame(
        [(1, "reach", "total", 70.0), (3, "reach", "total", 71.0), (None, "reach", "total", 72.0),
         (9, "reach", "total", 73.0), (2, "shoe", "total", 9.0)],
        "fighter_id long, property string, type string, value double")
    fights = spark.createDataFrame(
        [(7, DAY, "decision", 900.0, 1, 2, 1, "u1"), (8, date(2021, 1, 1), "overturned", 900.0, 1, 2, 1, "u2"),
         (9, None, "decision", 900.0, 1, 2, 1, "u3")], FIGHTS)
    facts = spark.createDataFrame(
        [(7, 1, "age", None, "total", 30.0), (8, 1, "age", None, "total", 31.0), (7, 2, "age", None, "total", None),
         (7, 2, "td", "landed", "total", 1.0), (7, 2, "td", "landed", "total", 1.0)], FACTS)
    tables = dict(zip(STORE_TABLES, (fighters, stats, fights, facts), strict=True))
    rejects = S.constraint_rejects(fighters, stats, fights, facts)
    got = sorted((r["table"], r["rule"], r["column"]) for r in rejects.collect())
    assert got == sorted([
        ("fighters", "not_null", "date_of_birth"), ("fighters", "not_null", "name"), ("fighters", "enum", "weight_class"),
        ("fighter_stats", "not_null", "fighter_id"), ("fighter_stats", "foreign_key", "fighter_id"),
        ("fighter_stats", "enum", "property"), ("fights", "enum", "method"), ("fights", "not_null", "date"),
        ("fight_stats", "not_null", "value"), ("fight_stats", "unique", "property"), ("fight_stats", "unique", "property")])
    kept = valid_rows(SimpleNamespace(tables=lambda: tables), rejects)
    assert {r["id"] for r in kept["fights"].collect()} == {7}
    assert [(r["fight_id"], r["fighter_id"]) for r in kept["fight_stats"].collect()] == [(7, 1)]
    assert {r["fighter_id"] for r in kept["fighter_stats"].collect()} == {1}
