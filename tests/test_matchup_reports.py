"""Common opponents and profile versions on small made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime

from pyspark.sql import functions as F

from ringside.operators.common_opponents import common_opponents
from ringside.operators.profile_versions import profile_versions
from ringside.plans import from_tables as Q
from tests.conftest import most_rows, rows_of_spark


def test_common_opponents_equal_a_count_by_hand(spark):
    draw, names = random.Random(3), ["A", "B", "C", "D", "E", None, ""]
    bouts = [(draw.choice(names), draw.choice(names), date(2020, 1, draw.randint(1, 9)), draw.randint(0, 1)) for _ in range(150)]
    requests = [("A", "B", date(2020, 1, 5)), ("A", "B", date(2020, 1, 5)), ("B", "A", date(2020, 1, 5)),
                ("C", "D", date(2020, 1, 9)), ("A", "Unknown", date(2020, 1, 9)), ("A", "B", date(2020, 1, 1))]

    def record(name, other, day):
        won = [o == 1 if a == name else o != 1 for a, b, d, o in bouts if d < day and (a, b) in ((name, other), (other, name))]
        return sum(won), len(won) - sum(won)

    expected = []
    for a, b, day in set(requests):
        for other in set("ABCDE") - {a, b}:
            if any(record(a, other, day)) and any(record(b, other, day)):
                expected.append((a, b, day, other, *record(a, other, day), *record(b, other, day)))
    found = common_opponents(spark.createDataFrame(bouts, "fighter_a string, fighter_b string, date date, outcome int"),
                             spark.createDataFrame(requests, "fighter string, opponent string, date date"))
    assert expected and rows_of_spark(found) == sorted(expected, key=repr)


def test_common_opponents_of_a_very_long_career_start_from_the_other_side(spark):
    """Made-up career: 3,000 opponents, asked about on 50 days against a fighter who met two of them."""
    bouts = spark.range(3000).selectExpr("'Busy' fighter_a", "concat('N', id) fighter_b", "date'2020-01-01' date", "1 outcome")
    bouts = bouts.union(spark.range(2).selectExpr("'Rare'", "concat('N', id)", "date'2020-01-02'", "0"))
    requests = spark.range(50).selectExpr("'Busy' fighter", "'Rare' opponent", "date_add(date'2021-01-01', cast(id as int)) date")
    found = common_opponents(bouts, requests)
    rows = found.collect()
    assert len(rows) == 100 and {tuple(r)[4:] for r in rows} == {(1, 0, 0, 1)}
    assert most_rows(found) < 10_000


def test_profiles_that_change_and_change_back(spark):
    def at(day):
        return datetime(2020, 1, day)

    known = ("Ann  Lee ", "5' 11\"", "155 lbs.", '72"', "Orthodox", "Jul 13, 1990", "u1")
    heavier = (*known[:2], "170 lbs.", *known[3:])
    partly = ("Ann Lee", "--", "--", "--", " ", "--", "u1")
    rows = [(*known, at(1)), (*known, at(1)), (*known, at(2)), (*heavier, at(3)), (*partly, at(3)), (*known, at(4)),
            (*partly, at(5)), (*partly, at(6)), ("Ann Lee", None, None, None, None, "soon", "u2", at(1))]
    found = profile_versions(spark.createDataFrame(
        rows, "fighter string, height string, weight string, reach string, stance string, dob string, url string, scraped_at timestamp"))
    one, none = (71.0, 72.0, "Orthodox", date(1990, 7, 13)), (None,) * 4
    versions = [("u1", 1, at(1), at(3), 155.0, one), ("u1", 2, at(3), at(4), 170.0, one), ("u1", 3, at(4), at(5), 155.0, one),
                ("u1", 4, at(5), None, None, none), ("u2", 1, at(1), None, None, none)]
    assert rows_of_spark(found) == sorted([
        (url, n, start, end, "Ann Lee", height, weight, reach, stance, dob)
        for url, n, start, end, weight, (height, reach, stance, dob) in versions], key=repr)


def test_laws_on_whole_tables(spark, small_dir):
    both = Q.common_opponents(spark, small_dir).cache()
    assert both.where("fighter_wins + fighter_losses < 1 or opponent_wins + opponent_losses < 1").isEmpty()
    versions = Q.profile_versions(spark, small_dir).cache()
    later = versions.select("url", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("next"))
    gaps = versions.join(later, ["url", "version"], "left").where(~F.col("valid_to").eqNullSafe(F.col("next")))
    assert gaps.isEmpty() and versions.select("url").distinct().count() == versions.where("version = 1").count()
