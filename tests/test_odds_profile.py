"""Odds flattening and consensus, distribution profiles and the time split on small built rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from ringside.operators import profile as PR
from ringside.sources.raw import RAW_SCHEMAS

T0 = dt.datetime(2027, 1, 20, 9, 0)


def _book(key, markets):
    return {"key": key, "title": key.title(), "last_update": T0, "markets": markets}


def _market(key, outcomes):
    return {"key": key, "last_update": T0, "outcomes": [{"name": n, "price": p} for n, p in outcomes]}


@pytest.fixture(scope="module")
def feed(spark):
    # Invented bookmakers and prices, made up for the test.
    rows = [
        ("e1", "mma", T0, "Ana Bell", "Cara Dune", [
            _book("b1", [_market("h2h", [("Ana Bell", 1.8), ("Cara Dune", 2.1)]),
                         _market("h2h_lay", [("Ana Bell", 9.0), ("Cara Dune", 9.0)])]),
            _book("b2", [_market("h2h", [("Cara Dune", 2.3), ("Draw", 15.0), ("Ana Bell", 2.0)])]),
            _book("b3", []),
        ]),
        ("e2", "mma", T0 + dt.timedelta(days=40), "Eve Fox", "Gil Hart", []),
        ("e3", "mma", T0 + dt.timedelta(days=2), "Ivy Jo", "Kai Lu", [
            _book("b1", [_market("h2h", [("Ivy Jo", 1.5)])]),
        ]),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["odds_feed"])


def test_summary_matches_brute_force(spark):
    vals = [3.0, None, 1.0, 1.0, 7.0, 2.0, 2.0, -4.0]
    other = [5.0, 5.0, None, None, None, None, None, None]
    df = spark.createDataFrame(list(zip(vals, other, range(8))), "a double, b double, k int")
    got = {r.column: r for r in PR.summary(df, ["a", "b"]).collect()}
    a = sorted(v for v in vals if v is not None)
    assert got["a"].n == len(a)
    assert got["a"].mean == pytest.approx(statistics.mean(a))
    assert got["a"].stddev == pytest.approx(statistics.stdev(a))
    assert (got["a"].min, got["a"].max) == (min(a), max(a))
    assert got["a"].median == a[math.ceil(len(a) / 2) - 1]
    assert got["b"].n == 2 and got["b"].median == 5.0 and got["b"].stddev == 0.0


def test_quartiles_are_group_values_with_rank_within_one_percent(spark):
    rows = [(155, float(i % 97), float(i)) for i in range(2000)] + [(170, None, 1.0)]
    df = spark.createDataFrame(rows, "weightclass int, x double, y double")
    got = {(r.weightclass, r.measure): r for r in PR.quartiles_by_class(df, ["x", "y"]).collect()}
    assert (170, "x") not in got
    xs = sorted(float(i % 97) for i in range(2000))
    for q, v in ((0.25, got[(155, "x")].q25), (0.5, got[(155, "x")].q50),
                 (0.75, got[(155, "x")].q75)):
        assert v in xs
        lo, hi = xs.index(v), len(xs) - xs[::-1].index(v)
        assert lo - 20 <= q * len(xs) <= hi + 20
