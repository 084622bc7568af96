"""Referee, title-bout and fading-form records, scrape gaps, shared names and earlier facts, by hand."""

from __future__ import annotations

from datetime import date

import pytest

from ringside.operators import records as RC
from ringside.operators.raw_reports import scrape_gaps, shared_names

D1, D2, D3 = date(2020, 1, 1), date(2020, 12, 31), date(2023, 6, 1)


def test_referee_rates_count_earlier_days_only(spark):
    results = spark.createDataFrame(
        [("a", D1, "ko/tko"), ("b", D1, "decision"), ("c", D2, "submission"), ("d", D3, "other"), ("e", D3, "ko/tko")],
        "url string, date date, method string")
    raw = spark.createDataFrame(
        [("a", "Ann  Lee"), ("a", "Ann Lee "), ("b", "Ann Lee"), ("c", "Ann Lee"), ("d", "Ann Lee"), ("e", " ")],
        "url string, referee string")
    got = {r["url"]: tuple(r)[3:] for r in RC.referee_finish_rates(results, raw).collect()}
    assert got == {"a": (0, 0.0, 0.0, 0.0), "b": (0, 0.0, 0.0, 0.0), "c": (2, 0.5, 0.0, 0.5),
                   "d": (3, pytest.approx(1 / 3), pytest.approx(1 / 3), pytest.approx(1 / 3))}


def test_title_record_and_fading_form(spark):
    results = spark.createDataFrame(
        [("e1", "a vs. b", "u1", D1, "ko/tko", 1, "A", "B"), ("e2", "a vs. b", "u2", D2, "ko/tko", 0, "A", "B"),
         ("e3", "a vs. b", "u3", D3, "ko/tko", 1, "A", "B")],
        "event string, bout string, url string, date date, method string, outcome int, fighter_a string, fighter_b string")
    raw = spark.createDataFrame(
        [("u1", "GCL Interim Lightweight Title Bout"), ("u2", "Lightweight Bout"), ("u3", "Lightweight Bout")],
        "url string, weightclass string")
    bouts = spark.createDataFrame(
        [(e, "a vs. b", f, d, o if f == "A" else 1 - o, k) for e, d, o, k in
         [("e1", D1, 1, 4.0), ("e2", D2, 0, None), ("e3", D3, 1, 9.0)] for f in "AB"],
        "event string, bout string, fighter string, date date, outcome int, k double")
    got = {(r["event"], r["fighter"]): (r["title_wins"], r["title_losses"])
           for r in RC.title_bout_record(bouts, results, raw).collect()}
    assert got == {("e1", "A"): (0, 0), ("e1", "B"): (0, 0), ("e2", "A"): (1, 0), ("e2", "B"): (0, 1),
                   ("e3", "A"): (1, 0), ("e3", "B"): (0, 1)}
    form = {r["event"]: (r["rested_avg_k"], r["activity"])
            for r in RC.rest_adjusted_form(bouts, ["k"]).where("fighter = 'A'").collect()}
    assert form["e1"] == (0.0, 0.0) and form["e3"] == (0.0, 0.0)  # e3 comes after a rest of over 730 days
    assert form["e2"] == (pytest.approx(4.0), pytest.approx(0.5))  # 365 days after e1
    with pytest.raises(ValueError):
        RC.rest_adjusted_form(bouts, ["k"], half_life=1)


def test_scrape_gaps(spark):
    def table(rows, columns):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))

    raw = {
        "event_details": table([("One ", "e1"), ("Two", "e2"), ("Three", None)], "event url"),
        "fight_details": table([("ONE", "f1"), ("one", "f2")], "event url"),
        "fight_results": table([("One", "A vs.  B", "f1"), ("One", "C vs. D", "f3")], "event bout url"),
        "fight_stats": table([("one", "a vs. b")], "event bout"),
        "fighter_details": table([("p1",), ("p2",), ("p2",)], "url"),
        "fighter_tott": table([("p1",)], "url"),
    }
    pages = table([("e2", "<p>"), ("f2", ""), ("f3", None)], "url html")
    got = sorted(tuple(r) for r in scrape_gaps(raw, pages).collect())
    assert got == [("bouts", "e2", True), ("profile", "p2", False), ("result", "f2", False),
                   ("round_stats", "f3", False)]


def test_shared_names(spark):
    profiles = spark.createDataFrame(
        [("A  B", "u1", "Jul 13, 1990"), ("A B", "u2", "--"), ("A B", "u2", "--"), ("C", "u3", "--"), ("C", "u3", "--"),
         (None, "u4", "--"), (None, "u5", "--")], "fighter string, url string, dob string")
    results = spark.createDataFrame([("A B", "C"), ("C", "A B"), ("A B", "A B")], "fighter_a string, fighter_b string")
    assert [tuple(r) for r in shared_names(profiles, results).collect()] == [("A B", 2, 1, 3)]
