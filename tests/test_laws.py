"""Laws of the history features: as-of lookups equal training rows, mirrored sides agree."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ringside.operators import bouts as B
from ringside.operators import features as FT
from ringside.operators import history as H
from ringside.plans.stages import Stages
from ringside.sources.raw import read_raw, read_raw_csv, write_csv
from tests.conftest import rows_of_spark, steps_of

SPEC = H.FeatureSpec(measures=("sig_str_landed", "sig_str_absorbed", "control_time_diff"),
                     gap_measures=("sig_str_landed", "sig_str_absorbed"))


def test_matchup_features_equal_training_rows(spark, small_dir):
    bouts = Stages(spark, small_dir).bouts
    table = FT.feature_table(bouts, SPEC)
    inputs = [c for c in table.columns if "precomp" in c]
    requests = table.select("fighter", "opponent", "date").distinct()
    got = FT.matchup_features(requests, bouts, SPEC).select("fighter", "opponent", "date", *inputs)
    want = table.select("fighter", "opponent", "date", *inputs).distinct()
    assert rows_of_spark(got) == rows_of_spark(want)


def test_unknown_names_get_zero_history(spark, small_dir):
    bouts = Stages(spark, small_dir).bouts
    # Invented names that appear in no table, made up for the test.
    req = spark.createDataFrame([("Nobody Known", "Also Unknown", "2030-01-01")],
                                "fighter string, opponent string, date string").select(
        "fighter", "opponent", F.to_date("date").alias("date"))
    row = FT.matchup_features(req, bouts, SPEC).first().asDict()
    assert all(v == 0.0 for k, v in row.items() if "precomp" in k)


def test_mirrored_sides_have_opposite_gaps(spark, small_dir):
    bouts = Stages(spark, small_dir).bouts
    table = FT.feature_table(bouts, SPEC)
    gap = "precomp_avg_sig_str_landed_vs_opp"
    a = table.select("event", "bout", "fighter", "opponent", F.col(gap).alias("g"))
    b = a.select("event", "bout", F.col("fighter").alias("opponent"),
                 F.col("opponent").alias("fighter"), F.col("g").alias("h"))
    bad = a.join(b, ["event", "bout", "fighter", "opponent"]).where(
        F.abs(F.col("g") + F.col("h")) > 1e-9)
    assert bad.count() == 0


def test_later_bouts_never_change_earlier_history(spark, small_dir):
    bouts = Stages(spark, small_dir).bouts.cache()
    cut = "2012-01-01"
    full = FT.career_record(bouts).where(F.col("date") < cut)
    early = FT.career_record(bouts.where(F.col("date") < cut))
    assert rows_of_spark(full) == rows_of_spark(early)


def test_repartitioning_changes_nothing(spark, small_dir):
    bouts = Stages(spark, small_dir).bouts
    one = FT.career_record(bouts.repartition(1))
    many = FT.career_record(bouts.repartition(7, "event"))
    assert rows_of_spark(one) == rows_of_spark(many)


def test_csv_round_trip_keeps_quotes(spark, small_dir):
    raw = read_raw(spark, small_dir, "fighter_tott")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "fighter_tott")
    write_csv(raw, path)
    back = read_raw_csv(spark, path, "fighter_tott")
    assert rows_of_spark(back) == rows_of_spark(raw)
    assert back.where(F.col("height").contains('"')).count() > 0


def test_as_of_snapshot_equals_brute_force(spark, small_dir):
    from pyspark.sql import Window

    bouts = Stages(spark, small_dir).bouts
    means = FT.career_means(bouts, H.FeatureSpec(measures=("sig_str_landed",)))
    rows = means.join(bouts.select("event", "bout", "fighter", "age", "weight", "reach"),
                      ["event", "bout", "fighter"])
    # Requests on every bout day, the day after, and a day before any bout.
    req = bouts.select("fighter", "date").unionByName(
        bouts.select("fighter", F.date_add("date", 1).alias("date"))).unionByName(
        bouts.select("fighter", F.lit("1990-01-01").cast("date").alias("date"))).distinct()
    got = FT.as_of_snapshot(req, bouts, H.FeatureSpec(measures=("sig_str_landed",)))
    r, h = req.alias("r"), rows.alias("h")
    cand = r.join(h, (F.col("r.fighter") == F.col("h.fighter")) & (F.col("h.date") < F.col("r.date")))
    latest = Window.partitionBy("r.fighter", "r.date").orderBy(F.desc("h.date"), F.desc("h.bout"))
    want = cand.select(
        F.col("r.fighter").alias("fighter"), F.col("r.date").alias("date"),
        F.col("h.date").alias("last_bout_date"), "h.age", "h.weight", "h.reach",
        "h.avg_sig_str_landed", F.row_number().over(latest).alias("n"),
    ).where(F.col("n") == 1).drop("n")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_hot_fighter_career_equals_filtered_full_outputs(spark, small_dir):
    bouts = Stages(spark, small_dir).bouts
    spec = H.FeatureSpec(measures=("sig_str_landed",))
    got = FT.hot_fighter_career(bouts, top=3, spec=spec)
    full = FT.career_record(bouts, spec).join(
        FT.career_means(bouts, spec), ["event", "bout", "fighter", "date"])
    counts = sorted(((-r["count"], r.fighter) for r in bouts.groupBy("fighter").count().collect()))
    top = [f for _, f in counts[:3]]
    want = full.where(F.col("fighter").isin(top)).select(*got.columns)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_feature_table_shuffles_no_derived_columns(spark):
    kinds = {"date": "date", "outcome": "int", **dict.fromkeys(("event", "bout", "fighter", "opponent", "method"), "string")}
    columns = B.BOUT_COLUMNS + B.DIFF_COLUMNS
    table = FT.feature_table(spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'double')}" for c in columns)))
    widths = [step.output().size() for step in steps_of(table) if step.getClass().getSimpleName() == "ShuffleExchangeExec"]
    # Four values of a measure are enough for its eight features.
    assert widths and max(widths) < len(columns) + 4 * len(H.ALL_MEASURES) + 20
