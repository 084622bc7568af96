"""Display-text parsers on odd cells: malformed text gives NULL, never an error."""

from __future__ import annotations

from pyspark.sql import functions as F

from ringside.functions import parse as P


def test_landed_attempted_edge_cells(spark):
    cells = ["19 of 32", " 3 of 7 ", "0 of 0", "5 of", "of 5", "1 of 2 of 3", "a of 2",
             "2.0 of 4", "", None, "12of30", "7 of -"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    landed, attempted = P.landed_attempted(F.col("c"))
    got = [(r.c, r.x, r.y) for r in df.select("c", landed.alias("x"), attempted.alias("y")).collect()]
    want = {"19 of 32": (19.0, 32.0), " 3 of 7 ": (3.0, 7.0), "0 of 0": (0.0, 0.0),
            "2.0 of 4": (2.0, 4.0), "a of 2": (None, 2.0), "7 of -": (7.0, None)}
    for c, x, y in got:
        assert (x, y) == want.get(c, (None, None)), c


def test_clock_and_sizes(spark):
    df = spark.createDataFrame([("4:20", '5\' 11"', '72"', "155 lbs.", "Round 2"),
                                ("--", "--", "--", "--", "Round x")],
                               "t string, h string, r string, w string, rd string")
    a, b = df.select(P.clock_seconds(F.col("t")), P.height_inches(F.col("h")),
                     P.reach_inches(F.col("r")), P.weight_pounds(F.col("w")),
                     P.round_number(F.col("rd"))).collect()
    assert tuple(a) == (260, 71.0, 72.0, 155.0, 2)
    assert all(v is None for v in b)
