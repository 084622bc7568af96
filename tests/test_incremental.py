"""The incremental record refresh equals a full rebuild after every increment."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ringside.operators import features as FT
from ringside.plans.incremental import RECORD_COLUMNS, refresh_record
from ringside.plans.stages import Stages
from tests.conftest import rows_of_spark


def _full(bouts):
    return rows_of_spark(FT.career_record(bouts).select(*RECORD_COLUMNS))


def test_late_and_new_bouts_match_full_rebuild(spark, small_dir):
    bouts = Stages(spark, small_dir).bouts.cache()
    root = tempfile.mkdtemp(prefix="record-state-")
    # First batch misses the newest bouts and a slice of older ones (late rows).
    first = bouts.where((F.col("date") < "2020-01-01")
                        & ~F.col("date").between("2005-01-01", "2008-12-31"))
    got, _ = refresh_record(spark, root, first)
    assert rows_of_spark(got) == _full(first)
    got, _ = refresh_record(spark, root, bouts)
    assert rows_of_spark(got) == _full(bouts)
    again, _ = refresh_record(spark, root, bouts)
    assert rows_of_spark(again) == _full(bouts)


def test_removed_bouts_leave_the_record(spark, small_dir):
    bouts = Stages(spark, small_dir).bouts.cache()
    root = tempfile.mkdtemp(prefix="record-state-")
    refresh_record(spark, root, bouts)
    fewer = bouts.where(F.col("date") < "2015-01-01")
    got, _ = refresh_record(spark, root, fewer)
    assert rows_of_spark(got) == _full(fewer)
