"""Raw tables fed from stored pages: any order of arrival, copies, stops and restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from ringside.plans import extraction as X
from ringside.plans.stages import Stages
from ringside.streaming.raw_tables import stream_raw_tables


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    stages = Stages(spark, small_dir)
    return {name: stages.raw(name).cache() for name in X.RAW_FROM_PAGES}


@pytest.fixture(scope="module")
def pages(spark, small_dir):
    return Stages(spark, small_dir).raw("web_pages").cache()

INDEX, EVENT = "http://stats.example.test/statistics/events", "http://stats.example.test/event-details/1"


def test_refresh_returns_new_events_once(spark, raw, pages):
    first = X.refresh(spark, pages.where(~F.col("url").contains("/fight-details/")), raw)
    assert not first.isEmpty() and first.columns == X.INDEX_COLUMNS
    # The bouts' pages arrive later: no new event, but their results are added.
    results = X.raw_log(spark, raw).added("fight_results").count()
    assert X.refresh(spark, pages, raw).isEmpty() and X.raw_log(spark, raw).added("fight_results").count() > results
    assert X.refresh(spark, pages, raw).isEmpty()
