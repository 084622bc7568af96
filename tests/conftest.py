"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ringside.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    ckpt = tempfile.mkdtemp(prefix="ringside-ckpt-")
    session = build_session(
        "ringside-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": ckpt,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def norm(v):
    """Make a value comparable across engines: round floats, drop NaN and pandas NA."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if type(v).__name__ == "Timestamp":
        return v.to_pydatetime()
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def steps_of(df) -> list:
    """The operators that a collected ``df`` ran, as Spark's own plan nodes."""
    todo, found = [df._jdf.queryExecution().executedPlan()], []
    while todo:
        node = todo.pop()
        found.append(node)
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            children = node.children()
            todo += [children.apply(i) for i in range(children.size())]
    return found


def most_rows(df, metric: str = "numOutputRows") -> int:
    """The most rows that any operator of a collected ``df`` put out, or the largest value of another metric."""
    rows = [node.metrics().get(metric) for node in steps_of(df)]
    return max(r.get().value() for r in rows if r.isDefined())


def rows_of_pandas(pdf, columns) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    pdf = pdf.where(pdf.notna(), None)
    out = []
    for r in pdf.itertuples(index=False):
        vals = []
        for x in r:
            x = norm(x)
            if hasattr(x, "date") and type(x).__name__ == "datetime" and x.time().isoformat() == "00:00:00":
                x = x.date()
            vals.append(x)
        out.append(tuple(vals))
    return sorted(out, key=repr)
