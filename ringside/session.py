"""Session construction and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI evaluation, UTC dates, adaptive
# execution (runtime broadcast conversion, partition coalescing, skew splits).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Wide plans with many derived columns make constraint inference
    # exponential in planning time and memory; filters are written explicitly.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(
    app_name: str = "ringside",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the package defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables that driver and executors share.

    It is read from ``spark.checkpoint.dir``, or is the folder given to
    ``SparkContext.setCheckpointDir``. There is no default: a machine-local
    folder is not visible to other executors. The same setting always gives
    the same folder, so written artifacts are found again.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir")
    current = context._jsc.sc().getCheckpointDir()
    if path:
        if not current.isDefined():
            context.setCheckpointDir(path)
        return path.rstrip("/")
    if not current.isDefined():
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    # Spark checkpoints into a new folder below the given one.
    return current.get().rstrip("/").rpartition("/")[0]


def new_version_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one table version."""
    return f"{shared_dir(spark)}/{name}/v-{uuid.uuid4().hex}"
