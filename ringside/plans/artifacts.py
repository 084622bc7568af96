"""Keyed, versioned artifacts in the shared folder: written tables and saved models.

An artifact is identified by a name and a key derived from its inputs (the
files of the tables it was built from and its settings). A finished version
carries a ``_DONE`` marker written last, so a job stopped half-way leaves an
unmarked folder that is never read, and the next run builds a new version.
Nothing is ever overwritten in place.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from ringside.session import shared_dir

DONE = "_DONE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder this job wrote to its final name (atomic on HDFS-like stores)."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not rename {source} to {target}")


def mark_done(spark: SparkSession, folder: str, meta: dict | None = None) -> None:
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{DONE}"), False)
    out.write(bytearray(json.dumps(meta or {}, default=str).encode()))
    out.close()


def read_meta(spark: SparkSession, folder: str) -> dict:
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{folder}/{DONE}"))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
    text = reader.readLine()
    reader.close()
    return json.loads(text or "{}")


def input_key(frames: Iterable[DataFrame], settings: dict | None = None) -> str:
    """A digest of the files behind ``frames``, their sizes and times, and of ``settings``."""
    h = hashlib.sha256()
    for df in frames:
        for f in sorted(df.inputFiles()):
            fs, path = _fs(df.sparkSession, f)
            status = fs.getFileStatus(path)
            h.update(f"{f} {status.getLen()} {status.getModificationTime()}\n".encode())
    h.update(json.dumps(settings or {}, sort_keys=True, default=str).encode())
    return h.hexdigest()[:20]


def finished_versions(spark: SparkSession, name: str, key: str) -> list[str]:
    """The folders of all finished versions of artifact ``name`` with ``key``."""
    fs, p = _fs(spark, f"{shared_dir(spark)}/artifacts/{name}/{key}")
    if not fs.exists(p):
        return []
    folders = sorted(status.getPath().toString() for status in fs.listStatus(p))
    return [folder for folder in folders if exists(spark, f"{folder}/{DONE}")]


def finished_version(spark: SparkSession, name: str, key: str) -> str | None:
    """The folder of a finished version of artifact ``name`` with ``key``, if any."""
    return next(iter(finished_versions(spark, name, key)), None)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest finished version folder under ``root``, if any."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    folders = sorted((s.getPath().toString() for s in fs.listStatus(p)), reverse=True)
    return next((folder for folder in folders if exists(spark, f"{folder}/{DONE}")), None)


def next_version(root: str) -> str:
    """A new folder under ``root`` that sorts after all earlier ones."""
    return f"{root}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def new_version(spark: SparkSession, name: str, key: str) -> str:
    return f"{shared_dir(spark)}/artifacts/{name}/{key}/v-{uuid.uuid4().hex}"


def table(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the finished table ``name``/``key``, building and writing it first if needed."""
    folder = finished_version(spark, name, key)
    if folder is None:
        folder = new_version(spark, name, key)
        build().write.mode("errorifexists").parquet(f"{folder}/data")
        mark_done(spark, folder)
    return spark.read.parquet(f"{folder}/data")
