"""Write a corpus as packed token ids in document order, and read it back."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringside.llm.packed_ids import pack, unpack
from ringside.llm.word_units import slices, unit_encoder

SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int32())), ("n_tokens", pa.int64()),
    ("block_starts", pa.list_(pa.int32())), ("payload", pa.binary()),
])
SEGMENT_DDL = ("part int, segment int, doc_ids array<bigint>, lengths array<int>, n_tokens bigint, "
               "block_starts array<int>, payload binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      percentile: float = 0.9) -> None:
    """Encode ``text`` and write the ids to ``path`` in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Documents are range-partitioned on ``doc_id``; each part writes segments of
    whole documents (about two million characters) as rows of a Parquet file
    whose ``payload`` holds the packed blocks, so a lost task is redone and
    committed like any Spark write. Repeated ids keep all their rows.
    """
    end = np.uint32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = unit_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in slices(texts):
                coded = [x + end for x in encoder.encode(texts[a:b])]
                flat = np.frombuffer(b"".join(coded), "<u4")
                payload, starts = pack(flat, percentile)
                yield pa.record_batch([
                    pa.array([part], pa.int32()), pa.array([segment], pa.int32()),
                    pa.array([ids.slice(a, b - a).to_pylist()], SEGMENT.field("doc_ids").type),
                    pa.array([[len(x) // 4 for x in coded]], SEGMENT.field("lengths").type),
                    pa.array([len(flat)], pa.int64()),
                    pa.array([starts], SEGMENT.field("block_starts").type),
                    pa.array([payload], pa.binary()),
                ], schema=SEGMENT)
                segment += 1

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT_DDL).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. Sizes are summed per
    part first, so the only window over the whole corpus has a row per part.
    """
    stored = spark.read.schema(SEGMENT_DDL).parquet(path)
    sizes = stored.select("part", "segment", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.join(parts, "part").select(
        "part", "segment",
        (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ids = unpack(row["payload"], np.array(row["block_starts"]), row["n_tokens"])
                data, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(lengths)
                n = len(lengths)
                yield pa.record_batch({
                    "part": pa.array(np.full(n, row["part"], np.int32)),
                    "segment": pa.array(np.full(n, row["segment"], np.int32)),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "before": pa.array(ends - lengths), "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array(
                        [zlib.crc32(data[4 * (e - k): 4 * e]) for e, k in zip(ends, lengths, strict=True)],
                        pa.int64()),
                })

    read = stored.mapInArrow(decode, "part int, segment int, doc_id bigint, before bigint, "
                                     "n_tokens bigint, ids_crc32 bigint")
    return read.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
