"""Exact deduplication by recursive hash partitioning and tables of complete texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.session import shared_dir

BUCKET_BYTES = 32 << 20  # distinct text that one table holds
FAN_OUT_BITS = 3


def _bucket(hashed: Column, depth: int) -> Column:
    """The leading ``depth`` groups of hash bits: one more group splits every bucket in eight."""
    return F.shiftrightunsigned(hashed, 64 - FAN_OUT_BITS * depth) if depth else F.lit(0).cast("long")


def partition_depth(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """How often buckets must be split until each one's distinct texts fit a table.

    Only hashes and lengths are read and shuffled. Copies count once, since a
    table holds a text once; a bucket with a single text is never split.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = docs.select(F.xxhash64(text).alias("hashed"), F.octet_length(text).alias("bytes")).groupBy(
        "hashed").agg(F.max("bytes").alias("bytes")).checkpoint()
    depth = 0
    while FAN_OUT_BITS * depth < 60:
        worst = sizes.groupBy(_bucket(F.col("hashed"), depth)).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("texts")).where("texts > 1").agg(
            F.max("bytes")).first()[0]
        if (worst or 0) <= bucket_bytes:
            break
        depth += 1
    return depth


def _spill(docs: DataFrame, depth: int) -> DataFrame:
    """Deal rows out by bucket: the shuffle files are the spill files of the last level."""
    return docs.repartition(max(1, 1 << FAN_OUT_BITS * depth, int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "bucket").sortWithinPartitions("bucket")


def duplicate_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group rows with identical texts; of each group the row with the largest doc_id stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256. A null text counts as empty. Of repeated rows with the same
    largest id exactly one is kept; a null id is smaller than all others.

    Every task first merges the copies it reads, so a text that a third of all
    rows share crosses the network once per task, with its rows' ids. Rows
    then meet in their bucket, where a hash table compares complete texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    depth = partition_depth(docs, bucket_bytes)
    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"))
                       .alias("member"), _bucket(F.xxhash64(text), depth).alias("bucket"), text.alias("text"))
    member = pa.struct([("doc_id", pa.int64()), ("row", pa.int64())])

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots: dict[str, int] = {}
            members: list[list] = []
            buckets = []
            for who, bucket, said in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                slot = slots.setdefault(said, len(slots))
                if slot == len(members):
                    members.append([])
                    buckets.append(bucket)
                members[slot].append(who)
            yield pa.record_batch([pa.array(members, pa.list_(member)), pa.array(buckets, pa.int64()),
                                   pa.array(list(slots), pa.string())], names=["members", "bucket", "text"])

    def match_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, slots = None, {}
        for batch in batches:
            digests, twins = [], []
            for own, said in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if own != bucket:
                    bucket, slots, digest_count = own, {}, {}
                if said not in slots:  # compares the complete text
                    digest = hashlib.sha256(said.encode()).hexdigest()
                    digest_count[digest] = digest_count.get(digest, -1) + 1
                    slots[said] = digest, digest_count[digest]
                digest, twin = slots[said]
                digests.append(digest)
                twins.append(twin)
            yield pa.record_batch([batch.column(0), pa.array(digests, pa.string()), pa.array(twins, pa.int32())],
                                  names=["members", "text_sha256", "twin"])

    merged = rows.mapInArrow(merge_copies, "members array<struct<doc_id:bigint,row:bigint>>, bucket bigint, text string")
    found = _spill(merged, depth).mapInArrow(
        match_texts, "members array<struct<doc_id:bigint,row:bigint>>, text_sha256 string, twin int").checkpoint()
    groups = found.groupBy("text_sha256", "twin").agg(
        F.max(F.array_max("members")).alias("keep"), F.sum(F.size("members")).cast("long").alias("group_size"))
    return found.join(groups, ["text_sha256", "twin"]).select(
        "text_sha256", "keep", "group_size", F.explode("members").alias("member")).select(
        "member.doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("member.row") == F.col("keep.row")).alias("kept"), "text_sha256")


def distinct_documents(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows that ``duplicate_groups`` keeps, with all their columns.

    The same two passes carry whole rows: tasks drop the copies they can see,
    then each bucket keeps one row for every text.
    """
    depth = partition_depth(docs, bucket_bytes)
    whole = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        _bucket(F.xxhash64(F.coalesce(F.col("text"), F.lit(""))), depth).alias("bucket"))

    def best_rows(table: pa.Table) -> pa.Table:
        rows = table.column("document").combine_chunks()
        rows = rows if isinstance(rows, pa.StructArray) else pa.concat_arrays(rows.chunks)
        best: dict[str, tuple[int, int]] = {}
        for i, (said, doc_id) in enumerate(zip(
                rows.field("text").to_pylist(), rows.field("doc_id").to_pylist(), strict=True)):
            rank = -(1 << 63) - 1 if doc_id is None else doc_id
            if (said or "") not in best or rank > best[said or ""][0]:
                best[said or ""] = rank, i
        return table.take(pa.array(sorted(i for _, i in best.values()), pa.int64()))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from best_rows(pa.Table.from_batches([batch])).to_batches()

    def keep_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = best_rows(table if held is None else pa.concat_tables([held, table]))
            last = held.column("bucket")[-1].as_py()
            buckets = held.column("bucket").to_pylist()
            closed = buckets.index(last)  # rows are sorted by bucket
            yield from held.slice(0, closed).to_batches()
            held = held.slice(closed)
        if held is not None:
            yield from held.to_batches()

    kept = _spill(whole.mapInArrow(keep, whole.schema), depth).mapInArrow(keep_by_bucket, whole.schema)
    return kept.select("document.*")
