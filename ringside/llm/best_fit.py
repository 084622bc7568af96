"""Pack tokenised documents into fixed-length training sequences, best fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.word_units import slices, unit_encoder
from ringside.session import shared_dir

GROUP_PIECES = 50_000


class OpenBins:
    """A segment tree over remaining capacities: each node counts the open bins below it."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, bin_id: int) -> None:
        self.bins[remaining].append(bin_id)
        node = remaining + self.size
        while node:
            self.count[node] += 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the open bin with the least capacity of at least ``length``."""
        count, node = self.count, length + self.size
        while not count[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if count[2 * node] else 2 * node + 1
        remaining = node - self.size
        while node:
            count[node] -= 1
            node >>= 1
        return remaining, self.bins[remaining].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; ``lengths`` must be in descending order."""
    tree, opened = OpenBins(capacity), 0
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        found = tree.take_tightest(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        remaining, bins[i] = found
        offsets[i] = capacity - remaining
        if remaining > length:
            tree.add(remaining - length, int(bins[i]))
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32. Only long documents are cut."""
    end = np.uint32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_encoder(tokenizer)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[a:b], encoder.encode(texts[a:b]), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at: at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.record_batch(
                    [pa.array(x, t) for x, t in zip(
                        zip(*rows, strict=True),
                        (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign every token of ``docs`` a place in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Null and empty texts are one end token. Only the pieces' lengths are
    shuffled, never texts. They are dealt by hash into groups of about
    ``group_pieces``; each group is packed by itself, which costs at most a few
    unfilled sequences for every ten thousand full ones.
    """
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, end_id, capacity).checkpoint()
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"],
                                ascending=[False, True, True, True])
        bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=bins * groups + rows["pack_group"], offset=offsets).drop(
            columns="pack_group")

    return pieces.withColumn(
        "pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    ).groupBy("pack_group").applyInPandas(
        pack_group, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                    "sequence_id bigint, offset bigint")
