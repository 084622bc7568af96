"""Join texts whose word shingles have a Jaccard similarity of at least a threshold.

Candidates come from a MinHash LSH forest: each tree sorts the texts' signatures,
and texts that share a prefix of a signature meet. Every candidate pair is then
verified on its complete shingle sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.components import connected_components
from ringside.llm.word_hashes import mix, shingles
from ringside.llm.word_units import slices
from ringside.session import shared_dir

SHINGLE_WORDS, THRESHOLD = 5, 0.8
TREES, LONGEST_PREFIX, RECALL = 20, 10, 0.999
BLOCK = 1_000  # texts of a bucket that one task compares with as many others
WORD = re.compile(r"\w+")


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def prefix_length(threshold: float, trees: int = TREES, longest: int = LONGEST_PREFIX,
                  recall: float = RECALL) -> int:
    """Shorten the matched prefix until pairs at the threshold meet in some tree often enough."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def signatures(hashes: np.ndarray, ends: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each text and tree, one hash of the signature's first ``length`` MinHash values."""
    starts = np.r_[0, ends[:-1]]
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    random = np.random.default_rng(7)
    found = np.zeros((trees, len(ends)), np.uint64)
    for tree in range(trees):
        for _ in range(length):
            factor = np.uint32(random.integers(1 << 31) * 2 + 1)
            least = np.minimum.reduceat(low * factor + high, starts)
            found[tree] = mix(found[tree] + least.astype(np.uint64) + np.uint64(tree + 1))
    return found.T


def _sign(docs: DataFrame, trees: int, length: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                hashes, ends = shingles(texts[a:b], _words, SHINGLE_WORDS)
                prefixes = signatures(hashes, ends, trees, length).view(np.int64)
                # The order of a text's shingles tells its words; copies share two such sums.
                order = mix(hashes + np.arange(len(hashes), dtype=np.uint64)
                            - np.repeat(np.r_[0, ends[:-1]], np.diff(np.r_[0, ends])).astype(np.uint64))
                starts = np.r_[0, ends[:-1]]
                yield pa.record_batch({
                    "row": batch.column("row").slice(a, b - a), "doc_id": batch.column("doc_id").slice(a, b - a),
                    "digest": batch.column("digest").slice(a, b - a),
                    "same": pa.array(np.add.reduceat(order, starts).view(np.int64)),
                    "words": pa.array(np.add.reduceat(mix(order), starts).view(np.int64)),
                    "prefixes": pa.FixedSizeListArray.from_arrays(
                        pa.array(prefixes.reshape(-1)), trees).cast(pa.list_(pa.int64())),
                })

    return docs.mapInArrow(sign, "row bigint, doc_id bigint, digest bigint, same bigint, words bigint, "
                                 "prefixes array<bigint>")


def _overlaps(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of shared shingles of each pair, from distinct (shingle, text) rows."""
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    both = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((n, int(column[b - 1]) - first + 1), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        both += part @ part.T
    return both


def _link_cell(tree: int, crossing: bool, rows: list[tuple], threshold: float) -> Iterator[tuple]:
    """Verify the pairs of one cell: for each linked text (row, linked documents, a root)."""
    rows = list({r[0]: r for r in rows}.values())  # a repeated row joins its text twice
    n = len(rows)
    if n < 2:
        return
    hashes, ends = shingles([r[1] for r in rows], _words, SHINGLE_WORDS)
    owner = np.repeat(np.arange(n), np.diff(np.r_[0, ends]))
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]
    hashes, owner = hashes[new], owner[new]
    sizes = np.bincount(owner, minlength=n)
    both = _overlaps(hashes, owner, n)
    linked = both >= threshold * (sizes[:, None] + sizes - both) - 1e-6
    np.fill_diagonal(linked, False)
    if crossing:
        block = np.array([r[4] for r in rows])
        linked &= block[:, None] != block
    root = np.arange(n)
    while True:  # the smallest place reaches every text linked to it
        least = np.where(linked, root, n).min(axis=1)
        now = np.minimum(root, least)
        if (now == root).all():
            break
        root = now
    prefixes = np.array([r[3] for r in rows])
    for earlier in range(tree):  # pairs that met in an earlier tree are counted there
        linked &= prefixes[:, earlier, None] != prefixes[:, earlier]
    links = linked @ np.array([r[2] for r in rows], np.int64)
    for i in np.flatnonzero((links > 0) | (root != np.arange(n))):
        yield rows[i][0], int(links[i]), rows[root[i]][0]


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES,
                      recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, digest (hash of the text), class_id, links and copies.

    ``links`` counts the other documents whose sets of five-word shingles
    (lower case, punctuation ignored) have a Jaccard similarity of at least
    ``threshold``. Documents connected by links share a class, named by its
    smallest doc_id. ``copies`` counts the rows with the same words. Texts
    without words, null texts included, are copies of each other; shorter texts
    are one shingle.

    Texts with the same words are compared once, as one with a count. Buckets
    with the same members in several trees are verified once, and a bucket with
    many texts is cut into blocks whose pairs go to different tasks, so no pair
    is dropped and none becomes a row.
    """
    shared_dir(docs.sparkSession)
    length = prefix_length(threshold, trees, recall=recall)
    text = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("digest"), "text")
    signed = _sign(text, trees, length).checkpoint()
    texts = signed.groupBy("same", "words").agg(
        F.min(F.struct("row", "doc_id", "digest", "prefixes")).alias("first"),
        F.count("*").alias("copies"), F.min("doc_id").alias("least_id")).select(
        "same", "words", "copies", "least_id", "first.*").checkpoint()
    placed = texts.select("row", F.posexplode("prefixes").alias("tree", "prefix"))
    buckets = placed.groupBy("tree", "prefix").agg(
        F.count("*").alias("members"), F.sum(F.xxhash64("row").cast("decimal(20,0)")).alias("who")).where("members > 1")
    once = buckets.groupBy("members", "who").agg(F.min(F.struct("tree", "prefix")).alias("b")).select("b.*", "members")
    member = placed.join(once, ["tree", "prefix"]).groupBy("row").agg(
        F.collect_list(F.struct("tree", "prefix", "members")).alias("buckets"))
    sought = texts.join(member, "row").select("row", "doc_id", "digest", "copies", "prefixes", "buckets")
    whole = text.select(F.col("doc_id").alias("d"), F.col("digest").alias("g"), "text")
    blocks = F.ceil(F.col("b.members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("row"), blocks).cast("int")
    cells = sought.join(whole, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("digest") == F.col("g"))).select(
        "row", "text", "copies", "prefixes", F.explode("buckets").alias("b")).select(
        "b.tree", "b.prefix", "row", "text", "copies", "prefixes", own.alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).withColumn(
        "cell", F.struct(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cell_rows() -> Iterator[tuple]:
            key, rows = None, []
            for batch in batches:
                for own_key, row in zip(zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True),
                                        zip(*(batch.column(i).to_pylist() for i in range(4, 9)), strict=True),
                                        strict=True):
                    if own_key != key:
                        if key:
                            yield from _link_cell(key[0], key[2] != key[3], rows, threshold)
                        key, rows = own_key, []
                    rows.append(row)
            if key:
                yield from _link_cell(key[0], key[2] != key[3], rows, threshold)

        out = list(cell_rows())
        if out:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)],
                                  names=["row", "links", "root"])

    links = cells.select("tree", "prefix", "cell.a", "cell.b", "row", "text", "copies", "prefixes", "own").repartition(
        "tree", "prefix", "a", "b").sortWithinPartitions("tree", "prefix", "a", "b").mapInArrow(
        link, "row bigint, links bigint, root bigint").checkpoint()
    component = connected_components(links.select(F.col("row").alias("u"), F.col("root").alias("v")))
    grouped = texts.select("same", "words", "copies", "least_id", "row").join(
        links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left").join(
        component.withColumnRenamed("node", "row"), "row", "left").withColumn(
        "component", F.coalesce("component", "row"))
    classes = grouped.groupBy("component").agg(F.min("least_id").alias("class_id"))
    return signed.select("doc_id", "digest", "same", "words").join(grouped.join(classes, "component"), ["same", "words"]).select(
        "doc_id", "digest", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "copies")
