"""Find passages that several documents share, with a suffix array over words.

First, suffixes are kept only where a text's content selects them: at the
smallest hash of an eight-word run in every window. Equal passages select equal
places, their anchors, so only before an anchor whose next words occur in two
documents can a shared passage begin. All suffixes there are sorted by their
anchor and by their first words, as many as a passage needs, and documents that
meet in the order share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.word_hashes import hash_words, run_hashes
from ringside.llm.word_units import slices
from ringside.session import shared_dir

MIN_WORDS = 50
RUN = 8
ANCHOR = "doc_key bigint, first int, last int, key bigint"
SUFFIX = "key bigint, start bigint, doc_key bigint, doc_id bigint, anchor int, place int"
PLACES = "start bigint, doc_key bigint, doc_id bigint, other_id bigint, first int, last int"
PASSAGE = "doc_id bigint, first_word int, n_words int, other_id bigint"


def anchors(hashes: np.ndarray, ends: np.ndarray, min_words: int, window: int) -> tuple[np.ndarray, ...]:
    """Places that passages of ``min_words`` words select, each with the first and last passage that selects it.

    A passage selects the run of ``RUN`` words with the smallest hash among the first ``window`` runs in it.
    """
    runs = run_hashes(hashes, RUN)
    if len(hashes) < min_words:
        return (np.zeros(0, np.int64),) * 3
    begin = np.arange(len(hashes) - min_words + 1)
    least = np.lib.stride_tricks.sliding_window_view(runs, window)[:len(begin)].argmin(axis=1) + begin
    begin = begin[begin + min_words <= ends[np.searchsorted(ends, begin, side="right")]]
    least = least[begin]
    # Places never go back from one passage to the next, so the passages of a place lie side by side.
    new = np.flatnonzero(np.r_[True, least[1:] != least[:-1]][:len(least)])
    return least[new], begin[new], begin[np.r_[new[1:], len(begin)][:len(new)] - 1]


def _compare(table: pa.Table) -> list[pa.Table]:
    """Where documents begin as another document does, from one range of the order: a row per anchor.

    The first and last beginning may go on in other ranges; their places carry
    the beginning and no other document yet.
    """
    key, start, doc = (table[name].to_numpy() for name in ("key", "start", "doc_key"))
    order = np.lexsort((doc, start, key))
    key, start, doc = key[order], start[order], doc[order]
    border = np.flatnonzero(np.r_[True, (start[1:] != start[:-1]) | (key[1:] != key[:-1]), True])
    size = np.diff(border)
    low, high = np.repeat(border[:-1], size), np.repeat(border[1:] - 1, size)
    open_ended = (low == 0) | (high == len(doc) - 1)
    found = []
    for rows in (np.flatnonzero(open_ended), np.flatnonzero(~open_ended & (doc[low] != doc[high]))):
        own, ends = table.take(pa.array(order[rows])), open_ended[rows]
        other = np.where(doc[rows] == doc[low[rows]], high[rows], low[rows])
        found.append(pa.table({
            "start": pa.array(start[rows], mask=~ends), "doc_key": own["doc_key"], "doc_id": own["doc_id"],
            "other_id": table["doc_id"].take(pa.array(order[other], mask=ends)), "anchor": own["anchor"],
            "place": own["place"],
        }).group_by(["start", "doc_key", "doc_id", "anchor"]).aggregate(
            [("other_id", "min"), ("place", "min"), ("place", "max")]).select(
            ["start", "doc_key", "doc_id", "other_id_min", "place_min", "place_max"]).rename_columns(
            ["start", "doc_key", "doc_id", "other_id", "first", "last"]))
    return found


def _join_places(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """One row per passage: what overlapping repeats of ``min_words`` words cover in a document."""
    runs = batch.column("runs")
    text = pc.list_parent_indices(runs).to_numpy()
    first, last, others = (pc.list_flatten(runs).field(i) for i in range(3))
    order = np.lexsort((first.to_numpy(), text))
    text, first = text[order].astype(np.int64), first.to_numpy()[order]
    # The last repeat so far in the same text; a later text outweighs all places.
    last = (np.maximum.accumulate(text << 32 | last.to_numpy()[order]) & 0xFFFFFFFF).astype(np.int32)
    new = np.r_[True, (text[1:] != text[:-1]) | (first[1:] >= last[:-1] + min_words)]
    least = pa.table({"passage": np.cumsum(new), "other": others.take(pa.array(order))}).group_by(
        "passage").aggregate([("other", "min")]).sort_by("passage")["other_min"].combine_chunks()
    at = np.flatnonzero(new)
    return pa.record_batch({
        "doc_id": batch.column("doc_id").take(pa.array(text[at])), "first_word": pa.array(first[at]),
        "n_words": pa.array(last[np.r_[at[1:], len(last)] - 1] + np.int32(min_words) - first[at]), "other_id": least})


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage of at least ``min_words`` words that another document has too.

    Returns doc_id, first_word, n_words (in white-space separated words, exact
    match) and other_id, a document that shares part of it. Overlapping matches
    are one passage. Texts that are null, empty or shorter have none, and a
    passage repeated only inside one document does not count.

    First only hashes of the anchors' next words are counted. Texts are then
    read again for all suffixes of anchors that two documents have. These are
    sorted over all tasks, also within a frequent passage; a beginning at the
    edge of a task's range is settled over all ranges, so the result does not
    depend on their number. Suffixes of one anchor stay together in the order,
    so what is found about them is one row, however many tasks there are.
    """
    shared_dir(docs.sparkSession)
    window = min(min_words // 2, min_words - RUN) + 1
    sure = min_words - window + 1  # words after an anchor that any repeat shares

    key: Column = F.xxhash64("doc_id", "text")
    texts = docs.select(key.alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said, keys = batch.column(1).to_pylist(), batch.column(0).to_numpy()
            for a, b in slices(said):
                hashes, ends = hash_words(said[a:b], str.split)
                places, first, last = anchors(hashes, ends, min_words, window)
                text = np.searchsorted(ends, places, side="right")
                starts = np.r_[0, ends[:-1]][text]
                yield pa.record_batch({
                    "doc_key": pa.array(keys[a:b][text]),
                    "first": pa.array((first - starts).astype(np.int32)),
                    "last": pa.array((last - starts).astype(np.int32)),
                    "key": pa.array(run_hashes(hashes, sure)[places].view(np.int64) if len(places) else [], pa.int64())})

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = batch.column("text").to_pylist()
            for a, b in slices(said):
                hashes, ends = hash_words(said[a:b], str.split)
                own = batch.column("anchors").slice(a, b - a)
                text = np.repeat(np.arange(b - a), pc.list_value_length(own).to_numpy())
                first, last, keys = (pc.list_flatten(own).field(i).to_numpy() for i in range(3))
                size = last - first + 1
                place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
                text, begin = np.repeat(text, size), place + np.repeat(np.r_[0, ends[:-1]][text], size)
                pick = pa.array(text + a)
                yield pa.record_batch({
                    "key": pa.array(np.repeat(keys, size)),
                    "start": pa.array(run_hashes(hashes, min_words)[begin].view(np.int64)),
                    "doc_key": batch.column("doc_key").take(pick), "doc_id": batch.column("doc_id").take(pick),
                    "anchor": pa.array(np.repeat(first, size)), "place": pa.array(place.astype(np.int32))})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if sum(map(len, rows)):
            for part in _compare(pa.Table.from_batches(rows)):
                yield from part.to_batches()

    def join_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_join_places(batch, min_words) for batch in batches if len(batch))

    selected = texts.select("doc_key", "text").mapInArrow(select, ANCHOR).checkpoint()
    repeated = selected.groupBy("key").agg(F.min("doc_key").alias("low"), F.max("doc_key").alias("high")).where(
        "low != high").select("key")
    own = selected.join(repeated, "key").groupBy("doc_key").agg(
        F.collect_set(F.struct("first", "last", "key")).alias("anchors"))
    compared = texts.join(own, "doc_key").mapInArrow(surround, SUFFIX).repartitionByRange(
        "key", "start", "doc_key").mapInArrow(compare, PLACES).checkpoint()

    # At most two beginnings of each range are open, so their table is small.
    document = F.struct("doc_key", "doc_id")
    shared = compared.where("start is not null").groupBy("start").agg(
        F.min(document).alias("low"), F.max(document).alias("high")).where("low.doc_key != high.doc_key")
    other = F.when(F.col("low").isNull(), F.col("other_id")).when(
        F.col("doc_key") == F.col("low.doc_key"), F.col("high.doc_id")).otherwise(F.col("low.doc_id"))
    return compared.join(F.broadcast(shared), "start", "left").where("start is null or low is not null").groupBy("doc_key").agg(
        F.first("doc_id").alias("doc_id"), F.collect_list(F.struct("first", "last", other.alias("other_id"))).alias("runs")).mapInArrow(
        join_places, PASSAGE)
