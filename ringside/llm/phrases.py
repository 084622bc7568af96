"""Frequent phrases and collocations of every language, counted exactly.

Mining by sample and border: phrases that are frequent in a sample are proposed,
and one pass over all documents counts them together with their border, that is
every phrase whose two parts without its first and last word are proposed. A
border phrase that turns out frequent is proposed as well, and another pass
counts what it adds, until a pass finds no new one. All parts of a frequent
phrase are frequent, so nothing is missed, whatever the sample held.

Proposed phrases reach the tasks as a bitmap of fixed size. Where two phrases
share a bit, some more are counted; no count depends on it.

Texts are lower-cased in A-Z and split into pieces at ``PIECE_ENDS``; a phrase
lies within one piece. A null text is empty, a null language is ``und``, and
every row counts, repeated ones too. Only ``lang``, ``text`` and, to draw the
sample, ``doc_id`` are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.word_hashes import BASE, mix
from ringside.session import new_version_path

LONGEST = 4
MIN_COUNT = 30
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SAMPLE = 0.1  # share of the documents that proposes phrases
CHUNK_BYTES = 2 << 20  # text counted at once in a task
BATCH_ROWS = 50_000  # counted phrases passed on at once
FILTER_BITS = 27  # the bitmap has 2**27 bits, 16 MB
TOTAL = ""  # stands for all words of a language in the table of counts
BYTE_BASE = np.uint64(0xD6E8FEB86659FD93)
FIELDS = ("lang", "phrase", "count")
COUNTS = "lang string, phrase string, count long"

_KIND = np.zeros(256, np.uint8)  # 0: within a word, 1: between words, 2: between pieces
_KIND[list(b" \t")] = 1
_KIND[list(PIECE_ENDS)] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """All words of many texts: a code per word, the distinct words, and where texts and pieces go on."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]: ends[-1]] if len(texts) else _KIND[:0]
        ends = ends - ends[0]
        kind = _KIND[data]
        inside = kind == 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        borders = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
        opens[borders] = inside[borders]
        closes[borders - 1] = inside[borders - 1]
        starts = np.flatnonzero(opens)
        places = np.r_[0, np.cumsum(np.flatnonzero(closes) + 1 - starts)]
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places.astype(np.int64)),
                                                 pa.py_buffer(_LOWER[data[inside]])).dictionary_encode()
        self.codes = words.indices.to_numpy().astype(np.int64)
        self.distinct = words.dictionary
        self.text = np.searchsorted(ends, starts, "right") - 1
        piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
        self.goes_on = (self.text[1:] == self.text[:-1]) & (piece[1:] == piece[:-1])

    def hashes(self) -> np.ndarray:
        """Hash of every word: a polynomial over its bytes, computed once per distinct word."""
        if not len(self.distinct):
            return np.zeros(0, np.uint64)
        ends = np.frombuffer(self.distinct.buffers()[1], np.int64)[: len(self.distinct) + 1]
        data = np.frombuffer(self.distinct.buffers()[2], np.uint8)[: ends[-1]]
        sizes = np.diff(ends)
        powers = np.r_[np.uint64(1), np.cumprod(np.full(sizes.max(), BYTE_BASE), dtype=np.uint64)]
        terms = powers[np.arange(len(data)) - np.repeat(ends[:-1], sizes)]
        terms *= data + np.uint64(1)
        return mix(np.add.reduceat(terms, ends[:-1]))[self.codes]


def _language_hashes(langs: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(x or "", seed=1) for x in langs.to_pylist()), np.uint64, len(langs))


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _holds(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 6] >> (bits & 63).astype(np.uint64)) & np.uint64(1) == 1


def phrase_bitmap(phrases: DataFrame) -> Broadcast:
    """A broadcast bitmap of 2**FILTER_BITS bits with one set for every row (lang, phrase)."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["phrase"])
            place = np.arange(len(words.text)) - np.searchsorted(words.text, words.text)
            powers = np.r_[np.uint64(1), np.cumprod(np.full(LONGEST, BASE), dtype=np.uint64)]
            total = _language_hashes(batch["lang"])
            np.add.at(total, words.text, words.hashes() * powers[place])
            yield pa.RecordBatch.from_pydict({"bit": _bit(total)})

    # At most 2**FILTER_BITS / 64 rows of two longs reach the driver, however many phrases there are.
    cells = phrases.select("lang", "phrase").mapInArrow(bits, "bit long").groupBy(
        F.expr("shiftright(bit, 6)").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("b")
                                                        ).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["b"].to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(bitmap)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The place of every key among the different ones, and those."""
    groups = pa.array(keys).dictionary_encode()
    return groups.indices.to_numpy().astype(np.int64), groups.dictionary


def _count_chunk(langs: pa.Array, texts: pa.Array, proposed: np.ndarray | None, new: np.ndarray | None
                 ) -> Iterator[pa.RecordBatch]:
    words = Words(texts)
    langs = langs.dictionary_encode()
    lang = langs.indices.to_numpy()[words.text].astype(np.int64)
    if new is None and len(lang):
        totals = np.bincount(lang, minlength=len(langs.dictionary))
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary, pa.array([TOTAL] * len(totals), pa.string()), pa.array(totals)], list(FIELDS))
    hashes = sums = None
    if proposed is not None:
        hashes, sums = words.hashes(), _language_hashes(langs.dictionary)[lang]
    starts = np.arange(len(words.codes))  # where the phrases of the current length start
    counted = starts if new is None else starts[:0]
    power = np.uint64(1)
    group = lang
    for length in range(1, LONGEST + 1):
        if length > 1:
            # One word less, from here and from the next word on: both proposed, one of them new.
            pairs = np.flatnonzero((starts[1:] == starts[:-1] + 1) & words.goes_on[starts[1:] + length - 3])
            if proposed is not None:
                pairs = pairs[known[pairs] & known[pairs + 1]]
            starts, group = starts[pairs], None if group is None else group[pairs]
            counted = starts if new is None else starts[fresh[pairs] | fresh[pairs + 1]]
        if proposed is not None and length < LONGEST:
            sums = (sums if length == 1 else sums[pairs]) + hashes[starts + length - 1] * power
            power = np.multiply(power, BASE, dtype=np.uint64)
            bits = _bit(sums)
            known = _holds(proposed, bits)
            fresh = None if new is None else _holds(new, bits)
        if new is None:
            group, distinct = _grouped(group * len(words.distinct) + words.codes[starts + length - 1])
            same = group
        else:
            same, distinct = lang[counted], ()
            for k in range(length if len(counted) else 0):
                same, distinct = _grouped(same * len(words.distinct) + words.codes[counted + k])
        first = np.empty(len(distinct), np.int64)
        first[same[::-1]] = counted[::-1]
        count = np.bincount(same, minlength=len(distinct))
        for i in range(0, len(first), BATCH_ROWS):
            own = first[i: i + BATCH_ROWS]
            parts = [words.distinct.take(pa.array(words.codes[own + k])) for k in range(length)]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[own])), phrase.cast(pa.string()),
                                              pa.array(count[i: i + BATCH_ROWS])], list(FIELDS))


def count_phrases(docs: DataFrame, proposed: Broadcast | None = None, new: Broadcast | None = None) -> DataFrame:
    """Count all phrases of up to LONGEST words: lang, phrase, count; the phrase TOTAL has the number of words.

    With ``proposed``, only single words, proposed phrases and their border are
    counted; with ``new`` as well, only those of them that extend a new phrase.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = [None if b is None else b.value for b in (proposed, new)]
        held, size = [], 0
        for part in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            held.append(part)
            size += part.nbytes
            if size >= CHUNK_BYTES:
                yield from _count_chunk(*pa.Table.from_batches(held).combine_chunks().to_batches()[0].columns, *maps)
                held, size = [], 0
        if size:
            yield from _count_chunk(*pa.Table.from_batches(held).combine_chunks().to_batches()[0].columns, *maps)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample: float = SAMPLE) -> DataFrame:
    """All phrases of up to LONGEST words with at least ``min_count`` occurrences, and the words per language."""
    spark = docs.sparkSession
    path = new_version_path(spark, "phrases")

    def stored(name: str, phrases: DataFrame) -> DataFrame:
        phrases.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    drawn = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(10_000)) < int(sample * 10_000))
    # Lower than the sample's share of min_count, so that few frequent phrases stay unproposed.
    proposed = new = stored("sample", count_phrases(drawn).where(F.col("count") >= max(2, int(min_count * sample / 2)))
                            .where(_extensible()))
    found = None
    step = 0
    while found is None or new.head(1):
        marks = [phrase_bitmap(proposed)] + ([] if found is None else [phrase_bitmap(new)])
        step += 1
        counted = stored(f"pass-{step}", count_phrases(docs, *marks).where(
            (F.col("count") >= min_count) | (F.col("phrase") == TOTAL)))
        for mark in marks:
            mark.destroy()
        # A phrase may be counted again in a later pass, with the same count.
        found = counted if found is None else found.union(counted).distinct()
        new = stored(f"new-{step}", counted.where(_extensible()).join(proposed, ["lang", "phrase"], "left_anti"))
        proposed = proposed.union(new)
    return found


def _extensible() -> F.Column:
    return (F.col("phrase") != TOTAL) & (F.size(F.split("phrase", " ")) < LONGEST)


def collocations(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT) -> DataFrame:
    """The best phrases of two words and more per language, by how seldom their parts occur apart.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and
    ``r`` times; its score is 2,000,000 * a / (l + r), rounded down, at its
    lowest-scoring cut. Phrases that mostly occur inside a longer one are left
    out. Returns lang, rank, phrase, a, l, r, n (words of the language), score.
    """
    spark = docs.sparkSession
    path = new_version_path(spark, "phrase-counts")
    frequent_phrases(docs, min_count).write.parquet(path)
    counts = spark.read.parquet(path)
    words = F.split("phrase", " ")
    phrases = counts.where(F.col("phrase") != TOTAL)
    several = phrases.withColumn("words", words).where(F.size("words") > 1)
    inner = several.where(F.size("words") > 2).select("lang", F.col("count").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), "
        "i -> array_join(slice(words, i, k), ' '))))")).alias("phrase")).groupBy("lang", "phrase").agg(
            F.max("longer").alias("longer"))
    kept = several.join(inner, ["lang", "phrase"], "left").where(
        "longer is null or cast(longer as decimal(20)) * 100 < cast(count as decimal(20)) * 80")
    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.expr(
        "transform(sequence(1, size(words) - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') as first, "
        "array_join(slice(words, k + 1, size(words)), ' ') as rest))")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    scored = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"]
                       ).join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")),
                              ["lang", "rest"])
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where(F.col("phrase") == TOTAL).select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l",
                                              "low.r", "n", "low.score")
