"""Bottom-k fingerprints of word shingles, as column functions."""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 256
HASH_RANGE = float(1 << 32)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``use``, also inside other lambdas."""
    return F.transform(F.array(value), use)[0]


def shingle_sketch(text: Column, words: int = SHINGLE_WORDS, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct 32-bit hashes of the text's word shingles, ascending.

    A text with fewer than ``words`` words has one shingle of all of them; a
    null or blank text has none.
    """
    hashes = F.transform(
        F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        rolled = F.transform(F.sequence(F.lit(0), F.size(h) - words),
                             lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(h, i + j) for j in range(words)]), 32))
        whole = F.array(F.shiftrightunsigned(F.xxhash64(F.array_join(h.cast("array<string>"), " ")), 32))
        return F.when(F.size(h) >= words, rolled).when(F.size(h) > 0, whole).otherwise(F.array().cast("array<bigint>"))

    return F.slice(F.sort_array(F.array_distinct(_with(hashes, shingles))), 1, k)


def merge_sketches(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of both shingle sets together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity; 1 for two texts without shingles."""
    return _with(merge_sketches(a, b, k), lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles, exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(
        F.lit((k - 1) * HASH_RANGE) / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    union = distinct_shingles(merge_sketches(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, k) * union / distinct_shingles(a, k)))


def as_text(sketch: Column) -> Column:
    """Eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def sketch_by(docs: DataFrame, group: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for all texts of each value of ``group``, merged from the texts' own.

    Spark keeps only the k smallest hashes of a group in every task before the
    shuffle, so a group with most of the rows stays small.
    """
    hashes = docs.select(F.col(group), F.explode(shingle_sketch(F.col("text"), k=k)).alias("h")).distinct()
    least = Window.partitionBy(group).orderBy("h")
    return hashes.withColumn("place", F.row_number().over(least)).where(F.col("place") <= k).groupBy(
        group).agg(F.sort_array(F.collect_list("h")).alias("sketch"))


def _range_bucket(value: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` below ``value``, looked up in two steps of about sqrt(n)."""
    width = max(1, isqrt(len(bounds)))
    runs = [bounds[i: i + width] for i in range(0, len(bounds), width)]
    heads = F.array(*[F.lit(run[-1]) for run in runs])
    nested = F.array(*[F.array(*[F.lit(b) for b in run]) for run in runs])

    def below(values: Column) -> Column:
        return F.coalesce(F.size(F.filter(values, lambda b: b < value)), F.lit(0))

    return _with(F.when(value.isNull(), F.lit(0)).otherwise(below(heads)), lambda run: run * width + F.when(
        value.isNull() | (run >= len(runs)), F.lit(0)).otherwise(below(F.get(nested, run))))


def fingerprint_with_edits(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint each text and an edited copy of it, and compare both.

    The edit replaces the last third of a text (rounded down) by as many
    characters from the start of the next document in descending doc_id order;
    the first document follows the last. Null texts count as empty, rows
    without an id come last, and a text without shingles resembles only others
    without any.

    Texts are shuffled once, by ranges of doc_id whose upper bounds are ids
    that occur. The document at a bound is also sent to the range above, where
    it follows the last one, so neighbours never need a sort in one task.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 20 * ranges),
                     F.max("doc_id")).first()
    bounds = sorted({*(found[0] or []), *([] if found[1] is None else [found[1]])}) or [0]
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit(""))
    bucket = _range_bucket(doc_id, bounds)
    at_bound = F.array_contains(F.array(*[F.lit(b) for b in bounds]), doc_id)
    dealt = docs.select(doc_id.alias("doc_id"), text.alias("text"), bucket.alias("own"), F.explode(F.when(
        at_bound, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("helper")).withColumn(
        "bucket", F.pmod(F.col("own") + F.col("helper"), F.lit(len(bounds))))
    order = Window.partitionBy("bucket").orderBy(
        "helper", F.desc_nulls_last("doc_id"), "digest")
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    sketched = dealt.withColumn("digest", F.xxhash64("text")).withColumn(
        "next_text", F.lead("text").over(order)).select(
        "bucket", "helper", "doc_id", "digest", n.cast("long").alias("n_chars"),
        shingle_sketch(F.col("text"), k=k).alias("sketch"),
        F.when(F.col("helper") == 0, F.concat(
            F.substring("text", F.lit(1), n - third),
            F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))).alias("edited"))
    return sketched.withColumn("next_sketch", F.lead("sketch").over(order)).where("helper = 0").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sketch", "next_sketch",
        shingle_sketch(F.col("edited"), k=k).alias("edited_sketch")).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"))
