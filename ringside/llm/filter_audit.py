"""How text filters overlap: what each one removes after the others, in every order.

For every filter the ids of the documents that fail it are stored as a table of
its own. What a filter still removes after others is the left-anti join of its
table with theirs, what they removed before it the left-semi join. Both joins
read failing ids only, never the documents that pass everything.

Rows with the same id and the same text are copies of one document: they fail
the same filters and each counts. Rows without an id have no labels and are no
copy of an earlier document. A null text is empty. Of the columns only
``doc_id``, ``text`` and the one that names the parts are read.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.session import new_version_path

COPY = "E"  # the filter that a text fails if a smaller id has the same text
WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: short, repetitive, capitals, symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    size, length = F.size(words), F.length(text)
    return {
        "A": size < 200,
        "B": F.size(F.array_distinct(words)) * 100 < size * 50,
        "C": (length - F.length(F.translate(text, CAPITALS, ""))) * 100 > length * 2,
        "D": text.rlike(r"[#$%&*|]"),
    }


def write_failing_ids(docs: DataFrame, labels: DataFrame, part: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Store one table of failing ids per filter below ``path`` and return them with the size of each part.

    The tables have key (text digest and id), part, copies, good, toxic and
    filter; the sizes have part and docs. ``labels`` gives quality and toxic by
    doc_id; a repeated id has a label if any of its rows has it.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    fails = [F.when(condition, F.lit(name)) for name, condition in text_filters(text).items()]
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    facts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), F.array_compact(F.array(*fails)).alias("fails"))
    facts = facts.groupBy("doc_id", "part", "digest", "fails").agg(F.count("*").alias("copies"))
    facts.join(marks, "doc_id", "left").select(
        "doc_id", "part", "digest", "fails", "copies", _key("doc_id").alias("key"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"),
    ).write.parquet(f"{path}/facts")
    facts = spark.read.parquet(f"{path}/facts")

    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select(_key("doc_id").alias("key"))
    kept = ["key", "part", "copies", "good", "toxic"]
    copies = facts.where("doc_id is not null").join(first, "key", "left_anti")
    facts.select(*kept, F.explode("fails").alias("filter")).union(copies.select(*kept, F.lit(COPY).alias("filter"))
                                                                  ).write.partitionBy("filter").parquet(f"{path}/ids")
    ids = spark.read.schema("key binary, part string, copies long, good int, toxic int, filter string"
                            ).parquet(f"{path}/ids")
    return ids, facts.groupBy("part").agg(F.sum("copies").alias("docs"))


def _key(doc_id: str) -> Column:
    return F.concat("digest", F.coalesce(F.col(doc_id).cast("string").cast("binary"), F.lit(b"")))


def prefix_effects(ids: DataFrame, sizes: DataFrame, names: str) -> DataFrame:
    """What each filter removes after every set of others, per part.

    ``earlier`` is the set as a bit mask over ``names``. Returns part, filter,
    earlier, docs, removed, redundant, good_lost and toxic_lost, zeros included.
    """
    bit = F.expr(f"shiftleft(1, instr('{names}', filter) - 1)")
    sets = F.expr(f"filter(sequence(0, {2 ** len(names) - 1}), s -> s & bit = 0)")
    own = ids.withColumn("bit", bit).repartition("key")
    tried = own.withColumn("earlier", F.explode(sets)).alias("tried")
    failed = own.groupBy("key").agg(F.bit_or("bit").alias("failed")).alias("other")
    gone = (F.col("tried.key") == F.col("other.key")) & (F.col("earlier").bitwiseAND(F.col("failed")) != 0)
    none = F.lit(0).cast("long")
    copies = F.col("copies")
    at = ["part", "filter", "earlier"]
    removed = tried.join(failed, gone, "left_anti").select(
        *at, none.alias("docs"), copies.alias("removed"), none.alias("redundant"),
        (copies * F.col("good")).alias("good_lost"), (copies * F.col("toxic")).alias("toxic_lost"))
    redundant = tried.join(failed, gone, "left_semi").select(
        *at, none, none, copies, none, none)
    grid = sizes.select("part", "docs", F.explode(F.array(*map(F.lit, names))).alias("filter")).withColumn("bit", bit)
    empty = grid.select("part", "filter", F.explode(sets).alias("earlier"), "docs", none, none, none, none)
    sums = ["docs", "removed", "redundant", "good_lost", "toxic_lost"]
    return empty.union(removed).union(redundant).toDF(*at, *sums).groupBy(*at).agg(
        *[F.sum(c).alias(c) for c in sums])


def filter_orders(spark: SparkSession, names: str) -> DataFrame:
    """All orders of the filters: filter_order, step, filter and the set of those before it."""
    rows = [("".join(order), k + 1, name, sum(1 << names.index(n) for n in order[:k]))
            for order in permutations(names) for k, name in enumerate(order)]
    return spark.createDataFrame(rows, "filter_order string, step int, filter string, earlier int")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Effect of every filter at every step of every order, per value of the column ``part``.

    Returns part, filter_order, step, filter, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost and shapley (removed, summed over all
    orders). A table without rows gives none.
    """
    spark = docs.sparkSession
    ids, sizes = write_failing_ids(docs, labels, part, new_version_path(spark, "failing-ids"))
    names = "ABCD" + COPY
    effects = prefix_effects(ids, sizes, names)
    # Orders are at most 600 rows for five filters, whatever the documents.
    steps = effects.join(F.broadcast(filter_orders(spark, names)), ["filter", "earlier"])
    everyone_else = f"{2 ** len(names) - 1} - shiftleft(1, instr('{names}', filter) - 1)"
    return steps.selectExpr(
        "part", "filter_order", "step", "filter",
        "docs - sum(removed) over (partition by part, filter_order order by step) as kept", "removed", "redundant",
        f"max(if(earlier = {everyone_else}, removed, 0)) over (partition by part, filter) as unique_fails",
        "good_lost", "toxic_lost", "sum(removed) over (partition by part, filter) as shapley")
