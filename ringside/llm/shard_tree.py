"""Place documents on shards by descending a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 256


@dataclass(frozen=True)
class Node:
    """A region, a rack, or (with ``shard`` set) a shard with its weight."""

    children: tuple[Node, ...] = ()
    shard: int | None = None
    weight: float = 1.0
    leaves: tuple[Node, ...] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        own = (self,) if self.shard is not None else tuple(x for c in self.children for x in c.leaves)
        object.__setattr__(self, "leaves", own)


def shard_tree(shards: int, weights: dict[int, float] | None = None,
               shards_per_rack: int = 4, racks_per_region: int = 2) -> Node:
    """Shards 0 to ``shards`` - 1, filled rack by rack and region by region; weight 1 unless given."""
    level = [Node(shard=i, weight=(weights or {}).get(i, 1.0)) for i in range(shards)]
    for width in (shards_per_rack, racks_per_region):
        level = [Node(tuple(level[i: i + width])) for i in range(0, len(level), width)]
    return Node(tuple(level))


def _draws(key: Column, tree: Node) -> Column:
    """An exponential draw for every shard with its weight as rate; infinite for weight 0."""
    shards = F.array(*[F.struct(F.lit(x.shard).alias("shard"), F.lit(float(x.weight)).alias("weight"))
                       for x in tree.leaves])
    return F.transform(shards, lambda x: F.when(x["weight"] > 0, -F.log(
        (F.shiftrightunsigned(F.xxhash64(key, x["shard"]), 11) + F.lit(0.5)) / F.lit(2.0**53)) / x["weight"])
        .otherwise(F.lit(float("inf"))))


def _descend(draws: Column, node: Node, first: int) -> Column:
    """Enter the child with the smallest draw; ``first`` is the place of the node's first shard."""
    if node.shard is not None:
        return F.lit(node.shard)
    starts = [first]
    for child in node.children:
        starts.append(starts[-1] + len(child.leaves))
    below = F.array(*[F.array_min(F.slice(draws, a + 1, b - a)) for a, b in zip(starts, starts[1:], strict=False)])
    if len(node.children) == 1:
        return _descend(draws, node.children[0], first)
    children = F.array(*[_descend(draws, c, a) for c, a in zip(node.children, starts, strict=False)]) if all(
        c.shard is not None for c in node.children) else None
    winner = F.array_position(below, F.array_min(below)).cast("int")
    if children is not None:
        return F.get(children, winner - 1)
    chosen = F.when(winner == 1, _descend(draws, node.children[0], starts[0]))
    for i, child in enumerate(node.children[1:], 1):
        chosen = chosen.when(winner == i + 1, _descend(draws, child, starts[i]))
    return chosen


def place(key: Column, tree: Node) -> Column:
    """The shard of ``key``: at each level the child with the smallest draw is entered.

    A subtree's draw is the smallest of its shards' draws, which is an
    exponential draw with its total weight as rate: a subtree wins in
    proportion to its weight, and a change of one shard's weight changes no
    other draw. Rows then move only into a subtree that gained weight, or out
    of one that lost some, and inside it only to or from the changed shard.
    """
    return F.transform(F.array(_draws(key, tree)), lambda draws: _descend(draws, tree, 0))[0]


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Give every row a shard and a gapless slot in it.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (``key``: only doc_id and the number of shards decide), shard, slot and
    grown_shard, the shard with one more shard in the tree. Null texts count as
    empty; rows with equal or null ids share a shard and have slots of their own.

    Slots are numbered in parts of a shard, so no task holds a whole shard.
    The texts are read for their size and checksum and are not shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.col("doc_id")
    part = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_BUCKETS))
    placed = docs.select(
        key, (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        place(key, shard_tree(shards)).alias("shard"), part.alias("part"),
        place(key, shard_tree(shards + 1)).alias("grown_shard"))
    # One row per shard and part: bounded by the number of shards.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = docs.select(place(key, shard_tree(shards)).alias("shard"), part.alias("part")).groupBy(
        "shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return placed.withColumn("place", F.row_number().over(inside) - 1).join(
        F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("before") + F.col("place")).alias("slot"), "grown_shard")
