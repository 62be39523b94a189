"""Placement of rows in a tree of regions, racks and shards by weighted hash draws.

At each level every child draws a number from the row's key and its own name,
scaled by its weight; the smallest draw wins.  A child whose weight doesn't
change keeps its draws, so a change moves rows only into or out of the subtrees
whose weights change.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands and its capacity."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def balanced_tree(shards: int, racks: int = 2, regions: int = 2) -> list[Shard]:
    """Shards 0 to shards-1 of equal weight, spread evenly over racks and regions."""
    return [Shard(i, f"region{i * regions // shards}", f"rack{i * regions * racks // shards}") for i in range(shards)]


def grow(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    No existing region, rack or shard changes its weight, so rows move only
    into the new shard.
    """
    n = max((s.shard for s in tree), default=-1) + 1
    return [*tree, Shard(n, f"region+{n}", f"rack+{n}", weight)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw: over many keys, a child wins in proportion to its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + 1).cast("double") / float(2 ** 53 + 1)) / F.lit(float(weight))


def _descend(key: Column, leaves: list[Shard], levels: tuple[str, ...]) -> Column:
    if len(leaves) == 1:
        return F.lit(leaves[0].shard)
    below: dict[str, list[Shard]] = {}
    for leaf in leaves:
        below.setdefault(str(getattr(leaf, levels[0])), []).append(leaf)
    if len(below) == 1:
        return _descend(key, leaves, levels[1:])
    draws = [_draw(key, f"{levels[0]}/{name}", sum(x.weight for x in own)) for name, own in below.items()]
    least = F.least(*draws)
    chosen = None
    for draw, own in zip(draws, below.values()):
        into = _descend(key, own, levels[1:])
        chosen = F.when(draw == least, into) if chosen is None else chosen.when(draw == least, into)
    return chosen


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard of a key; it depends on the key and the tree alone.  A NULL key hashes like any other."""
    usable = [s for s in tree if s.weight > 0]
    if not usable:
        raise ValueError("the tree needs a shard with a weight above 0")
    return _descend(key, usable, ("region", "rack", "shard")).cast("int")


def assign_shards(docs: DataFrame, tree: list[Shard], rows_per_block: int = 50_000) -> DataFrame:
    """Per row of docs: doc_id, size, text_crc32, shard, slot and grown_shard.

    size is the text's UTF-8 bytes plus one (NULL: one), slot numbers a shard's
    rows from 0 without gaps, and grown_shard is the shard after grow().

    Numbering is spread over blocks of about rows_per_block rows: equal rows are
    counted first, so a row that repeats many times is one row until the end.
    """
    if rows_per_block < 1:
        raise ValueError("rows_per_block must be positive")
    blocks = docs.count() // (rows_per_block * len(tree)) + 1
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
            .groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("_copies"))
            .withColumn("shard", shard_of(F.col("doc_id"), tree))
            .withColumn("grown_shard", shard_of(F.col("doc_id"), grow(tree)))
            .withColumn("_block", F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("block")), F.lit(blocks))))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_block").agg(F.sum("_copies").alias("_n"))
              .select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = (Window.partitionBy("shard", "_block").orderBy("doc_id", "text_crc32", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_end", F.sum("_copies").over(within))
            .join(starts, ["shard", "_block"])
            .withColumn("_end", F.col("_end") + F.col("_start"))
            .select("doc_id", "size", "text_crc32", "shard",
                    F.explode(F.sequence(F.col("_end") - F.col("_copies"), F.col("_end") - 1)).alias("slot"),
                    "grown_shard"))
