"""Connected components of large graphs as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosent.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of edges (a, b) with the least node of their component.

    Returns node and component for every node of an edge; NULL nodes don't count.
    Each round links all larger neighbours of a node to its least neighbour, then
    all smaller ones, which turns any component into a star in a few rounds
    (logarithmic in practice).  Counts per node combine before the shuffle and
    the joins are ordinary equi-joins, so a node with very many links is no
    obstacle.  Every round is written to the shared folder.
    """
    edges = saved(edges.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(large.where(F.col("a") != F.col("b")).distinct(), "links-large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b"))
        edges = saved(small.where(F.col("a") != F.col("b")).distinct(), "links-small")
        # a star forest: every node has one link, and no centre has a link to a smaller node
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
