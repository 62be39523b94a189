"""Mixtures of sources at target weights, with a cap on repetitions.

Each source should fill its weight's share of the mixture.  A source that would
need more than max_epochs passes stops there, and what it can't fill is shared
out again by weight (water-filling).  A source's target is then met with whole
passes over its documents plus a seeded part of one more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerosent.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Targets for sources of known size.

    sizes has one row per source with source and source_size.  Sources in code
    point order (NULL last) take the weights in turn.  With the sources sorted
    by cap over weight, the first k are capped and the others share the rest by
    weight; k is the first count for which no other source exceeds its cap.
    """
    turn = Window.orderBy(F.col("source").isNull(), "source")
    at = F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), "source")
    every = Window.partitionBy()
    seen = fill.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes
              .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), at.cast("int")))
              .withColumn("_cap", F.col("source_size") * float(max_epochs))
              .withColumn("_left", F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(seen), F.lit(0.0)))
              .withColumn("_open", F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(seen), F.lit(0.0)))
              .withColumn("_rank", F.row_number().over(fill))
              .withColumn("_level", F.col("_left") / F.col("_open")))
    fits = F.when(F.col("_cap") >= F.col("_level") * F.col("_weight"), F.struct("_rank", "_level"))
    return (ranked.withColumn("_level", F.min(fits).over(every)["_level"])
            .withColumn("target", F.when(F.col("_level").isNull(), F.col("_cap"))
                        .otherwise(F.least("_cap", F.col("_level") * F.col("_weight"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Per row of docs its part in the mixture; other columns stay as they are.

    Adds size (words; NULL text: 0), source_size, target (words its source should
    give), repeats (how often the mixture takes the document) and taken (size
    times repeats).  Columns of those names are replaced.

    The partial pass takes a source's documents in the order of a seeded hash
    until the target is met to within half a document.  Sums per slice of that
    order find the slice where this happens, and only that slice is sorted.
    Rows equal in id and text share a place, so they are taken together or not.
    """
    if max_epochs < 1 or not weights or min(weights) <= 0:
        raise ValueError("max_epochs must be at least 1 and weights positive")
    sized = (docs.drop("size", "source_size", "target", "repeats", "taken")
             .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "text"))
             .withColumn("_slice", F.shiftright("_order", 54)))
    slices = saved(sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words")), "mixture-slices")
    targets = (source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_epochs)
               .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0))
               .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size")))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    running = slices.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    cut = (targets.join(running, same(targets, running)).where(F.col("_before") <= F.col("_rest"))
           .groupBy(targets["source"], "source_size", "target", "_whole", "_rest")
           .agg(F.max("_slice").alias("_cut"), F.max("_before").alias("_done")))
    cut = saved(cut, "mixture-cuts")
    places = (sized.select("source", "_slice", "_order", "size")
              .join(cut, same(sized, cut) & (F.col("_slice") == F.col("_cut"))).drop(cut["source"])
              .groupBy("source", "_done", "_rest", "_order").agg(F.sum("size").alias("_words")))
    until = Window.partitionBy("source").orderBy("_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = saved(places.withColumn("_until", F.col("_done") + F.sum("_words").over(until))
                 .where(F.col("_until") - F.col("_words") / 2 <= F.col("_rest"))
                 .groupBy("source").agg(F.max("_order").alias("_last")), "mixture-places")
    plan = saved(cut.join(last, same(cut, last), "left").drop(last["source"]), "mixture-plan")
    more = (F.col("_slice") < F.col("_cut")) | ((F.col("_slice") == F.col("_cut")) & (F.col("_order") <= F.col("_last")))
    return (sized.join(plan, same(sized, plan)).drop(plan["source"])
            .withColumn("repeats", (F.col("_whole") + F.coalesce(more, F.lit(False)).cast("int")).cast("int"))
            .withColumn("taken", F.col("size") * F.col("repeats"))
            .select(*sized.drop("_order", "_slice").columns, "source_size", "target", "repeats", "taken"))
