"""Ranked lexical search by pipelined term partitioning.

The terms of the queries belong to owners in turn: first the rare ones, last
those that many documents hold.  A bundle of queries carries its scores so far
for a block of documents from owner to owner; each adds what its own postings
contribute, in whole numbers, and the last one keeps the best.  As common terms
come last, bundles stay small on the way although every matching document is
scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerosent.llm.storage import saved
from aerosent.llm.textbytes import PUNCTUATION, text_slices, word_hashes
from aerosent.llm.vector_search import best

#: Terms in at most one document of so many belong to the first owner, the second, ...; the last has the rest.
OWNERS = (1000, 100)
#: Documents per block (a power of two), and queries per bundle.
BLOCK, BUNDLE = 1 << 13, 256
#: Slots of the sieve that keeps terms of no query out of the postings; its size doesn't depend on the queries.
SIEVE = 1 << 22


def text_terms(texts: DataFrame, sieve: np.ndarray | None = None) -> DataFrame:
    """The terms of each text: columns of texts but text, n_terms, and the distinct terms with their counts.

    Terms are runs of letters, digits and non-ASCII characters, as 64-bit hashes;
    A-Z count as a-z.  With a sieve only terms that pass it are listed, while n_terms counts all.
    """
    shared = None if sieve is None else texts.sparkSession.sparkContext.broadcast(np.packbits(sieve))
    keep = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = None if shared is None else np.unpackbits(shared.value).view(bool)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                terms, n = word_hashes(part, PUNCTUATION)
                row = np.repeat(np.arange(len(part)), n)
                if passes is not None:
                    some = passes[terms & np.uint64(SIEVE - 1)]
                    terms, row = terms[some], row[some]
                order = np.lexsort((terms, row))
                terms, row = terms[order], row[order]
                first = np.flatnonzero((np.diff(terms, prepend=~terms[:1]) != 0) | (np.diff(row, prepend=-1) != 0))
                bounds = pa.array(np.searchsorted(row[first], np.arange(len(part) + 1)), pa.int32())
                counts = np.diff(np.append(first, len(terms)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i + 1).slice(part.first, len(part)) for i in range(len(keep))), pa.array(n, pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(terms[first].view(np.int64))),
                     pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64()))], names)

    names = [*keep, "n_terms", "terms", "counts"]
    fields = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep]
    return texts.select("text", *keep).mapInArrow(run, ", ".join([*fields, "n_terms long, terms array<long>, counts array<long>"]))


def term_sieve(terms: DataFrame) -> np.ndarray:
    """A table of SIEVE slots that is true where a term of the column may be."""
    sieve = np.zeros(SIEVE, bool)
    sieve[terms.select(F.col("term").bitwiseAND(SIEVE - 1).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    return sieve


def _add_gains(last: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """An owner's step for one bundle and block: add its gains to the carried scores; the last one keeps the best k."""

    def step(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        order = np.argsort(postings["term"].to_numpy(), kind="stable")
        term, slot, gain = (postings[c].to_numpy()[order] for c in ("term", "slot", "gain"))
        known, start = np.unique(term, return_index=True)
        start = np.append(start, len(term))
        slots, scores = [], []
        for terms, at, carried in zip(*(bundle[c] for c in ("terms", "slots", "scores"))):
            total = np.zeros(BLOCK, np.int64)
            total[at.values.to_numpy()] = carried.values.to_numpy()
            for t in np.flatnonzero(np.isin(known, terms.values.to_numpy())):
                total[slot[start[t]: start[t + 1]]] += gain[start[t]: start[t + 1]]
            some = np.flatnonzero(total)
            if last:
                some = some[best(total[some], some, k)]
            slots.append(some)
            scores.append(total[some])
        bounds = pa.array(np.cumsum([0, *map(len, slots)]), pa.int32())
        packed = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()))
                  for x in (slots, scores)]
        return pa.table([*bundle.columns[:-2], *packed], bundle.column_names)

    return step


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each query: item_id, rank (from 1), doc_id and score.

    docs has doc_id and text, queries has item_id and text.  With N documents that
    hold a term and L terms in all, a term that df documents hold weighs
    floor(1000 * ln((2N + 2) / (2df + 1))).  It adds weight * (10**9 * tf div
    (1000 * tf + 8 * m)) to a document of n terms that holds it tf times, with
    m = 10 + 90 * n * N div L, which is 100 for a document of average length.
    Each of a query's terms counts once.  Scores are above 0; equal ones rank by
    ascending doc_id, NULL first.  Every row of docs is a document of its own;
    rows of queries that share an item_id are one query.  A NULL text has no terms.
    """
    spark = docs.sparkSession
    wanted = saved(text_terms(queries.select("item_id", "text")).select("item_id", F.explode("terms").alias("term")).distinct(), "query-terms")
    # within a partition row numbers ascend with doc_id, so a block's ties go to its first rows
    index = saved(text_terms(docs.select("doc_id", "text"), term_sieve(wanted)).sortWithinPartitions("doc_id")
                  .withColumn("row", F.monotonically_increasing_id()), "postings")
    size = index.agg(F.count(F.when(F.col("n_terms") > 0, 1)).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()

    bundles = wanted.select("item_id").distinct().count() // BUNDLE + 1
    wanted = wanted.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)))
    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    share = [F.when(F.col("df") * part <= size["docs"], i) for i, part in enumerate(OWNERS)]
    terms = saved(wanted.select("term", "bundle").distinct().join(held, "term")
                  .select("term", "bundle", F.coalesce(*share, F.lit(len(OWNERS))).alias("owner"),
                          F.floor(1000 * F.log(F.lit(2.0 * size["docs"] + 2) / (2 * F.col("df") + 1))).alias("weight")), "term-owners")

    block, slot = F.shiftright("row", BLOCK.bit_length() - 1), F.col("row").bitwiseAND(BLOCK - 1)
    damping = f"(10 + 90 * n_terms * {size['docs']} div {max(size['terms'], 1)})"
    postings = (index.select("row", "n_terms", F.explode(F.arrays_zip("terms", "counts")).alias("posting"))
                .select("row", "n_terms", F.col("posting.terms").alias("term"), F.col("posting.counts").alias("tf"))
                .join(terms, "term")
                .select("bundle", block.alias("block"), "owner", "term", slot.alias("slot"),
                        (F.col("weight") * F.expr(f"1000000000 * tf div (1000 * tf + 8 * {damping})")).alias("gain")))

    none = F.array().cast("array<bigint>")
    items = wanted.groupBy("bundle", "item_id").agg(F.collect_list("term").alias("terms"))
    scores = (index.select(block.alias("block")).distinct()
              .withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)).cast("array<bigint>")))
              .join(items, "bundle").select("bundle", "block", "item_id", "terms", none.alias("slots"), none.alias("scores")))
    for owner in range(len(OWNERS) + 1):
        own = postings.where(F.col("owner") == owner).select("bundle", "block", "term", "slot", "gain")
        scores = (scores.groupBy("bundle", "block").cogroup(own.groupBy("bundle", "block"))
                  .applyInArrow(_add_gains(owner == len(OWNERS), k), scores.schema))

    found = (scores.select("item_id", "block", F.explode(F.arrays_zip("slots", "scores")).alias("hit"))
             .select("item_id", (F.shiftleft("block", BLOCK.bit_length() - 1) + F.col("hit.slots")).alias("row"),
                     F.col("hit.scores").alias("score")))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.join(index.select("row", "doc_id"), "row").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
