"""Exact nearest vectors by integer inner product.

Components are quantised to whole numbers.  Queries and candidates meet in
blocks of bounded size; in each, every component of the queries that isn't zero
adds its weighted postings to a dense array of scores, and the best k are kept.
No candidate is skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerosent.llm.storage import saved


def accumulate_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all candidates, term by term (exact 64-bit integers)."""
    scores = np.zeros((len(queries), len(candidates)), dtype=np.int64)
    for term in range(queries.shape[1]):
        docs = np.flatnonzero(candidates[:, term])
        rows = np.flatnonzero(queries[:, term])
        if not len(docs) or not len(rows):
            continue
        postings = candidates[docs, term]
        whole = len(docs) == len(candidates)
        for row in rows:
            if whole:
                scores[row] += queries[row, term] * postings
            else:
                scores[row, docs] += queries[row, term] * postings
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id; ids ascend."""
    if len(scores) > k:
        edge = -np.partition(-scores, k - 1)[k - 1]
        above, level = np.flatnonzero(scores > edge), np.flatnonzero(scores == edge)
        at = np.concatenate([above, level[: k - len(above)]])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))]


def search_vectors(vectors: DataFrame, k: int = 5, every: int = 50, scale: int = 256,
                   query_block: int = 4096, candidate_block: int = 8192) -> DataFrame:
    """The k best vec_id for each vector whose vec_id is divisible by `every`.

    vectors has vec_id and embedding; component x counts as floor(scale * x).
    Rows take no part if their id or vector is NULL or holds a NULL, NaN or
    infinite component.  Vectors compare only with vectors of equal length.  Each
    row is a candidate for every other one, also for those that share its id, and
    each row with such an id is a query of its own.  Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller vec_id.
    """
    usable = (vectors.select("vec_id", F.monotonically_increasing_id().alias("row"), F.col("embedding").cast("array<double>").alias("v"))
              .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()
                     & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
              .select("vec_id", "row", F.transform("v", lambda x: F.floor(x * scale)).alias("v"), F.size("v").alias("dim")))
    usable = saved(usable, "vectors")  # so that a row keeps its number
    is_query = F.col("vec_id") % every == 0
    counts = usable.agg(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("q")).first()
    q_blocks, c_blocks = counts["q"] // query_block + 1, counts["n"] // candidate_block + 1
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    queries = usable.where(is_query).select("dim", block(q_blocks).alias("qb"), everywhere(c_blocks).alias("cb"), "vec_id", "row", "v")
    candidates = usable.select("dim", everywhere(q_blocks).alias("qb"), block(c_blocks).alias("cb"), "vec_id", "row", "v")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, rows = table["vec_id"].to_numpy(), table["row"].to_numpy()
        flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        order = np.lexsort((rows, ids))
        return ids[order], rows[order], flat.reshape(len(ids), -1)[order]

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            (q_ids, q_rows, q), (c_ids, c_rows, c) = matrix(left), matrix(right)
            c = np.asfortranarray(c)
            for lot in range(0, len(q), 32):
                for q_id, q_row, scores in zip(q_ids[lot:], q_rows[lot:], accumulate_scores(q[lot: lot + 32], c)):
                    others = np.flatnonzero(c_rows != q_row)
                    at = others[best(scores[others], c_ids[others], k)]
                    found.append((np.full(len(at), q_id), np.full(len(at), q_row), c_ids[at], scores[at]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "row", "vec_id", "score"])

    near = (queries.groupBy("dim", "qb", "cb").cogroup(candidates.groupBy("dim", "qb", "cb"))
            .applyInArrow(meet, "query_id long, row long, vec_id long, score long"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
