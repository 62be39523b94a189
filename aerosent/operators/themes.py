"""Themes of comments: k-means over their sentence vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosent.operators.models import TokenVectors


def comment_vectors(comments: DataFrame, vectors: DataFrame, sentiment: str = "negative") -> DataFrame:
    """id, airline, text and sentence vector of the comments with a label and at least one known word."""
    return comments.filter(F.col("sentiment") == sentiment) \
        .select("id", "airline", "text", TokenVectors(vectors).mean("text", unknown_as_null=True).alias("vector")) \
        .filter(F.col("vector").isNotNull())


def group_by_theme(rows: DataFrame, themes: int = 10, typical: int = 5, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Group comments (id, airline, text, vector) into themes; returns ``(members, examples)``.

    members: id, airline and theme, 1 being the largest.  examples: per theme its
    ``typical`` texts nearest to the centre, ranked, with how many comments share their vector.
    Rows with fewer distinct vectors than ``themes`` have as many themes as vectors.

    The centres are fitted on distinct vectors weighted by their comments, so a
    text sent very often costs no more than any other.  The rows are read several
    times: pass a stored table.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    distinct = rows.groupBy("vector").agg(F.count(F.lit(1)).cast("double").alias("weight"), F.min("text").alias("text")) \
        .withColumn("features", array_to_vector("vector"))
    if distinct.isEmpty():
        return (rows.select("id", "airline", F.lit(0).alias("theme")),
                rows.select(F.lit(0).alias("theme"), F.lit(0).alias("rank"), "text", F.lit(0).cast("long").alias("comments")))
    model = KMeans(k=themes, seed=seed, maxIter=100, tol=1e-6, weightCol="weight", predictionCol="_cluster").fit(distinct)
    placed = model.transform(distinct)
    sizes = placed.groupBy("_cluster").agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), "_cluster").collect()
    number = {r["_cluster"]: i for i, r in enumerate(sizes, 1)}
    theme = F.element_at(F.create_map(*[F.lit(x) for pair in number.items() for x in pair]), F.col("_cluster")).alias("theme")
    members = model.transform(rows.withColumn("features", array_to_vector("vector"))).select("id", "airline", theme)

    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    apart = F.aggregate(F.zip_with("vector", F.get(centres, F.col("_cluster")), lambda a, b: (a - b) * (a - b)),
                        F.lit(0.0), lambda total, x: total + x)
    rank = F.row_number().over(Window.partitionBy("theme").orderBy("_apart", "text"))
    examples = placed.select(theme, "text", F.col("weight").cast("long").alias("comments"), apart.alias("_apart")) \
        .withColumn("rank", rank).filter(F.col("rank") <= typical).select("theme", "rank", "text", "comments")
    return members, examples
