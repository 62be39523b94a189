"""Operators over the labelled history: facts, per-airline counts, reasons, scores.

Groups always use the exact stored values: case and surrounding spaces
matter and NULL is a group of its own.  Only the display operators
(``reason_ranking``, ``nested_reasons``) merge NULL and '' into ``Unknown``,
and they do it before counting so one label never appears twice.
Orderings break ties by name ascending in binary order with NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosent.functions import LABELS, is_label, or_unknown
from aerosent.operators.joins import densify

SENTIMENT_COLUMNS = {"positive": "total_positive", "negative": "total_negative",
                     "neutral": "total_neutral"}


def normalize_posts(posts: DataFrame, airline: str = "airline",
                    sentiment: str = "airline_sentiment",
                    reason: str = "negativereason") -> DataFrame:
    """The fact columns of a post export: airline, sentiment, negativereason, unchanged."""
    return posts.select(F.col(airline).alias("airline"), F.col(sentiment).alias("sentiment"),
                        F.col(reason).alias("negativereason"))


def sentiment_counts(facts: DataFrame, group: str = "airline",
                     sentiment: str = "sentiment") -> DataFrame:
    """Positive, negative and neutral counts per group value.

    Other and NULL labels count nowhere, but their group still gets a row.
    One pass with partial aggregation before the shuffle, so a hot airline
    costs no more than a cold one.
    """
    return facts.groupBy(group).agg(
        *[F.count_if(is_label(sentiment, label)).alias(name)
          for label, name in SENTIMENT_COLUMNS.items()])


def airline_scores(counts: DataFrame, group: str = "airline") -> DataFrame:
    """``(positive + 0.5 neutral) / (positive + negative + neutral)``, NULL on zero."""
    p, g, u = (F.col(SENTIMENT_COLUMNS[x]).cast("double") for x in ("positive", "negative", "neutral"))
    return counts.select(group, F.try_divide(p + F.lit(0.5) * u, p + g + u).alias("avg_score"))


def with_score(counts: DataFrame) -> DataFrame:
    """Per-group counts with their ``avg_score`` column added."""
    p, g, u = (F.col(SENTIMENT_COLUMNS[x]).cast("double") for x in ("positive", "negative", "neutral"))
    return counts.withColumn("avg_score", F.try_divide(p + F.lit(0.5) * u, p + g + u))


def reason_counts(facts: DataFrame, negative_only: bool = False, reason: str = "negativereason",
                  sentiment: str = "sentiment") -> DataFrame:
    """Rows per exact complaint reason.

    By default every row counts, as the batch job stores them, so the NULL
    reason also holds positive and neutral posts; ``negative_only`` keeps
    negative rows only.
    """
    src = facts.filter(is_label(sentiment, "negative")) if negative_only else facts
    return src.groupBy(reason).agg(F.count(F.lit(1)).alias("total"))


def sentiment_totals(counts: DataFrame) -> DataFrame:
    """One row: the column sums of the per-group counts; NULLs when there are no groups."""
    return counts.agg(*[F.sum(SENTIMENT_COLUMNS[x]).alias(x) for x in ("positive", "negative", "neutral")])


def rank_groups(counts: DataFrame, group: str = "airline") -> DataFrame:
    """Rank groups 1, 2, ... by their total labelled rows, ties by name, NULL last.

    The window runs over the aggregated counts (one row per group), never over
    row-level data.
    """
    total = sum((F.col(c) for c in SENTIMENT_COLUMNS.values()), F.lit(0))
    w = Window.orderBy(total.desc(), F.col(group).asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w))


def reason_ranking(facts: DataFrame, reason: str = "negativereason") -> DataFrame:
    """Reasons over all rows, NULL and '' shown (and merged) as ``Unknown``, ranked by count."""
    labelled = facts.select(or_unknown(reason).alias(reason))
    counted = labelled.groupBy(reason).agg(F.count(F.lit(1)).alias("total"))
    w = Window.orderBy(F.col("total").desc(), F.col(reason).asc_nulls_last())
    return counted.withColumn("rank", F.row_number().over(w))


def sentiment_drilldown(counts: DataFrame, group: str = "airline") -> DataFrame:
    """Each label's overall total broken down by group, leaving out zero cells.

    A label no group has gets one row with a NULL group and NULL ``n``.
    """
    stack = ", ".join(f"'{label}', {SENTIMENT_COLUMNS[label]}" for label in LABELS)
    cells = counts.selectExpr(f"`{group}`", f"stack({len(LABELS)}, {stack}) as (sentiment, n)") \
        .filter(F.col("n") > 0)
    spark = counts.sparkSession
    labels = spark.createDataFrame([(x,) for x in ("positive", "negative", "neutral")], "sentiment string")
    totals = cells.groupBy("sentiment").agg(F.sum("n").alias("total"))
    per_label = labels.join(totals, "sentiment", "left") \
        .select("sentiment", F.coalesce("total", F.lit(0)).cast("long").alias("total"))
    return per_label.join(cells, "sentiment", "left").select("sentiment", "total", group, "n")


def negative_reasons_by_group(facts: DataFrame, group: str = "airline",
                              reason: str = "negativereason",
                              sentiment: str = "sentiment") -> DataFrame:
    """Negative rows per (group, exact reason), ranked within each group by count, reason."""
    counted = facts.filter(is_label(sentiment, "negative")) \
        .groupBy(group, reason).agg(F.count(F.lit(1)).alias("total_count"))
    w = Window.partitionBy(group).orderBy(F.col("total_count").desc(),
                                          F.col(reason).asc_nulls_last())
    return counted.withColumn("rank", F.row_number().over(w))


def nested_reasons(facts: DataFrame, group: str = "airline", reason: str = "negativereason",
                   sentiment: str = "sentiment") -> DataFrame:
    """Per group, reason labels and counts of negative rows as two aligned arrays, largest first.

    NULL and '' reasons merge into ``Unknown`` before counting.  Each group's
    arrays hold one entry per distinct reason, so they stay small.
    """
    counted = facts.filter(is_label(sentiment, "negative")) \
        .select(group, or_unknown(reason).alias("_label")) \
        .groupBy(group, "_label").agg(F.count(F.lit(1)).alias("_n"))
    folded = counted.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_n")).alias("neg"), F.col("_label").alias("label"))))
        .alias("_pairs"))
    return folded.select(group,
                         F.transform("_pairs", lambda x: x["label"]).alias("labels"),
                         F.transform("_pairs", lambda x: -x["neg"]).alias("data"))


def prepare_training(posts: DataFrame, text: str = "text", label: str = "airline_sentiment",
                     keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Rows usable for training: text and label present, label as a string, values unchanged."""
    return posts.filter(F.col(text).isNotNull() & F.col(label).isNotNull()) \
        .select(*keep, text, F.col(label).cast("string").alias(label))


def reason_trend(posts: DataFrame) -> DataFrame:
    """Negative posts per UTC day and complaint reason, 0 where a reason found on other days is absent."""
    counts = posts.filter(is_label("airline_sentiment", "negative") & F.col("post_created").isNotNull()) \
        .groupBy(F.to_date("post_created").alias("day"), or_unknown("negativereason").alias("negativereason")) \
        .agg(F.count(F.lit(1)).alias("total_count"))
    return densify(counts, ["day"], "negativereason", "total_count")
