"""Feeds and arrival-order views of live comments: latest comments, lateness, numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosent.functions import clock_label, epoch_seconds, is_label, tokenize, word_key
from aerosent.operators.history import sentiment_counts, with_score
from aerosent.operators.scans import assign_ids, running_aggregates
from aerosent.operators.trends import filter_comments


def newest_first():
    """Newest event time first, NULL times after all others, ties by id descending."""
    return (F.col("event_time").desc_nulls_last(), F.col("id").desc())


def check_limit(limit: int) -> int:
    if not isinstance(limit, int) or isinstance(limit, bool) or limit < 0:
        raise ValueError(f"limit must be a non-negative whole number, got {limit!r}")
    return limit


def latest_comments(comments: DataFrame, airline: str | None = None, limit: int = 10) -> DataFrame:
    """The ``limit`` newest comments (NULL times last, ties by id descending), ranked.

    A distributed top-k: each partition keeps its own best ``limit`` rows and
    only those are merged, so the rank window runs over at most ``limit`` rows.
    """
    check_limit(limit)
    top = filter_comments(comments, airline).orderBy(*newest_first()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))
    return ranked.select("rank", "id", "airline", "sentiment", "text",
                         clock_label("event_time").alias("time_label"))


def latest_comments_by_airline(comments: DataFrame, limit: int = 10) -> DataFrame:
    """Each non-NULL airline's ``limit`` newest comments, ranked 1, 2, ...

    The rank filter lets Spark insert a partial per-airline limit before the
    shuffle, so a hot airline sends at most ``limit`` rows per input partition.
    """
    check_limit(limit)
    w = Window.partitionBy("airline").orderBy(*newest_first())
    ranked = comments.filter(F.col("airline").isNotNull()) \
        .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return ranked.select("airline", "rank", "id", "event_time", "sentiment", "text")


def live_airline_scores(comments: DataFrame) -> DataFrame:
    """Per-airline label counts and score over live comments (rows without a time count too)."""
    return with_score(sentiment_counts(comments, "airline", "sentiment"))


def number_in_arrival_order(comments: DataFrame, id_col: str = "id",
                            num_ranges: int | None = None) -> DataFrame:
    """``seq`` = 1 + the number of rows with a smaller id: gap-free whatever the partitioning."""
    return assign_ids(comments.select(id_col), id_col, "seq", num_ranges=num_ranges)


def with_lateness(comments: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Rows with a time plus ``lateness_seconds``.

    Arrival order is id order.  Lateness is the newest event time among rows
    with a smaller id (any airline, NULL times ignored) minus the row's own,
    in seconds with fractions, or 0 when that is not positive.
    """
    scanned = running_aggregates(
        comments, ["id"],
        {"_newest_before": ("max", F.col("event_time"))}, inclusive=False,
        num_ranges=num_ranges)
    gap = epoch_seconds("_newest_before") - epoch_seconds("event_time")
    return scanned.filter(F.col("event_time").isNotNull()) \
        .withColumn("lateness_seconds", F.greatest(F.coalesce(gap, F.lit(0.0)), F.lit(0.0))) \
        .drop("_newest_before")


def lateness_profile(comments: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Per airline: rows with a time, how many arrived after a newer one, and the worst lateness."""
    late = with_lateness(comments, num_ranges)
    return late.groupBy("airline").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lateness_seconds") > 0).alias("late_rows"),
        F.max("lateness_seconds").alias("max_lateness_seconds"))


def lateness_quantiles(comments: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                       accuracy: int = 10_000, num_ranges: int | None = None) -> DataFrame:
    """Approximate lateness quantiles (rank error about 1/accuracy), zeros included.

    ``percentile_approx`` keeps a bounded sketch per partition and merges the
    sketches, so no value list is gathered in one place.
    """
    late = with_lateness(comments, num_ranges)
    qs = [float(q) for q in quantiles]
    agg = late.agg(F.percentile_approx("lateness_seconds", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return agg.select(F.explode(pairs).alias("_p")) \
        .select(F.col("_p.q").alias("q"), F.col("_p.v").cast("double").alias("lateness_seconds"))


def complaint_words(comments: DataFrame, n: int = 20) -> DataFrame:
    """Per airline, the ``n`` most frequent words that are typical of its negative comments.

    A word (punctuation around it removed, lower case) counts once per comment,
    and is typical if it is more than twice as common among the airline's
    negative comments as among its neutral and positive ones.
    """
    check_limit(n)
    rows = comments.filter(F.col("airline").isNotNull() & F.col("text").isNotNull()
                           & F.col("sentiment").isin("negative", "neutral", "positive")) \
        .select("airline", "text", is_label("sentiment", "negative").alias("_neg"))
    sizes = rows.groupBy("airline").agg(F.count_if("_neg").alias("_n"), F.count_if(~F.col("_neg")).alias("_m"))
    words = F.array_distinct(F.transform(tokenize("text"), word_key))
    counts = rows.select("airline", "_neg", F.explode(words).alias("word")).filter("word <> ''") \
        .groupBy("airline", "word").agg(F.count_if("_neg").alias("negative_comments"),
                                        F.count_if(~F.col("_neg")).alias("other_comments"))
    typical = counts.join(sizes, "airline") \
        .filter(F.col("negative_comments") * F.col("_m") > 2 * F.col("other_comments") * F.col("_n"))
    order = Window.partitionBy("airline").orderBy(F.col("negative_comments").desc(), "word")
    return typical.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n) \
        .select("airline", "rank", "word", "negative_comments", "other_comments")


def drop_resent(comments: DataFrame) -> DataFrame:
    """Comments without those that repeat the time, airline and text of a smaller id.

    Rows with a NULL in one of the three stay: nothing shows that they are the
    same comment.
    """
    same = ["event_time", "airline", "text"]
    known = F.col("event_time").isNotNull() & F.col("airline").isNotNull() & F.col("text").isNotNull()
    first = comments.filter(known).groupBy(*same).agg(F.min(F.struct("id", "sentiment")).alias("_f")) \
        .select("_f.id", *same, "_f.sentiment")
    return first.unionByName(comments.filter(~known).select("id", *same, "sentiment"))
