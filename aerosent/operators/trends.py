"""Time-bucketed views of live comments: counts, scores, newest buckets, dense series.

A time bucket is ``floor(epoch seconds / n) * n`` as a UTC timestamp.  Rows
with a NULL event time join no bucket; late rows count in the bucket of their
own event time.  Counts keep exact stored labels (NULL a group) unless a
display label is asked for, in which case labels sharing a display form merge
before counting.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosent.functions import (check_seconds, clock_label, display_label, or_unknown,
                                sentiment_weight, time_bucket)
from aerosent.operators.joins import densify, newest_series


#: A search for the newest buckets that would go back further reads the whole history.
LONGEST_SEARCH = timedelta(days=50 * 365)


def require_airline(airline: str | None) -> str:
    if airline is None or airline == "":
        raise ValueError("an airline is required")
    return airline


def filter_comments(comments: DataFrame, airline: str | None = None,
                    sentiment: str | None = None) -> DataFrame:
    """Rows whose airline and/or label equal the given values exactly.

    An absent or empty airline means no airline filter; an absent label means
    no label filter.  The predicates are plain equalities, so they reach the
    Parquet scan as pushed filters.
    """
    out = comments
    if airline:
        out = out.filter(F.col("airline") == F.lit(airline))
    if sentiment is not None:
        out = out.filter(F.col("sentiment") == F.lit(sentiment))
    return out


def bucketed(comments: DataFrame, seconds: int = 5, ts: str = "event_time") -> DataFrame:
    """Rows with a time, plus their ``time_bucket``."""
    check_seconds(seconds)
    return comments.filter(F.col(ts).isNotNull()).withColumn("time_bucket", time_bucket(ts, seconds))


def bucket_counts(comments: DataFrame, seconds: int = 5, by: tuple[str, ...] = (),
                  label: str = "sentiment") -> DataFrame:
    """Rows per (``by``..., time_bucket, label) that holds rows."""
    return bucketed(comments, seconds).groupBy(*by, "time_bucket", label) \
        .agg(F.count(F.lit(1)).alias("total_count"))


def airline_bucket_counts(comments: DataFrame, airline: str, seconds: int = 5) -> DataFrame:
    """``bucket_counts`` for one required airline, over its whole history."""
    return bucket_counts(filter_comments(comments, require_airline(airline)), seconds)


def bucket_scores(comments: DataFrame, interval_sec: int = 5, airline_col=None) -> DataFrame:
    """Mean sentiment weight per (airline, time_bucket); NULL when no row has a weight."""
    check_seconds(interval_sec, "interval_sec")
    src = bucketed(comments, interval_sec)
    if airline_col is not None:
        src = src.withColumn("airline", airline_col)
    return src.groupBy("airline", "time_bucket") \
        .agg(F.avg(sentiment_weight("sentiment")).alias("avg_score"))


def newest_rows(comments: DataFrame, seconds: int = 5, n: int = 20, now: datetime | None = None) -> DataFrame:
    """The comments of a recent time range that holds the ``n`` newest non-empty buckets, late ones included.

    Only the end of the history is read: the search looks back from ``now`` (the
    present, in UTC) over a range that grows 32-fold until it holds ``n``
    buckets, and file statistics keep Spark from reading older rows.  Where
    the whole history has fewer buckets, all comments are returned.
    """
    check_seconds(seconds)
    if n < 0:
        raise ValueError("n must not be negative")
    now = now or datetime.now(timezone.utc)
    reach = timedelta(seconds=2 * seconds * n)
    while reach < LONGEST_SEARCH:
        recent = comments.filter(F.col("event_time") >= F.lit(now - reach))
        # one bucket more than asked for, as the range may cut the oldest one
        if len(latest_buckets(bucketed(recent, seconds), n + 1).take(n + 1)) > n:
            return recent
        reach *= 32
    return comments


def latest_buckets(bucketed_rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest distinct buckets holding any row (gaps skipped).

    Runs as a distributed top-n over the distinct buckets; at most ``n`` rows
    reach the driver-side merge.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    return bucketed_rows.select("time_bucket").distinct() \
        .orderBy(F.col("time_bucket").desc()).limit(n)


def keep_latest_buckets(bucketed_rows: DataFrame, n: int = 20) -> DataFrame:
    """Rows of ``bucketed_rows`` whose bucket is among the ``n`` newest non-empty ones.

    The newest buckets are at most ``n`` rows, so they are broadcast and the
    restriction is a semi-join with no shuffle of the large side.
    """
    newest = latest_buckets(bucketed_rows, n)
    return bucketed_rows.join(F.broadcast(newest), "time_bucket", "left_semi")


def with_display_label(comments: DataFrame) -> DataFrame:
    return comments.withColumn("sentiment", display_label("sentiment"))


def _with_time_label(df: DataFrame) -> DataFrame:
    return df.withColumn("time_label", clock_label("time_bucket"))


def sentiment_trend(comments: DataFrame, seconds: int = 5, n: int = 20) -> DataFrame:
    """Zero-filled counts per display label for the ``n`` newest non-empty buckets.

    The rows are counted per (bucket, label) in one pass; the newest buckets
    are then picked from that small table and the series are the labels
    present in them.  The clock label is formatted last, so equal clock times
    on different days stay apart.
    """
    counts = bucketed(with_display_label(comments), seconds).groupBy("time_bucket", "sentiment") \
        .agg(F.count(F.lit(1)).alias("total_count"))
    return trend_from_counts(counts, n)


def trend_from_counts(counts: DataFrame, n: int = 20) -> DataFrame:
    """``sentiment_trend`` from (time_bucket, display label, total_count) rows."""
    dense = newest_series(counts.filter(F.col("total_count") > 0), n, "sentiment", "total_count")
    return _with_time_label(dense).select("time_bucket", "time_label", "sentiment", "total_count")


def airline_trend(comments: DataFrame, airline: str, seconds: int = 5) -> DataFrame:
    """Zero-filled display-label counts over one airline's whole history."""
    rows = bucketed(with_display_label(filter_comments(comments, require_airline(airline))), seconds)
    counts = rows.groupBy("time_bucket", "sentiment").agg(F.count(F.lit(1)).alias("total_count"))
    dense = densify(counts, ["time_bucket"], "sentiment", "total_count", fill=0)
    return _with_time_label(dense).select("time_bucket", "time_label", "sentiment", "total_count")


def all_airline_trends(comments: DataFrame, seconds: int = 5) -> DataFrame:
    """``airline_trend`` for every non-NULL airline at once, each over its own buckets and labels.

    One pass: counts per (airline, bucket, label), then each (airline, bucket)
    row is expanded by that airline's own label list.  A hot airline adds rows
    across many buckets, never a single oversized group.
    """
    rows = bucketed(with_display_label(comments.filter(F.col("airline").isNotNull())), seconds)
    counts = rows.groupBy("airline", "time_bucket", "sentiment") \
        .agg(F.count(F.lit(1)).alias("total_count"))
    dense = densify(counts, ["airline", "time_bucket"], "sentiment", "total_count", fill=0,
                    series_scope=["airline"])
    return _with_time_label(dense).select("airline", "time_bucket", "time_label", "sentiment",
                                          "total_count")


def score_trend(comments: DataFrame, interval_sec: int = 5, n: int = 20,
                fill: float | None = 0.0) -> DataFrame:
    """Per-airline scores for the ``n`` newest non-empty buckets, filled where an airline is absent.

    NULL and '' airlines merge into ``Unknown``.  A held cell whose rows carry
    no weight keeps a NULL score; a cell with no rows gets ``fill``.
    """
    scores = bucket_scores(comments, interval_sec, airline_col=or_unknown("airline"))
    return score_trend_from_cells(scores, n, fill)


def score_history(comments: DataFrame, start=None, end=None, interval_sec: int = 3600,
                  fill: float | None = 0.0) -> DataFrame:
    """Per-airline scores over every non-empty bucket from ``start`` up to ``end``, filled like ``score_trend``.

    Both times are timestamps or texts of them; without one the range is open
    on that side.  The result has a row per airline and bucket of the range.
    """
    inside = comments
    if start is not None:
        inside = inside.filter(F.col("event_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        inside = inside.filter(F.col("event_time") < F.lit(end).cast("timestamp"))
    scores = bucket_scores(inside, interval_sec, airline_col=or_unknown("airline"))
    dense = densify(scores, ["time_bucket"], "airline", "avg_score", fill=fill)
    return _with_time_label(dense).select("time_bucket", "time_label", "airline", "avg_score")


def score_trend_from_cells(scores: DataFrame, n: int = 20, fill: float | None = 0.0) -> DataFrame:
    """``score_trend`` from (airline, time_bucket, avg_score) cells."""
    dense = newest_series(scores, n, "airline", "avg_score", fill)
    return _with_time_label(dense).select("time_bucket", "time_label", "airline", "avg_score")


def trend_chart(trend: DataFrame, series: str, value: str) -> DataFrame:
    """A trend in chart form: per series its values, aligned with the clock labels of all buckets.

    Buckets are ordered by their full time, so equal clock times on different
    days stay separate entries.
    """
    points = F.sort_array(F.collect_list(F.struct("time_bucket", "time_label", F.col(value).alias("v"))))
    return trend.groupBy(F.col(series).alias("series")).agg(points.alias("_p")) \
        .select("series", F.col("_p.time_label").alias("labels"), F.col("_p.v").alias("data"))


def densify_series(counts: DataFrame, fill=0) -> DataFrame:
    """Every observed label at every observed bucket of (time_bucket, sentiment, total_count)."""
    return densify(counts, ["time_bucket"], "sentiment", "total_count", fill=fill)


def collect_series(dense: DataFrame, series: str = "sentiment", bucket: str = "time_bucket",
                   value: str = "total_count") -> DataFrame:
    """One row per series: its buckets ascending and the aligned values.

    Each series holds one entry per observed bucket, so the arrays grow with
    the time range, not with the number of comments.
    """
    folded = dense.groupBy(series).agg(
        F.sort_array(F.collect_list(F.struct(F.col(bucket).alias("b"), F.col(value).alias("v"))))
        .alias("_pairs"))
    return folded.select(series, F.transform("_pairs", lambda x: x["b"]).alias("buckets"),
                         F.transform("_pairs", lambda x: x["v"]).alias("data"))
