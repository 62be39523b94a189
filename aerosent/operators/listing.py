"""Landed listing pages of the comment crawler: sightings, rejects, first sightings.

Each poll of a comment source lands as one row (fetch_seq, subreddit,
fetched_at, status, payload).  A status-200 payload is a JSON listing whose
``data.children`` hold the comments, newest first.  Payloads are parsed once
into Spark's VARIANT type, so missing keys, explicit nulls and odd types are
handled per field without failing the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosent.functions import clean_text, format_epoch, parse_json_value
from aerosent.operators.scans import running_aggregates

SIGHTING_COLUMNS = ("fetch_seq", "subreddit", "pos", "comment_id", "body", "created_utc")


def _parsed(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_doc", parse_json_value("payload"))


def explode_listing(pages: DataFrame) -> DataFrame:
    """One row per comment sighting of a readable status-200 page, in list order.

    ``comment_id`` is ``data.id`` (NULL if missing), ``body`` is ``data.body``
    ('' if missing or null) and ``created_utc`` is ``data.created_utc`` (0 if
    missing or null).  A payload without ``data.children`` gives no rows; a
    bad value affects only its own sighting.  Nothing else is filtered.
    """
    ok = _parsed(pages.filter(F.col("status") == 200)).filter(F.col("_doc").isNotNull())
    children = F.expr("try_variant_get(_doc, '$.data.children', 'array<variant>')")
    exploded = ok.select("fetch_seq", "subreddit", F.posexplode(children).alias("pos", "_child"))
    return exploded.select(
        "fetch_seq", "subreddit", F.col("pos").cast("int").alias("pos"),
        F.expr("try_variant_get(_child, '$.data.id', 'string')").alias("comment_id"),
        F.coalesce(F.expr("try_variant_get(_child, '$.data.body', 'string')"), F.lit("")).alias("body"),
        F.coalesce(F.expr("try_variant_get(_child, '$.data.created_utc', 'double')"),
                   F.lit(0.0)).alias("created_utc"))


def listing_rejects(pages: DataFrame) -> DataFrame:
    """Pages that yield no comments because the poll failed or the payload is unreadable.

    reason ``status`` for any status but 200; ``bad_payload`` for a NULL or
    non-JSON payload on a 200.  A readable listing without children is fine.
    """
    reason = F.when(F.col("status") != 200, F.lit("status")) \
        .when(F.col("_doc").isNull(), F.lit("bad_payload"))
    return _parsed(pages).withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("fetch_seq", "subreddit", "status", "reason")


def page_status_summary(pages: DataFrame) -> DataFrame:
    """Per comment source: polls by outcome, unreadable payloads and comment sightings."""
    parsed = _parsed(pages)
    ok = F.col("status") == 200
    n_children = F.coalesce(F.size(F.expr(
        "try_variant_get(_doc, '$.data.children', 'array<variant>')")), F.lit(0))
    n_children = F.when(n_children < 0, 0).otherwise(n_children)
    return parsed.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(ok).alias("ok_polls"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.count_if(~ok & (F.col("status") != 429)).alias("failed_polls"),
        F.count_if(ok & F.col("_doc").isNull()).alias("bad_payloads"),
        F.sum(F.when(ok & F.col("_doc").isNotNull(), n_children).otherwise(0)).cast("long")
        .alias("sightings"))


def tag_airline(sightings: DataFrame, source_map: DataFrame) -> DataFrame:
    """Airline of each sighting from the source it came from; unmapped sources drop out.

    The source map is a small dimension table, which the planner broadcasts by
    its size (on a stream too).
    """
    return sightings.join(source_map.select("subreddit", "airline"), "subreddit") \
        .select("fetch_seq", "pos", "comment_id", "airline", "body", "created_utc", "subreddit")


def first_sightings(tagged: DataFrame) -> DataFrame:
    """One row per comment id: the sighting with the least (fetch_seq, pos).

    Sightings without an id count as one id.  Bodies are not looked at, so an
    empty first sighting wins over later full ones.  ``min`` of a struct
    ordered by (fetch_seq, pos) is combined map-side, so an id seen in many
    polls costs one row per partition before the shuffle.
    """
    first = tagged.groupBy("comment_id").agg(F.min(F.struct(
        "fetch_seq", "pos", "airline", "body", "created_utc")).alias("_s"))
    return first.select(F.col("_s.fetch_seq").alias("fetch_seq"), F.col("_s.pos").alias("pos"),
                        "comment_id", F.col("_s.airline").alias("airline"),
                        F.col("_s.body").alias("body"), F.col("_s.created_utc").alias("created_utc"))


def drop_empty_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Drop rows whose cleaned text is empty (or NULL)."""
    return df.filter(F.length(text) > 0)


def clean_comments(first: DataFrame) -> DataFrame:
    """Cleaned text and second-precision UTC time of first sightings; empty texts dropped.

    Cleaning comes after de-duplication, so an empty first sighting hides later
    full ones, as in the crawler.
    """
    return drop_empty_text(first.select("comment_id", "fetch_seq", "pos", "airline",
                                        format_epoch("created_utc").alias("event_time"),
                                        clean_text("body").alias("text")))


def repeat_sightings(sightings: DataFrame) -> DataFrame:
    """Per non-NULL comment id: sightings, distinct sources, first/last poll, whether the body changed."""
    return sightings.filter(F.col("comment_id").isNotNull()).groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("subreddit").alias("sources"),
        F.min("fetch_seq").alias("first_fetch_seq"),
        F.max("fetch_seq").alias("last_fetch_seq"),
        (F.min("body") != F.max("body")).alias("body_changed"))


def source_mix(pages: DataFrame, source_map: DataFrame) -> DataFrame:
    """Per mapped source, its share of its airline's first sightings and when it last gave one."""
    first = first_sightings(tag_airline(explode_listing(pages), source_map)).select("fetch_seq")
    found = first.join(pages.select("fetch_seq", "subreddit", "fetched_at"), "fetch_seq").groupBy("subreddit") \
        .agg(F.count(F.lit(1)).alias("_n"), F.max("fetched_at").alias("last_found_at"))
    n = F.coalesce("_n", F.lit(0))
    total = F.sum(n).over(Window.partitionBy("airline"))
    return source_map.select("subreddit", "airline").join(found, "subreddit", "left") \
        .select("subreddit", "airline", n.alias("first_sightings"),
                F.when(total > 0, n / total).alias("share"), "last_found_at")


def listing_gaps(pages: DataFrame) -> DataFrame:
    """Successive polls of a source that share no comment, so that some in between may be missing.

    Only polls that show at least one comment id count; each is compared with the
    one before it of the same source.  ``after_utc`` and ``before_utc`` bound the
    time of the missing comments, as far as the polls give times.
    """
    children = F.expr("try_variant_get(_doc, '$.data.children', 'array<variant>')")
    polls = _parsed(pages.filter(F.col("status") == 200)) \
        .select("subreddit", "fetch_seq",
                F.transform(children, lambda c: F.try_variant_get(c, "$.data.id", "string")).alias("_all"),
                F.transform(children, lambda c: F.try_variant_get(c, "$.data.created_utc", "double")).alias("_times")) \
        .select("subreddit", "fetch_seq", F.array_compact("_all").alias("_ids"), F.array_max("_times").alias("_last"),
                F.array_min("_times").alias("_first")).filter(F.size("_ids") > 0)
    before = running_aggregates(polls, ["fetch_seq"], {"_b": ("max", F.struct("fetch_seq", "_ids", "_last"))},
                                partition_cols=["subreddit"], inclusive=False)
    return before.filter(F.col("_b").isNotNull() & ~F.arrays_overlap("_ids", "_b._ids")) \
        .select("subreddit", "fetch_seq", F.col("_b.fetch_seq").alias("previous_fetch_seq"),
                F.col("_b._last").alias("after_utc"), F.col("_first").alias("before_utc"))
