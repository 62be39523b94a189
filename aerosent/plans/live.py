"""Jobs over the live comments table (``stream_comments``): the dashboard's queries.

Jobs that follow one airline take it as a parameter.  The ``*_SQL`` constants state the results over
views named after the tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosent.operators import live as live_ops
from aerosent.operators import trends as ops
from aerosent.operators.incidents import sentiment_incidents
from aerosent.session import ensure_utc, work_dir
from aerosent.sources.tables import read_table


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "stream_comments")


def _newest(spark: SparkSession, tables_dir: str, seconds: int, n: int) -> DataFrame:
    """The end of the history that holds the n newest buckets."""
    return ops.newest_rows(_comments(spark, tables_dir).select("event_time", "airline", "sentiment"), seconds, n)


def _bucket_sql(n: int, ts: str = "event_time") -> str:
    return f"to_timestamp((epoch_us({ts}) - (epoch_us({ts}) % {n * 1_000_000})) // 1000000)"


_CLOCK_SQL = "strftime(timezone('UTC', time_bucket), '%H:%M:%S')"
_LABEL_SQL = ("upper(substr(coalesce(nullif(sentiment, ''), 'Unknown'), 1, 1)) || "
              "lower(substr(coalesce(nullif(sentiment, ''), 'Unknown'), 2))")


def filter_comments(spark: SparkSession, tables_dir: str, airline: str | None = None,
                    sentiment: str | None = None) -> DataFrame:
    """Comments of one airline and one label, both compared exactly; without one, of all."""
    return ops.filter_comments(_comments(spark, tables_dir), airline, sentiment)


FILTER_COMMENTS_SQL = f"""
SELECT * FROM stream_comments WHERE airline = 'NimbusAirways' AND sentiment = 'negative'
"""


def bucket_counts(spark: SparkSession, tables_dir: str, seconds: int = 5) -> DataFrame:
    """Comments per five-second bucket and exact label."""
    return ops.bucket_counts(_comments(spark, tables_dir), seconds)


BUCKET_COUNTS_SQL = f"""
SELECT {_bucket_sql(5)} AS time_bucket, sentiment, CAST(count(*) AS BIGINT) AS total_count
FROM stream_comments WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def airline_bucket_counts(spark: SparkSession, tables_dir: str, airline: str,
                          seconds: int = 5) -> DataFrame:
    """One airline's comments per bucket and exact label over its whole history."""
    return ops.airline_bucket_counts(_comments(spark, tables_dir), airline, seconds)


AIRLINE_BUCKET_COUNTS_SQL = f"""
SELECT {_bucket_sql(5)} AS time_bucket, sentiment, CAST(count(*) AS BIGINT) AS total_count
FROM stream_comments WHERE event_time IS NOT NULL AND airline = 'NimbusAirways' GROUP BY 1, 2
"""


def airline_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly comments per airline and exact label."""
    return ops.bucket_counts(_comments(spark, tables_dir), 3600, by=("airline",)) \
        .select("airline", "time_bucket", "sentiment", "total_count")


AIRLINE_HOURLY_COUNTS_SQL = f"""
SELECT airline, {_bucket_sql(3600)} AS time_bucket, sentiment, CAST(count(*) AS BIGINT) AS total_count
FROM stream_comments WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""


def bucket_scores(spark: SparkSession, tables_dir: str, interval_sec: int = 5) -> DataFrame:
    """Mean sentiment weight per airline and bucket."""
    return ops.bucket_scores(_comments(spark, tables_dir), interval_sec) \
        .select("airline", "time_bucket", "avg_score")


_WEIGHT_SQL = ("CASE sentiment WHEN 'positive' THEN 1.0 WHEN 'neutral' THEN 0.5 "
               "WHEN 'negative' THEN 0.0 END")

BUCKET_SCORES_SQL = f"""
SELECT airline, {_bucket_sql(5)} AS time_bucket, avg({_WEIGHT_SQL})::DOUBLE AS avg_score
FROM stream_comments WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def latest_buckets(spark: SparkSession, tables_dir: str, seconds: int = 5, n: int = 20) -> DataFrame:
    """The twenty newest five-second buckets holding any comment."""
    return ops.latest_buckets(ops.bucketed(_newest(spark, tables_dir, seconds, n), seconds), n)


LATEST_BUCKETS_SQL = f"""
SELECT DISTINCT {_bucket_sql(5)} AS time_bucket FROM stream_comments WHERE event_time IS NOT NULL
ORDER BY time_bucket DESC LIMIT 20
"""


def keep_latest_buckets(spark: SparkSession, tables_dir: str, seconds: int = 5,
                        n: int = 20) -> DataFrame:
    """Per-bucket label counts restricted to the twenty newest non-empty buckets."""
    rows = ops.bucketed(_newest(spark, tables_dir, seconds, n), seconds)
    counts = rows.groupBy("time_bucket", "sentiment").agg(F.count(F.lit(1)).alias("total_count"))
    return ops.keep_latest_buckets(counts, n).select("time_bucket", "sentiment", "total_count")


KEEP_LATEST_BUCKETS_SQL = f"""
WITH b AS ({BUCKET_COUNTS_SQL}), l AS ({LATEST_BUCKETS_SQL})
SELECT b.* FROM b WHERE time_bucket IN (SELECT time_bucket FROM l)
"""


def _hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.bucket_counts(_comments(spark, tables_dir), 3600)


def densify_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly label counts with every observed label at every observed bucket (0 where absent)."""
    return ops.densify_series(_hourly_counts(spark, tables_dir)) \
        .select("time_bucket", "sentiment", "total_count")


_HOURLY_SQL = f"""
SELECT {_bucket_sql(3600)} AS time_bucket, sentiment, CAST(count(*) AS BIGINT) AS total_count
FROM stream_comments WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

DENSIFY_SERIES_SQL = f"""
WITH c AS ({_HOURLY_SQL}),
b AS (SELECT DISTINCT time_bucket FROM c),
s AS (SELECT DISTINCT sentiment FROM c)
SELECT b.time_bucket, s.sentiment, CAST(coalesce(c.total_count, 0) AS BIGINT) AS total_count
FROM b CROSS JOIN s
LEFT JOIN c ON c.time_bucket = b.time_bucket AND c.sentiment IS NOT DISTINCT FROM s.sentiment
"""


def collect_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly label counts folded into one time-ordered array pair per label."""
    return ops.collect_series(ops.densify_series(_hourly_counts(spark, tables_dir)))


COLLECT_SERIES_SQL = f"""
WITH d AS ({DENSIFY_SERIES_SQL})
SELECT sentiment, list(time_bucket ORDER BY time_bucket) AS buckets,
       list(total_count ORDER BY time_bucket) AS data
FROM d GROUP BY sentiment
"""


def sentiment_trend(spark: SparkSession, tables_dir: str, seconds: int = 5, n: int = 20) -> DataFrame:
    """Zero-filled display-label counts for the twenty newest non-empty buckets."""
    return ops.sentiment_trend(_newest(spark, tables_dir, seconds, n), seconds, n)


SENTIMENT_TREND_SQL = f"""
WITH r AS (SELECT {_bucket_sql(5)} AS time_bucket, {_LABEL_SQL} AS sentiment
           FROM stream_comments WHERE event_time IS NOT NULL),
l AS (SELECT DISTINCT time_bucket FROM r ORDER BY time_bucket DESC LIMIT 20),
c AS (SELECT time_bucket, sentiment, count(*) AS n FROM r
      WHERE time_bucket IN (SELECT time_bucket FROM l) GROUP BY 1, 2),
s AS (SELECT DISTINCT sentiment FROM c)
SELECT l.time_bucket, strftime(timezone('UTC', l.time_bucket), '%H:%M:%S') AS time_label,
       s.sentiment, CAST(coalesce(c.n, 0) AS BIGINT) AS total_count
FROM l CROSS JOIN s LEFT JOIN c ON c.time_bucket = l.time_bucket AND c.sentiment = s.sentiment
"""


def airline_trend(spark: SparkSession, tables_dir: str, airline: str,
                  seconds: int = 5) -> DataFrame:
    """Zero-filled display-label counts over one airline's whole history."""
    return ops.airline_trend(_comments(spark, tables_dir), airline, seconds)


AIRLINE_TREND_SQL = f"""
WITH r AS (SELECT {_bucket_sql(5)} AS time_bucket, {_LABEL_SQL} AS sentiment
           FROM stream_comments WHERE event_time IS NOT NULL AND airline = 'NimbusAirways'),
c AS (SELECT time_bucket, sentiment, count(*) AS n FROM r GROUP BY 1, 2),
b AS (SELECT DISTINCT time_bucket FROM c), s AS (SELECT DISTINCT sentiment FROM c)
SELECT b.time_bucket, strftime(timezone('UTC', b.time_bucket), '%H:%M:%S') AS time_label,
       s.sentiment, CAST(coalesce(c.n, 0) AS BIGINT) AS total_count
FROM b CROSS JOIN s LEFT JOIN c ON c.time_bucket = b.time_bucket AND c.sentiment = s.sentiment
"""


def all_airline_trends(spark: SparkSession, tables_dir: str, seconds: int = 5) -> DataFrame:
    """Zero-filled display-label trends for every airline, each over its own history."""
    return ops.all_airline_trends(_comments(spark, tables_dir), seconds)


ALL_AIRLINE_TRENDS_SQL = f"""
WITH r AS (SELECT airline, {_bucket_sql(5)} AS time_bucket, {_LABEL_SQL} AS sentiment
           FROM stream_comments WHERE event_time IS NOT NULL AND airline IS NOT NULL),
c AS (SELECT airline, time_bucket, sentiment, count(*) AS n FROM r GROUP BY 1, 2, 3),
b AS (SELECT DISTINCT airline, time_bucket FROM c), s AS (SELECT DISTINCT airline, sentiment FROM c)
SELECT b.airline, b.time_bucket, strftime(timezone('UTC', b.time_bucket), '%H:%M:%S') AS time_label,
       s.sentiment, CAST(coalesce(c.n, 0) AS BIGINT) AS total_count
FROM b JOIN s ON s.airline = b.airline
LEFT JOIN c ON c.airline = b.airline AND c.time_bucket = b.time_bucket AND c.sentiment = s.sentiment
"""


def score_trend(spark: SparkSession, tables_dir: str, interval_sec: int = 5, n: int = 20) -> DataFrame:
    """Filled per-airline scores for the twenty newest non-empty buckets."""
    return ops.score_trend(_newest(spark, tables_dir, interval_sec, n), interval_sec, n)


SCORE_TREND_SQL = f"""
WITH r AS (SELECT coalesce(nullif(airline, ''), 'Unknown') AS airline, {_bucket_sql(5)} AS time_bucket,
                  {_WEIGHT_SQL} AS w
           FROM stream_comments WHERE event_time IS NOT NULL),
l AS (SELECT DISTINCT time_bucket FROM r ORDER BY time_bucket DESC LIMIT 20),
c AS (SELECT airline, time_bucket, avg(w)::DOUBLE AS avg_score FROM r
      WHERE time_bucket IN (SELECT time_bucket FROM l) GROUP BY 1, 2),
a AS (SELECT DISTINCT airline FROM c)
SELECT l.time_bucket, strftime(timezone('UTC', l.time_bucket), '%H:%M:%S') AS time_label, a.airline,
       CASE WHEN c.time_bucket IS NULL THEN 0.0 ELSE c.avg_score END AS avg_score
FROM l CROSS JOIN a LEFT JOIN c ON c.time_bucket = l.time_bucket AND c.airline = a.airline
"""


def latest_comments(spark: SparkSession, tables_dir: str, airline: str | None = None,
                    limit: int = 10) -> DataFrame:
    """The ten newest comments (optionally of one airline) with a clock label."""
    return live_ops.latest_comments(_comments(spark, tables_dir), airline, limit)


LATEST_COMMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, airline, sentiment, text, strftime(timezone('UTC', event_time), '%H:%M:%S') AS time_label
FROM stream_comments ORDER BY event_time DESC NULLS LAST, id DESC LIMIT 10
"""


def latest_comments_by_airline(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Each airline's ten newest comments."""
    return live_ops.latest_comments_by_airline(_comments(spark, tables_dir), limit)


LATEST_COMMENTS_BY_AIRLINE_SQL = """
SELECT * FROM (
  SELECT airline, CAST(row_number() OVER (PARTITION BY airline
                                          ORDER BY event_time DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
         id, event_time, sentiment, text
  FROM stream_comments WHERE airline IS NOT NULL) WHERE rank <= 10
"""


def live_airline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-airline label counts and score over the live comments."""
    return live_ops.live_airline_scores(_comments(spark, tables_dir))


LIVE_AIRLINE_SCORES_SQL = """
WITH c AS (
  SELECT airline,
         CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS total_positive,
         CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS total_negative,
         CAST(count(*) FILTER (WHERE sentiment = 'neutral') AS BIGINT) AS total_neutral
  FROM stream_comments GROUP BY airline)
SELECT *, CASE WHEN total_positive + total_negative + total_neutral = 0 THEN NULL
               ELSE (total_positive + 0.5 * total_neutral)::DOUBLE
                    / (total_positive + total_negative + total_neutral) END AS avg_score
FROM c
"""


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number comments 1, 2, 3, ... in arrival (id) order without gaps."""
    return live_ops.number_in_arrival_order(_comments(spark, tables_dir))


ASSIGN_IDS_SQL = """
SELECT id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS seq FROM stream_comments
"""


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline: comments arriving after a newer one, and the worst lateness in seconds."""
    return live_ops.lateness_profile(_comments(spark, tables_dir))


_LATENESS_SQL = """
WITH o AS (
  SELECT id, airline, event_time,
         max(event_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM stream_comments)
SELECT airline,
       greatest(coalesce((epoch_us(newest) - epoch_us(event_time)) / 1e6, 0.0), 0.0) AS lateness
FROM o WHERE event_time IS NOT NULL
"""

LATENESS_PROFILE_SQL = f"""
WITH l AS ({_LATENESS_SQL})
SELECT airline, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE lateness > 0) AS BIGINT) AS late_rows,
       max(lateness)::DOUBLE AS max_lateness_seconds
FROM l GROUP BY airline
"""


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lateness quantiles (0.5, 0.9, 0.99, 0.999), for choosing a stream's lateness bound."""
    return live_ops.lateness_quantiles(_comments(spark, tables_dir))


# Exact quantiles (lowest value whose rank reaches q * n); the job's answer may
# differ by the sketch's rank error.
EXACT_LATENESS_QUANTILES_SQL = f"""
WITH l AS ({_LATENESS_SQL})
SELECT q, quantile_disc(lateness, q)::DOUBLE AS lateness_seconds
FROM l, (VALUES (0.5), (0.9), (0.99), (0.999)) AS t(q) GROUP BY q
"""


def hourly_score_trend(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Hourly per-airline sentiment scores from start up to end, 0.0 where an airline is silent."""
    return ops.score_history(_comments(spark, tables_dir), start, end, 3600)


HOURLY_SCORE_TREND_SQL = f"""
WITH r AS (SELECT coalesce(nullif(airline, ''), 'Unknown') AS airline, {_bucket_sql(3600)} AS time_bucket,
                  {_WEIGHT_SQL} AS w
           FROM stream_comments WHERE event_time IS NOT NULL),
c AS (SELECT airline, time_bucket, avg(w)::DOUBLE AS avg_score FROM r GROUP BY 1, 2),
b AS (SELECT DISTINCT time_bucket FROM c), a AS (SELECT DISTINCT airline FROM c)
SELECT b.time_bucket, strftime(timezone('UTC', b.time_bucket), '%H:%M:%S') AS time_label, a.airline,
       CASE WHEN c.time_bucket IS NULL THEN 0.0 ELSE c.avg_score END AS avg_score
FROM b CROSS JOIN a LEFT JOIN c ON c.time_bucket = b.time_bucket AND c.airline = a.airline
"""


def sentiment_trend_chart(spark: SparkSession, tables_dir: str, seconds: int = 5, n: int = 20) -> DataFrame:
    """``sentiment_trend`` as one array of counts per label, ready for a chart."""
    return ops.trend_chart(sentiment_trend(spark, tables_dir, seconds, n), "sentiment", "total_count")


def airline_trend_chart(spark: SparkSession, tables_dir: str, airline: str, seconds: int = 5) -> DataFrame:
    """``airline_trend`` as one array of counts per label, ready for a chart."""
    return ops.trend_chart(airline_trend(spark, tables_dir, airline, seconds), "sentiment", "total_count")


def score_trend_chart(spark: SparkSession, tables_dir: str, interval_sec: int = 5, n: int = 20) -> DataFrame:
    """``score_trend`` as one array of scores per airline, ready for a chart."""
    return ops.trend_chart(score_trend(spark, tables_dir, interval_sec, n), "airline", "avg_score")


def live_complaint_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Each airline's most frequent words that are typical of its negative comments."""
    return live_ops.complaint_words(_comments(spark, tables_dir), n)


def remove_resent_comments(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the comments table without comments that were sent again under a new id, and read it back."""
    out = target or work_dir(spark, "comments_once")
    live_ops.drop_resent(_comments(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def find_sentiment_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When an airline's negative comments surged beyond what is usual at that hour."""
    return sentiment_incidents(_comments(spark, tables_dir))


FIND_SENTIMENT_INCIDENTS_SQL = """
WITH c AS (SELECT airline, epoch_us(event_time) // 3600000000 AS h, count(*) AS n FROM stream_comments
           WHERE sentiment = 'negative' AND airline IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
m AS (SELECT c.airline, c.h, c.n, coalesce((SELECT sum(p.n) FROM c p WHERE p.airline = c.airline
             AND c.h - p.h IN (24, 48, 72)), 0) / 3.0 AS m FROM c),
s AS (SELECT *, h - row_number() OVER (PARTITION BY airline ORDER BY h) AS run FROM m
      WHERE n - m > 3 * sqrt(m + 1)
        AND h >= 72 + (SELECT min(epoch_us(event_time) // 3600000000) FROM stream_comments))
SELECT airline, to_timestamp(min(h) * 3600) AS start_time, to_timestamp((max(h) + 1) * 3600) AS end_time,
       CAST(sum(n) AS BIGINT) AS negative_comments, CAST(sum(m) AS DOUBLE) AS expected_comments
FROM s GROUP BY airline, run
"""
