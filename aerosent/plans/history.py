"""Jobs over the labelled history export (table ``airline_posts``).

Each job reads the tables folder it is given and returns one DataFrame.  The
``*_SQL`` constants state the same results in SQL over views named after the
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerosent.operators import history as ops
from aerosent.session import ensure_utc
from aerosent.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "airline_posts")


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.normalize_posts(_posts(spark, tables_dir))


def normalize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact columns (airline, sentiment, negativereason) of every post, unchanged."""
    return _facts(spark, tables_dir)


NORMALIZE_POSTS_SQL = """
SELECT airline, airline_sentiment AS sentiment, negativereason FROM airline_posts
"""


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and neutral posts per exact airline value."""
    return ops.sentiment_counts(_facts(spark, tables_dir))


SENTIMENT_COUNTS_SQL = """
SELECT airline,
       CAST(count(*) FILTER (WHERE airline_sentiment = 'positive') AS BIGINT) AS total_positive,
       CAST(count(*) FILTER (WHERE airline_sentiment = 'negative') AS BIGINT) AS total_negative,
       CAST(count(*) FILTER (WHERE airline_sentiment = 'neutral') AS BIGINT) AS total_neutral
FROM airline_posts GROUP BY airline
"""


def airline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score per airline from 0 (all negative) to 1 (all positive), neutral counting half."""
    return ops.airline_scores(ops.sentiment_counts(_facts(spark, tables_dir)))


AIRLINE_SCORES_SQL = f"""
WITH c AS ({SENTIMENT_COUNTS_SQL})
SELECT airline,
       CASE WHEN total_positive + total_negative + total_neutral = 0 THEN NULL
            ELSE (total_positive + 0.5 * total_neutral)::DOUBLE
                 / (total_positive + total_negative + total_neutral) END AS avg_score
FROM c
"""


def reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per exact complaint reason over all posts, as the batch job stores them."""
    return ops.reason_counts(_facts(spark, tables_dir))


REASON_COUNTS_SQL = """
SELECT negativereason, CAST(count(*) AS BIGINT) AS total FROM airline_posts GROUP BY negativereason
"""


def negative_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per exact complaint reason over negative posts only."""
    return ops.reason_counts(_facts(spark, tables_dir), negative_only=True)


NEGATIVE_REASON_COUNTS_SQL = """
SELECT negativereason, CAST(count(*) AS BIGINT) AS total FROM airline_posts
WHERE airline_sentiment = 'negative' GROUP BY negativereason
"""


def sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of overall positive, negative and neutral totals."""
    return ops.sentiment_totals(ops.sentiment_counts(_facts(spark, tables_dir)))


SENTIMENT_TOTALS_SQL = f"""
WITH c AS ({SENTIMENT_COUNTS_SQL})
SELECT CAST(sum(total_positive) AS BIGINT) AS positive, CAST(sum(total_negative) AS BIGINT) AS negative,
       CAST(sum(total_neutral) AS BIGINT) AS neutral FROM c
"""


def airline_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines ranked by labelled posts, with their three counts."""
    return ops.rank_groups(ops.sentiment_counts(_facts(spark, tables_dir)))


AIRLINE_RANKINGS_SQL = f"""
WITH c AS ({SENTIMENT_COUNTS_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY total_positive + total_negative + total_neutral DESC,
                                  airline ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""


def reason_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint reasons over all posts ranked by count, missing reasons shown as Unknown."""
    return ops.reason_ranking(_facts(spark, tables_dir))


REASON_RANKING_SQL = """
WITH c AS (SELECT coalesce(nullif(negativereason, ''), 'Unknown') AS negativereason,
                  CAST(count(*) AS BIGINT) AS total
           FROM airline_posts GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY total DESC, negativereason ASC) AS INTEGER) AS rank FROM c
"""


def sentiment_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's overall total broken down by airline, zero cells left out."""
    return ops.sentiment_drilldown(ops.sentiment_counts(_facts(spark, tables_dir)))


SENTIMENT_DRILLDOWN_SQL = """
WITH labels(sentiment) AS (VALUES ('positive'), ('negative'), ('neutral')),
cells AS (SELECT airline_sentiment AS sentiment, airline, CAST(count(*) AS BIGINT) AS n
          FROM airline_posts WHERE airline_sentiment IN ('positive', 'negative', 'neutral')
          GROUP BY 1, 2),
totals AS (SELECT l.sentiment, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS total
           FROM labels l LEFT JOIN cells c ON c.sentiment = l.sentiment GROUP BY 1)
SELECT t.sentiment, t.total, c.airline, c.n FROM totals t LEFT JOIN cells c ON c.sentiment = t.sentiment
"""


def negative_reasons_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative posts per airline and exact reason, ranked within each airline."""
    return ops.negative_reasons_by_group(_facts(spark, tables_dir))


NEGATIVE_REASONS_BY_AIRLINE_SQL = """
WITH c AS (SELECT airline, negativereason, CAST(count(*) AS BIGINT) AS total_count
           FROM airline_posts WHERE airline_sentiment = 'negative' GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY airline
                                  ORDER BY total_count DESC, negativereason ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""


def nested_reasons_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline, reason labels of negative posts and their counts as two aligned arrays."""
    return ops.nested_reasons(_facts(spark, tables_dir))


NESTED_REASONS_BY_AIRLINE_SQL = """
WITH c AS (SELECT airline, coalesce(nullif(negativereason, ''), 'Unknown') AS label,
                  CAST(count(*) AS BIGINT) AS n
           FROM airline_posts WHERE airline_sentiment = 'negative' GROUP BY 1, 2)
SELECT airline, list(label ORDER BY n DESC, label ASC) AS labels,
       list(n ORDER BY n DESC, label ASC) AS data
FROM c GROUP BY airline
"""


def prepare_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts usable for training: text and label present, label as text."""
    return ops.prepare_training(_posts(spark, tables_dir))


PREPARE_TRAINING_SQL = """
SELECT post_id, text, CAST(airline_sentiment AS VARCHAR) AS airline_sentiment FROM airline_posts
WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL
"""


def reason_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per complaint reason of negative posts, to see which complaints grow."""
    return ops.reason_trend(_posts(spark, tables_dir))
