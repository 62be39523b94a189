"""Jobs over what the crawler and the comment topic land: listing pages and messages.

``listing_pages`` holds one raw response per poll of a comment source;
``source_map`` says which airline a source speaks about; ``comment_messages``
holds the raw records of the comment topic.  The ``*_SQL`` constants state
the results over views named after the tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerosent.operators import listing as ops
from aerosent.operators import messages as msg_ops
from aerosent.session import ensure_utc, work_dir
from aerosent.sources.sinks import path_exists
from aerosent.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    sightings = ops.explode_listing(_read(spark, tables_dir, "listing_pages"))
    return ops.tag_airline(sightings, _read(spark, tables_dir, "source_map"))


def explode_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment sighting of each readable status-200 page."""
    return ops.explode_listing(_read(spark, tables_dir, "listing_pages")) \
        .select(*ops.SIGHTING_COLUMNS)


# DuckDB's JSON functions stand in for the payload parsing.
_SIGHTINGS_SQL = """
WITH p AS (
  SELECT fetch_seq, subreddit, try_cast(payload AS JSON) AS doc FROM listing_pages
  WHERE status = 200 AND json_valid(payload)),
c AS (
  SELECT fetch_seq, subreddit, CAST(u.pos - 1 AS INTEGER) AS pos, u.child
  FROM p, LATERAL (SELECT unnest(CAST(json_extract(doc, '$.data.children') AS JSON[])) AS child,
                          generate_subscripts(CAST(json_extract(doc, '$.data.children') AS JSON[]), 1) AS pos) u
  WHERE json_type(doc, '$.data.children') = 'ARRAY')
SELECT fetch_seq, subreddit, pos,
       CASE WHEN json_type(child, '$.data.id') IN ('NULL') THEN NULL
            ELSE json_extract_string(child, '$.data.id') END AS comment_id,
       coalesce(json_extract_string(child, '$.data.body'), '') AS body,
       coalesce(CASE WHEN json_type(child, '$.data.created_utc') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                     THEN CAST(json_extract(child, '$.data.created_utc') AS DOUBLE) END, 0.0) AS created_utc
FROM c
"""

EXPLODE_LISTING_SQL = _SIGHTINGS_SQL


def listing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that yield no comments: failed polls and unreadable payloads."""
    return ops.listing_rejects(_read(spark, tables_dir, "listing_pages"))


LISTING_REJECTS_SQL = """
SELECT fetch_seq, subreddit, status,
       CASE WHEN status <> 200 THEN 'status' ELSE 'bad_payload' END AS reason
FROM listing_pages
WHERE status <> 200 OR payload IS NULL OR NOT json_valid(payload)
"""


def page_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comment source: polls by outcome, unreadable payloads and sightings."""
    return ops.page_status_summary(_read(spark, tables_dir, "listing_pages"))


PAGE_STATUS_SUMMARY_SQL = """
SELECT subreddit, CAST(count(*) AS BIGINT) AS polls,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS ok_polls,
       CAST(count(*) FILTER (WHERE status = 429) AS BIGINT) AS rate_limited,
       CAST(count(*) FILTER (WHERE status NOT IN (200, 429)) AS BIGINT) AS failed_polls,
       CAST(count(*) FILTER (WHERE status = 200 AND (payload IS NULL OR NOT json_valid(payload))) AS BIGINT)
         AS bad_payloads,
       CAST(coalesce(sum(CASE WHEN status = 200 AND json_valid(payload)
                                   AND json_type(payload, '$.data.children') = 'ARRAY'
                              THEN json_array_length(payload, '$.data.children') ELSE 0 END), 0) AS BIGINT)
         AS sightings
FROM listing_pages GROUP BY subreddit
"""


def tag_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings of mapped sources, with the airline of their source."""
    return _tagged(spark, tables_dir).select("fetch_seq", "pos", "comment_id", "airline", "body",
                                             "created_utc")


TAG_AIRLINE_SQL = f"""
WITH s AS ({_SIGHTINGS_SQL})
SELECT s.fetch_seq, s.pos, s.comment_id, m.airline, s.body, s.created_utc
FROM s JOIN source_map m ON m.subreddit = s.subreddit
"""


def dedupe_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sighting of each comment id across all mapped sources and polls."""
    return ops.first_sightings(_tagged(spark, tables_dir))


DEDUPE_COMMENTS_SQL = f"""
WITH t AS ({TAG_AIRLINE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY fetch_seq, pos) AS k FROM t)
SELECT fetch_seq, pos, comment_id, airline, body, created_utc FROM r WHERE k = 1
"""


def clean_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sightings with cleaned text and second-precision time; empty texts dropped."""
    return ops.clean_comments(ops.first_sightings(_tagged(spark, tables_dir)))


# Python's str.strip() white space, as a regular-expression class.
_WS = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
       "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")

CLEAN_COMMENTS_SQL = f"""
WITH d AS ({DEDUPE_COMMENTS_SQL}),
c AS (SELECT comment_id, fetch_seq, pos, airline,
             strftime(to_timestamp(floor(created_utc)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS event_time,
             replace(regexp_replace(body, '^{_WS}+|{_WS}+$', '', 'g'), chr(10), ' ') AS text
      FROM d)
SELECT * FROM c WHERE length(text) > 0
"""


def repeat_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comment id: how often and where it was seen, and whether its body changed."""
    return ops.repeat_sightings(ops.explode_listing(_read(spark, tables_dir, "listing_pages")))


REPEAT_SIGHTINGS_SQL = f"""
WITH s AS ({_SIGHTINGS_SQL})
SELECT comment_id, CAST(count(*) AS BIGINT) AS sightings, CAST(count(DISTINCT subreddit) AS BIGINT) AS sources,
       min(fetch_seq) AS first_fetch_seq, max(fetch_seq) AS last_fetch_seq,
       count(DISTINCT body) > 1 AS body_changed
FROM s WHERE comment_id IS NOT NULL GROUP BY comment_id
"""


def decode_comment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed comment rows, one per well-formed message record, repeats kept."""
    return msg_ops.decode_messages(_read(spark, tables_dir, "comment_messages"))


_WELL_FORMED_SQL = ("CASE WHEN value IS NOT NULL AND json_valid(value) THEN "
                    "json_type(value) = 'OBJECT' AND coalesce(json_type(value, '$.id') "
                    "IN ('BIGINT', 'UBIGINT'), false) ELSE false END")


def _json_text(field: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(value, '$.{field}') END")


DECODE_COMMENT_MESSAGES_SQL = f"""
WITH m AS (SELECT msg_offset, value, {_json_text('event_time')} AS t FROM comment_messages
           WHERE {_WELL_FORMED_SQL})
SELECT msg_offset, CAST(json_extract(value, '$.id') AS BIGINT) AS id,
       CASE WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
            THEN timezone('UTC', date_trunc('millisecond',
                 try_strptime(t, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']))) END AS event_time,
       {_json_text('airline')} AS airline, {_json_text('text')} AS text,
       {_json_text('sentiment')} AS sentiment
FROM m
"""


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message records that cannot become comments, unchanged."""
    return msg_ops.message_rejects(_read(spark, tables_dir, "comment_messages"))


MESSAGE_REJECTS_SQL = f"""
SELECT msg_offset, value FROM comment_messages WHERE NOT coalesce({_WELL_FORMED_SQL}, false)
"""


def merge_comments_into_table(spark: SparkSession, tables_dir: str,
                              target: str | None = None) -> DataFrame:
    """Insert comments of new ids from the topic into the comments table; stored rows win.

    ``target`` (default: a fresh folder under the checkpoint root) starts as a copy
    of the stored comments if it doesn't exist yet.  Only new comments are appended
    to it, so running the job again adds nothing.
    """
    out = target or work_dir(spark, "comments_merged")
    if not path_exists(spark, out):
        _read(spark, tables_dir, "stream_comments").select(*msg_ops.COMMENT_COLUMNS).write.parquet(out)
    decoded = msg_ops.decode_messages(_read(spark, tables_dir, "comment_messages"))
    msg_ops.new_comments(spark.read.parquet(out), decoded).write.mode("append").parquet(out)
    return spark.read.parquet(out)


MERGE_COMMENTS_INTO_TABLE_SQL = f"""
WITH d AS ({DECODE_COMMENT_MESSAGES_SQL}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset) AS k FROM d) WHERE k = 1)
SELECT id, event_time, airline, text, sentiment FROM stream_comments
UNION ALL
SELECT id, event_time, airline, text, sentiment FROM f WHERE id NOT IN (SELECT id FROM stream_comments)
"""


def source_airline_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's share of its airline's new comments, to spot sources that stopped yielding any."""
    return ops.source_mix(_read(spark, tables_dir, "listing_pages"), _read(spark, tables_dir, "source_map"))


def listing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where successive polls of a source may have missed comments."""
    return ops.listing_gaps(_read(spark, tables_dir, "listing_pages"))
