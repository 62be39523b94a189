"""I/O jobs: the comment archive, the comment topic and the batch history tables.

Writers are replay-safe: each batch of an append writes its own folder in
overwrite mode, so repeating a batch id rewrites the same files while a new
batch id appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerosent.operators import history as history_ops
from aerosent.operators.messages import COMMENT_COLUMNS, encode_messages, missing_comments
from aerosent.operators.scans import assign_ids
from aerosent.session import ensure_utc, work_dir
from aerosent.sources import csv as csv_io
from aerosent.sources.sinks import last_id, read_table_target, write_table
from aerosent.sources.tables import read_table
from aerosent.sources.topics import publish_to_files


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def archive_comments_csv(spark: SparkSession, tables_dir: str, archive_path: str | None = None,
                         batch_id: int = 0) -> DataFrame:
    """Append every stored comment to the CSV archive, then read the archive back by position."""
    path = archive_path or work_dir(spark, "comment_archive")
    csv_io.append_archive(_read(spark, tables_dir, "stream_comments"), path, batch_id)
    back = csv_io.read_archive_files(spark, path)
    return back.select(F.col("id").cast("long").alias("id"), "event_time", "airline", "text",
                       "sentiment")


ARCHIVE_COMMENTS_CSV_SQL = """
SELECT id, strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') AS event_time,
       nullif(airline, '') AS airline, nullif(text, '') AS text, nullif(sentiment, '') AS sentiment
FROM stream_comments
"""


def read_comment_archive(spark: SparkSession, tables_dir: str,
                         rejects_path: str | None = None) -> DataFrame:
    """Parse block-stored archive files by position; broken records go to ``rejects_path``."""
    rows, rejects = csv_io.parse_archive_blocks(_read(spark, tables_dir, "archive_blocks"))
    rejects.write.mode("overwrite").parquet(rejects_path or work_dir(spark, "archive_rejects"))
    return rows


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive records that are not five fields with a whole-number id and a valid time."""
    return csv_io.parse_archive_blocks(_read(spark, tables_dir, "archive_blocks"))[1]


def publish_comments(spark: SparkSession, tables_dir: str, topic_path: str | None = None,
                     batch_id: int = 0) -> DataFrame:
    """Encode each stored comment as its JSON message, land it unkeyed, and read the messages back."""
    path = topic_path or work_dir(spark, "comment_topic")
    publish_to_files(encode_messages(_read(spark, tables_dir, "stream_comments")), path, batch_id)
    return spark.read.parquet(path).select("id", "value")


def history_targets(base) -> dict:
    """Targets of the three history tables below a folder, or in one JDBC database."""
    names = ("data_airline", "total_sentiments", "total_negativereasons")
    if isinstance(base, dict):
        return {n: {**base, "table": n} for n in names}
    return {n: f"{str(base).rstrip('/')}/{n}" for n in names}


def build_history_tables(spark: SparkSession, tables_dir: str, target=None,
                         mode: str = "overwrite") -> DataFrame:
    """Write the facts table and the per-airline and per-reason totals; return the facts.

    Ids number each table's rows without gaps.  Overwrite replaces the tables on
    a rerun; ``mode="append"`` adds rows again, and their ids go on after the
    largest one stored.
    """
    facts = history_ops.normalize_posts(_read(spark, tables_dir, "airline_posts"))
    targets = history_targets(target or work_dir(spark, "history_tables"))
    start = {n: last_id(spark, t) if mode == "append" else 0 for n, t in targets.items()}
    data_airline = assign_ids(facts.withColumn("_k", F.monotonically_increasing_id()), "_k", "id",
                              start=start["data_airline"] + 1).select("id", "airline", "sentiment", "negativereason")
    counts = history_ops.sentiment_counts(facts)
    # Summary tables hold one row per airline or reason, so numbering them with
    # a window is cheap.
    total_sentiments = counts.withColumn(
        "id", start["total_sentiments"] + F.row_number().over(Window.orderBy(F.col("airline").asc_nulls_last())).cast("long")) \
        .select("id", "airline", "total_positive", "total_negative", "total_neutral")
    reasons = history_ops.reason_counts(facts)
    total_reasons = reasons.withColumn(
        "id", start["total_negativereasons"] + F.row_number().over(Window.orderBy(F.col("negativereason").asc_nulls_last())).cast("long")) \
        .select("id", "negativereason", "total")
    write_table(data_airline, targets["data_airline"], mode)
    write_table(total_sentiments, targets["total_sentiments"], mode)
    write_table(total_reasons, targets["total_negativereasons"], mode)
    return read_table_target(spark, targets["data_airline"])


def restore_comments(comments_path: str, archived: DataFrame) -> DataFrame:
    """Append the archived comments that never reached the comments table at ``comments_path``; returns the table.

    The new rows' ids follow the largest one stored.  Running it again adds nothing.
    """
    spark = archived.sparkSession
    missing = missing_comments(spark.read.parquet(comments_path), archived)
    staged = work_dir(spark, "missing_comments")  # numbering reads the rows several times
    missing.withColumn("_order", F.xxhash64("file_name", "id", "event_time", "airline", "text")).write.parquet(staged)
    new = assign_ids(spark.read.parquet(staged).drop("id"), ["_order", "file_name", "event_time", "airline", "text"], "id",
                     start=last_id(spark, comments_path) + 1)
    write_table(new.select(*COMMENT_COLUMNS), comments_path, "append")
    return spark.read.parquet(comments_path)
