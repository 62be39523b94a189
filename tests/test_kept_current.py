"""Tables that are kept current instead of rebuilt: history loads, restored comments, newest buckets.  All rows are made up."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from aerosent.functions import parse_json_value
from aerosent.operators.history import normalize_posts, reason_counts, sentiment_counts
from aerosent.operators.history_store import HistoryStore
from aerosent.operators.trends import bucketed, latest_buckets, newest_rows
from aerosent.plans.io import restore_comments
from aerosent.session import ensure_utc
from aerosent.streaming.sinks import AdditiveTable, batch_folder

POSTS = "post_id bigint, airline string, airline_sentiment string, negativereason string"
COMMENTS = "id bigint, event_time timestamp, airline string, text string, sentiment string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_loads_equal_a_full_build(spark, scratch):
    exports = [
        [(1, "A", "negative", "late"), (1, "A", "negative", "late"), (2, "B", "positive", None), (3, None, "odd", ""), (None, "A", "neutral", None)],
        [(1, "C", "neutral", None), (2, "B", "positive", None), (2, "B", "negative", "bag"), (4, "A", "positive", None)],
        [],
        [(2, "A", "negative", "bag")],
    ]
    store, posts = HistoryStore(scratch), []
    for export in exports:
        ids = {row[0] for row in export} - {None}
        posts = [p for p in posts if p[0] not in ids] + export
        for _ in range(1 if any(row[0] is None for row in export) else 2):  # again: nothing changes
            store.load(spark.createDataFrame(export, POSTS))
            full = normalize_posts(spark.createDataFrame(posts, POSTS))
            assert rows_of(store.facts(spark).select("airline", "sentiment", "negativereason")) == rows_of(full)
            assert rows_of(store.total_sentiments(spark)) == rows_of(sentiment_counts(full))
            assert rows_of(store.total_negativereasons(spark)) == rows_of(reason_counts(full))


def test_a_failed_history_load_is_not_seen(spark, scratch):
    store = HistoryStore(scratch)
    with pytest.raises(FileNotFoundError):
        store.total_sentiments(spark)
    store.load(spark.createDataFrame([(1, "A", "negative", "late")], POSTS))
    spark.createDataFrame([(1, "B", "x", "y")], "post_id bigint, airline string, sentiment string, negativereason string") \
        .write.parquet(batch_folder(f"{scratch}/data_airline", 1))  # its totals were never written
    assert [r.airline for r in store.facts(spark).collect()] == ["A"]
    store.load(spark.createDataFrame([(2, "C", "neutral", None)], POSTS))
    assert {r.airline for r in store.facts(spark).collect()} == {"A", "C"}


def test_archived_comments_are_restored_once(spark, scratch):
    ensure_utc(spark)
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    stored = [(7, t + timedelta(milliseconds=500), "A", "here", "neutral"), (9, None, "A", "no time", None), (9, None, "A", "no time", None)]
    archived = [("f", 1, t, "A", "here", "negative"), ("f", 2, t, "A", "Here", "x"), ("e", 2, t, "A", "Here", "first"),
                ("f", 3, t, None, None, "neutral"), ("f", 4, t, "", "", "later"), ("f", 1, t, "A", "here ", None)]
    spark.createDataFrame(stored, COMMENTS).write.parquet(f"{scratch}/t")
    old = spark.createDataFrame(archived, f"file_name string, {COMMENTS}")
    for _ in range(2):
        got = restore_comments(f"{scratch}/t", old).collect()
        assert sorted(r.id for r in got) == [7, 9, 9, 10, 11, 12]
        assert {(r.airline, r.text, r.sentiment) for r in got if r.id > 9} == {
            ("A", "Here", "first"), (None, None, "neutral"), ("A", "here ", None)}


def scanned_rows(df):
    """Rows that the file scans of a query have put out."""
    df.collect()
    plan, count = df._jdf.queryExecution().executedPlan(), 0
    leaves = plan.collectLeaves()
    for i in range(leaves.size()):
        count += leaves.apply(i).metrics().apply("numOutputRows").value()
    return count


def test_newest_buckets_leave_old_rows_unread(spark, scratch):
    ensure_utc(spark)
    now = datetime(2025, 1, 10, tzinfo=timezone.utc)
    for day in range(10):
        first = F.lit(int(now.timestamp()) - day * 86_400 - 5000)
        spark.range(1000).select("id", F.timestamp_seconds(first + F.col("id") * 5).alias("event_time")).coalesce(1) \
            .write.mode("append").parquet(scratch)
    late = now - timedelta(seconds=9)
    spark.createDataFrame([(1, late), (2, None)], "id bigint, event_time timestamp").coalesce(1).write.mode("append").parquet(scratch)
    table = spark.read.parquet(scratch)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        recent = newest_rows(table, 5, 20, now)
        assert scanned_rows(recent) <= 1002 < scanned_rows(table.filter("event_time is not null"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rows_of(latest_buckets(bucketed(recent, 5), 20)) == rows_of(latest_buckets(bucketed(table, 5), 20))
    assert recent.filter(F.col("event_time") == F.lit(late)).count() >= 1
    assert newest_rows(table, 5, 20_000, now).count() == table.count()  # fewer buckets than asked for
    assert newest_rows(table.limit(0), 5, 20, now).count() == 0


def test_additive_batches_survive_replay_and_compaction(spark, scratch):
    table = AdditiveTable(scratch, ["k"], compact_every=2)
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.write_batch(spark.createDataFrame([("a", 1), (None, 2)], "k string, n bigint"), batch_id)
    assert rows_of(table.current(spark)) == [("a", 4), (None, 8)] or rows_of(table.current(spark)) == [(None, 8), ("a", 4)]


def test_no_text_passes_for_a_json_value_by_closing_what_it_stands_in(spark):
    ensure_utc(spark)
    texts = ['{"id": 1},0] junk', '{"id": 1}]} junk', '{"id": 1}],0', '[1],[2]', '{"id": 1} ', "7", "", None, "1,2"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in df.filter(parse_json_value("t").isNotNull()).orderBy("i").collect()] == [4, 5]
