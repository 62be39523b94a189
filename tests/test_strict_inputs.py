"""Inputs at the edges of what the jobs promise.  All rows are made up for the tests."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from aerosent.functions import parse_second_text
from aerosent.operators import history, listing, live, messages, trends
from aerosent.plans import io as io_jobs
from aerosent.plans import live as live_jobs
from aerosent.session import ensure_utc
from aerosent.sources.csv import append_archive, parse_archive_blocks, read_archive_files
from aerosent.sources.sinks import last_id
from aerosent.sources.topics import TOPIC_ORDER, topic_options
from aerosent.streaming.dedupe import first_per_key, write_new_keys
from aerosent.streaming.ingest import ingest_comments, store_comments
from aerosent.streaming.sinks import DatabaseTable, SnapshotTable, VersionedTable


def T(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_a_message_is_one_json_object(spark):
    ensure_utc(spark)
    rows = [(1, '{"id": 1} trailing'), (2, '{"id": 2}\n '), (3, '{"id": 3, "text": "a", "text": "b"}'), (4, "{}{}"), (5, None)]
    df = spark.createDataFrame(rows, "msg_offset bigint, value string")
    assert {r.id for r in messages.decode_messages(df).collect()} == {2, 3}
    assert {r.msg_offset for r in messages.message_rejects(df).collect()} == {1, 4, 5}


def test_a_listing_with_trailing_text_is_rejected(spark):
    page = json.dumps({"data": {"children": [{"data": {"id": "a"}}]}})
    df = spark.createDataFrame([(1, "s", 200, page), (2, "s", 200, page + " x")],
                               "fetch_seq bigint, subreddit string, status int, payload string")
    assert [r.fetch_seq for r in listing.explode_listing(df).collect()] == [1]
    assert [(r.fetch_seq, r.reason) for r in listing.listing_rejects(df).collect()] == [(2, "bad_payload")]


def test_archive_keeps_every_line_break(spark, scratch):
    texts = ["a\rb", "a\nb", 'a\r\n"b", c', "\r", " x "]
    rows = [(i, "2025-01-01 00:00:00", "A", t, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id bigint, event_time string, airline string, text string, sentiment string")
    append_archive(df.coalesce(1), scratch, 0)
    assert {int(r.id): r.text for r in read_archive_files(spark, scratch).collect()} == dict(enumerate(texts))


def test_archive_ids_may_fill_a_bigint(spark):
    lines = "".join(f"{i},2025-01-01 00:00:00,A,x,neutral\r\n" for i in ("9223372036854775807", "9223372036854775808", "12"))
    blocks = spark.createDataFrame([(1, "f", lines)], "block_id bigint, file_name string, content string")
    rows, rejects = parse_archive_blocks(blocks)
    assert sorted(r.id for r in rows.collect()) == [12, 2 ** 63 - 1] and rejects.count() == 1


def test_long_fractions_are_cut_to_milliseconds(spark):
    df = spark.createDataFrame([("2025-01-01 00:00:00.1234567890123",), ("2025-01-01 00:00:00.5",)], "t string")
    got = [r[0] for r in df.select(F.unix_millis(parse_second_text("t")) % 1000).collect()]
    assert got == [123, 500]


def test_an_airline_is_required(spark, tables_dir):
    for job in (live_jobs.airline_trend, live_jobs.airline_bucket_counts, live_jobs.airline_trend_chart):
        with pytest.raises(TypeError):
            job(spark, tables_dir)
        with pytest.raises(ValueError):
            job(spark, tables_dir, airline="")
    assert live_jobs.filter_comments(spark, tables_dir).count() == live_jobs._comments(spark, tables_dir).count()


def test_appended_history_ids_go_on(spark, tables_dir, scratch):
    n = io_jobs.build_history_tables(spark, tables_dir, target=scratch, mode="append").count()
    both = io_jobs.build_history_tables(spark, tables_dir, target=scratch, mode="append")
    assert (both.count(), both.select("id").distinct().count(), last_id(spark, f"{scratch}/data_airline")) == (2 * n, 2 * n, 2 * n)


COMMENTS = "id bigint, event_time timestamp, airline string, text string, sentiment string"


def test_trends_start_no_job_and_read_once(spark, tables_dir):
    tracker, sc = spark.sparkContext.statusTracker(), spark.sparkContext
    sc.setJobGroup("lazy-trend", "")
    comments = live_jobs._comments(spark, tables_dir)
    before = len(tracker.getJobIdsForGroup("lazy-trend"))
    trend = trends.sentiment_trend(comments)
    assert len(tracker.getJobIdsForGroup("lazy-trend")) == before
    sc.setLocalProperty("spark.jobGroup.id", None)
    plan = trend._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_charts_align_series_over_days(spark):
    rows = [(1, T(2025, 1, 1, 9), "A", "x", "positive"), (2, T(2025, 1, 2, 9), "A", "x", None), (3, T(2025, 1, 2, 9), "B", "x", "pos")]
    df = spark.createDataFrame(rows, COMMENTS)
    got = {r.series: (r.labels, r.data) for r in trends.trend_chart(trends.sentiment_trend(df), "sentiment", "total_count").collect()}
    labels = ["09:00:00", "09:00:00"]
    assert got == {"Positive": (labels, [1, 0]), "Unknown": (labels, [0, 1]), "Pos": (labels, [0, 1])}
    got = {r.series: r.data for r in trends.trend_chart(trends.score_trend(df), "airline", "avg_score").collect()}
    assert got == {"A": [1.0, None], "B": [0.0, None]}


def test_reason_trend_by_hand(spark):
    rows = [("negative", "Late", T(2025, 1, 1)), ("negative", None, T(2025, 1, 2)), ("negative", "", T(2025, 1, 2)),
            ("positive", "Late", T(2025, 1, 3)), ("negative", "Late", None)]
    df = spark.createDataFrame(rows, "airline_sentiment string, negativereason string, post_created timestamp")
    got = {(r.day.day, r.negativereason): r.total_count for r in history.reason_trend(df).collect()}
    assert got == {(1, "Late"): 1, (1, "Unknown"): 0, (2, "Late"): 0, (2, "Unknown"): 2}


def test_source_mix_and_gaps_by_hand(spark):
    def page(seq, sub, ids):
        children = [{"data": {"id": i, "created_utc": t}} for i, t in ids]
        return seq, sub, T(2025, 1, 1, seq), 200, json.dumps({"data": {"children": children}})

    pages = spark.createDataFrame(
        [page(1, "s1", [("a", 10)]), page(2, "s2", [("a", 10), ("b", 20.5)]), page(3, "s1", [("c", 40), ("d", None)]),
         page(4, "s1", [("d", 50)]), page(5, "s1", [])],
        "fetch_seq bigint, subreddit string, fetched_at timestamp, status int, payload string")
    sources = spark.createDataFrame([("s1", "A"), ("s2", "A"), ("s3", "B")], "subreddit string, airline string")
    got = {r.subreddit: (r.first_sightings, r.share) for r in listing.source_mix(pages, sources).collect()}
    assert got == {"s1": (3, 0.75), "s2": (1, 0.25), "s3": (0, None)}
    assert [tuple(r) for r in listing.listing_gaps(pages).collect()] == [("s1", 3, 1, 10.0, 40.0)]


def test_complaint_words_and_resent_comments_by_hand(spark):
    rows = [(1, T(2025, 1, 1), "A", "Late! late bag", "negative"), (2, T(2025, 1, 1), "A", "Late! late bag", "neutral"),
            (3, T(2025, 1, 1), "A", "bag ok", "positive"), (4, None, "A", "late", "negative"), (5, None, "A", "late", "negative")]
    df = spark.createDataFrame(rows, COMMENTS)
    kept = live.drop_resent(df)
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4, 5]
    assert [(r.rank, r.word, r.negative_comments, r.other_comments) for r in live.complaint_words(kept).collect()] \
        == [(1, "late", 3, 0)]


def _start_stream(spark, schema, base):
    stream = spark.readStream.schema(schema).parquet(f"{base}/in")
    return write_new_keys(first_per_key(stream, "k", ["n"]), f"{base}/out", f"{base}/ck")


def test_a_far_off_date_does_not_stop_the_stream(spark, scratch):
    schema = "k string, n bigint, t timestamp"
    for wave in ([("a", 2, None), ("a", 1, None)], [("a", 3, None), ("b", 4, None)]):
        df = spark.createDataFrame(wave, schema).withColumn("t", F.expr("timestamp'9999-12-31 00:00:00'"))
        df.write.mode("append").parquet(f"{scratch}/in")
        _start_stream(spark, schema, scratch).awaitTermination()
    assert {(r.k, r.n) for r in spark.read.parquet(f"{scratch}/out").select("k", "n").collect()} == {("a", 1), ("b", 4)}


def test_per_batch_work_has_a_bound(spark, scratch):
    table = VersionedTable(f"{scratch}/v", ["k"], compact_every=4)
    for i in range(10):
        table.write_batch(spark.createDataFrame([("a", i)], "k string, n bigint"), i)
    current = table.current(spark)
    assert current.first()["n"] == 9 and len(current.inputFiles()) <= 4
    snapshots = SnapshotTable(f"{scratch}/s")
    for i in (0, 1, 5):
        snapshots.write_batch(spark.createDataFrame([(i,)], "n int"), i)
    assert [snapshots.latest_before(spark, i).first()[0] for i in (1, 2, 4, 6)] == [0, 1, 1, 5]


def test_topic_reader_starts_at_the_latest_offset():
    assert topic_options("host:9092", "comments")["startingOffsets"] == "latest"
    assert topic_options("host:9092", "comments", "earliest") == {
        "kafka.bootstrap.servers": "host:9092", "subscribe": "comments", "startingOffsets": "earliest"}


def test_a_partitioned_topic_fills_a_table_once(spark, scratch):
    def message(i, text):
        return json.dumps({"id": i, "text": text})

    schema = "partition int, msg_offset long, published_at timestamp, value string"
    stored = spark.createDataFrame([(1, None, "A", "stored", "neutral")], COMMENTS)
    waves = [[(0, 5, T(2025, 1, 1, 2), message(2, "later")), (1, 0, T(2025, 1, 1, 1), message(2, "first")), (1, 1, T(2025, 1, 1), "ping")],
             [(0, 6, T(2025, 1, 1, 3), message(1, "clash")), (2, 0, T(2025, 1, 1, 3), message(2, "again"))]]
    store_comments(stored, f"{scratch}/table")
    for wave in waves:
        spark.createDataFrame(wave, schema).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        for query in ingest_comments(stream, f"{scratch}/table", f"{scratch}/bad", f"{scratch}/ck", order=TOPIC_ORDER):
            query.awaitTermination()
    assert [(r.id, r.text) for r in spark.read.parquet(f"{scratch}/table").orderBy("id").collect()] == [(1, "stored"), (2, "first")]
    assert [(r.partition, r.msg_offset, r.value) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [(1, 1, "ping")]


def test_the_state_of_first_sightings_holds_keys_only_and_can_forget_them(spark, scratch):
    schema = "k string, n bigint, text string"
    spark.createDataFrame([("a", 2, "x" * 50), ("a", 1, "y"), (None, 5, "z"), (None, 4, "first")], schema).write.parquet(f"{scratch}/in")
    for name, forget in (("all", None), ("some", "1 day")):
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        query = write_new_keys(first_per_key(stream, "k", ["n"], forget_after=forget), f"{scratch}/{name}", f"{scratch}/ck-{name}")
        query.awaitTermination()
        state = spark.read.format("statestore").load(f"{scratch}/ck-{name}")
        assert state.schema["key"].dataType.names == ["k"] and "text" not in state.schema["value"].dataType.simpleString()
        assert sorted((r.n, r.text) for r in spark.read.parquet(f"{scratch}/{name}").collect()) == [(1, "y"), (4, "first")]


def test_database_batches_insert_each_key_once():
    sent = []
    table = DatabaseTable("jdbc:x", "comments", "id", sent.extend)
    create, insert, done = table.statements(["id", "text"], 7)
    assert create.startswith("CREATE TABLE IF NOT EXISTS comments_batches")
    assert insert == ("INSERT INTO comments (id, text) SELECT id, text FROM comments_staging WHERE NOT EXISTS "
                      "(SELECT 1 FROM comments_batches WHERE batch_id = 7) ON CONFLICT (id) DO NOTHING")
    assert done.startswith("INSERT INTO comments_batches (batch_id) VALUES (7)")
