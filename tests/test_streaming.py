"""Streams built from small made-up rows, fed file by file, with stops and restarts."""

import datetime as dt
import json

from aerosent.operators import live, trends
from aerosent.streaming import aggregates as agg
from aerosent.streaming import feeds, ingest
from aerosent.streaming.dedupe import first_per_key, write_new_keys
from aerosent.streaming.sinks import VersionedTable

T = dt.datetime
COMMENTS = "id bigint, event_time timestamp, airline string, text string, sentiment string"


def _land(spark, rows, schema, landing, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/p{i:04d}")


def _source(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _as_set(df):
    return {tuple(r) for r in df.collect()}


BATCH1 = [(1, T(2025, 1, 2, 0, 0, 1), "A", "a", "positive"), (2, T(2025, 1, 2, 0, 0, 3), "B", "b", "negative"),
          (3, None, "A", "no time", "neutral")]
BATCH2 = [(4, T(2025, 1, 2, 1, 0, 0), "A", "c", "neutral"),
          (5, T(2025, 1, 2, 0, 5, 0), None, "55 minutes late", "positive"),
          (6, T(2025, 1, 2, 0, 0, 2), "A", "late into an old bucket", "mixed")]
BATCH3 = [(7, T(2025, 1, 2, 1, 0, 1), "B", "d", None)]


def test_stream_counts_equal_batch_across_restarts(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _land(spark, BATCH1, COMMENTS, landing, 0)
    _run(agg.bucket_counts(_source(spark, landing, COMMENTS), out, ck, 5))
    _land(spark, BATCH2, COMMENTS, landing, 1)
    _land(spark, BATCH3, COMMENTS, landing, 2)
    _run(agg.bucket_counts(_source(spark, landing, COMMENTS), out, ck, 5))
    _run(agg.bucket_counts(_source(spark, landing, COMMENTS), out, ck, 5))  # nothing new
    batch = spark.createDataFrame(BATCH1 + BATCH2 + BATCH3, COMMENTS)
    assert _as_set(agg.current_bucket_counts(spark, out)) == _as_set(trends.bucket_counts(batch, 5))


def test_replayed_batch_overwrites_itself(spark, scratch):
    table = VersionedTable(f"{scratch}/v", ["k"])
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, n bigint")
    table.write_batch(df, 0)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1)
    assert _as_set(table.current(spark)) == {("a", 5), (None, 2)}
    assert spark.read.parquet(f"{scratch}/v").count() == 3


def test_lateness_bound_drops_only_late_rows(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _land(spark, BATCH1, COMMENTS, landing, 0)
    _land(spark, BATCH2, COMMENTS, landing, 1)
    _land(spark, BATCH3, COMMENTS, landing, 2)
    _run(agg.bucket_counts_with_lateness(_source(spark, landing, COMMENTS), out, ck, 5, 600))
    got = {(r.time_bucket, r.sentiment): r.total_count for r in agg.current_bucket_counts_with_lateness(spark, out).collect()}
    full = {(r.time_bucket, r.sentiment): r.total_count
            for r in trends.bucket_counts(spark.createDataFrame(BATCH1 + BATCH2 + BATCH3, COMMENTS), 5).collect()}
    # Rows within 600 s of the newest earlier row must be there.
    assert got[(T(2025, 1, 2, 1, 0, 0), "neutral")] == 1
    assert got[(T(2025, 1, 2, 1, 0, 0), None)] == 1
    for k, n in got.items():
        assert 0 < n <= full[k]


def test_feed_admits_late_rows_only_by_time(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _land(spark, BATCH1, COMMENTS, landing, 0)
    _run(feeds.latest_comments_feed(_source(spark, landing, COMMENTS), out, ck, None, 2))
    _land(spark, BATCH2, COMMENTS, landing, 1)
    _land(spark, BATCH3, COMMENTS, landing, 2)
    _run(feeds.latest_comments_feed(_source(spark, landing, COMMENTS), out, ck, None, 2))
    got = [(r.rank, r.id) for r in feeds.current_latest_comments(spark, out, 2).collect()]
    assert got == [(1, 7), (2, 4)]
    batch = spark.createDataFrame(BATCH1 + BATCH2 + BATCH3, COMMENTS)
    assert [(r.rank, r.id) for r in live.latest_comments(batch, None, 2).collect()] == got


SIGHTINGS = "comment_id string, fetch_seq bigint, pos int, body string"


def test_first_per_key_is_exact_within_and_across_batches(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    # One batch holds two sightings of c1; the lesser (fetch_seq, pos) must win.
    _land(spark, [("c1", 2, 0, "edited"), ("c1", 1, 3, "first"), (None, 1, 0, "x"), ("c2", 1, 1, "y")],
          SIGHTINGS, landing, 0)

    def start():
        return write_new_keys(first_per_key(_source(spark, landing, SIGHTINGS), "comment_id", ["fetch_seq", "pos"]), out, ck)

    _run(start())
    _land(spark, [("c1", 3, 0, "again"), (None, 3, 1, "z"), ("c3", 3, 2, "new")], SIGHTINGS, landing, 1)
    _run(start())
    got = {r.comment_id: (r.fetch_seq, r.pos, r.body) for r in spark.read.parquet(out).collect()}
    assert got == {"c1": (1, 3, "first"), None: (1, 0, "x"), "c2": (1, 1, "y"), "c3": (3, 2, "new")}


MESSAGES = "msg_offset bigint, published_at timestamp, value string"


def _msg(i, mid, text):
    return (i, T(2025, 1, 1), json.dumps({"id": mid, "event_time": "2025-01-01 00:00:00",
                                          "airline": "A", "text": text, "sentiment": "neutral"}))


def test_ingest_inserts_each_id_once_and_quarantines(spark, scratch):
    landing = f"{scratch}/in"
    _land(spark, [_msg(1, 10, "first"), _msg(2, 10, "clash"), (3, T(2025, 1, 1), "ping")], MESSAGES, landing, 0)

    def start():
        return ingest.ingest_comments(_source(spark, landing, MESSAGES), f"{scratch}/rows",
                                      f"{scratch}/rej", f"{scratch}/ck")

    for q in start():
        _run(q)
    _land(spark, [_msg(4, 10, "replay"), _msg(5, 11, "new"), (6, T(2025, 1, 1), None)], MESSAGES, landing, 1)
    for q in start():
        _run(q)
    rows = {r.id: r.text for r in spark.read.parquet(f"{scratch}/rows").collect()}
    assert rows == {10: "first", 11: "new"}
    assert {r.msg_offset for r in spark.read.parquet(f"{scratch}/rej").collect()} == {3, 6}


PAGES = "fetch_seq bigint, subreddit string, fetched_at timestamp, status int, payload string"


def _listing(seq, sub, children):
    payload = json.dumps({"data": {"children": [{"data": c} for c in children]}})
    return (seq, sub, T(2025, 1, 1), 200, payload)


def test_compaction_keeps_the_current_table(spark, scratch):
    table = VersionedTable(f"{scratch}/v", ["k"])
    table.write_batch(spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, n bigint"), 0)
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1)
    before = _as_set(table.current(spark))
    assert table.compact(spark) == 1
    table.write_batch(spark.createDataFrame([("b", 7)], "k string, n bigint"), 2)
    assert _as_set(table.current(spark)) == (before - {("b", 3)}) | {("b", 7)}
