import csv
import io
import json
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq

from aerosent.plans import io as jobs
from tests.oracle import assert_same, duck


def test_archive_round_trip_matches_sql(spark, tables_dir, scratch):
    df = jobs.archive_comments_csv(spark, tables_dir, archive_path=f"{scratch}/archive")
    assert_same(df, duck(tables_dir), jobs.ARCHIVE_COMMENTS_CSV_SQL, "archive_comments_csv")


def test_archive_odd_rows_round_trip(spark, odd_dir, scratch):
    df = jobs.archive_comments_csv(spark, odd_dir, archive_path=f"{scratch}/archive")
    assert_same(df, duck(odd_dir), jobs.ARCHIVE_COMMENTS_CSV_SQL, "archive_comments_csv")


def test_archive_files_are_crlf_headerless_and_replay_safe(spark, tables_dir, scratch):
    path = f"{scratch}/archive"
    jobs.archive_comments_csv(spark, tables_dir, archive_path=path, batch_id=3)
    again = jobs.archive_comments_csv(spark, tables_dir, archive_path=path, batch_id=3)
    n = spark.read.parquet(f"{tables_dir}/stream_comments.parquet").count()
    assert again.count() == n
    second = jobs.archive_comments_csv(spark, tables_dir, archive_path=path, batch_id=4)
    assert second.count() == 2 * n
    raw = spark.read.text(f"{path}/batch=3", wholetext=True).collect()
    text = "".join(r.value for r in raw)
    assert "\r\n" in text and not text.startswith("id,")


def _brute_force_archive(tables_dir):
    """Parse archive files the slow, obvious way: whole files, one character at a time."""
    t = pq.read_table(f"{tables_dir}/archive_blocks.parquet").to_pylist()
    files = {}
    for r in sorted(t, key=lambda r: r["block_id"]):
        files.setdefault(r["file_name"], []).append(r["content"])
    rows = Counter()
    for name, parts in files.items():
        content = "".join(parts)
        records, cur, inq = [], [], False
        for ch in content:
            if ch == '"':
                inq = not inq
            if ch == "\n" and not inq:
                records.append("".join(cur))
                cur = []
            else:
                cur.append(ch)
        records.append("".join(cur))
        if records and records[-1] == "":
            records.pop()
        for i, rec in enumerate(records):
            rec = rec[:-1] if rec.endswith("\r") else rec
            if i == 0 and rec == "id,sentiment,airline,text,event_time":
                continue
            if rec.replace("\r", "") == "":
                continue
            fields = next(csv.reader(io.StringIO(rec, newline=""), quotechar='"', doublequote=True))
            if len(fields) != 5 or not re.fullmatch(r"[+-]?\d{1,18}", fields[0]):
                continue
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", fields[1]):
                continue
            try:
                ts = datetime.strptime(fields[1], "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            vals = [None if f == "" else f for f in fields]
            rows[(name, int(fields[0]), ts.isoformat(), vals[2], vals[3], vals[4])] += 1
    return rows


def test_read_comment_archive_matches_brute_force(spark, tables_dir, scratch):
    got = Counter()
    for r in jobs.read_comment_archive(spark, tables_dir, rejects_path=f"{scratch}/rej").collect():
        got[(r.file_name, r.id, r.event_time.replace(tzinfo=None).isoformat() if r.event_time else None,
             r.airline, r.text, r.sentiment)] += 1
    want = _brute_force_archive(tables_dir)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
    rejects = spark.read.parquet(f"{scratch}/rej")
    assert rejects.count() > 0


def test_publish_round_trips_values(spark, tables_dir, scratch):
    out = jobs.publish_comments(spark, tables_dir, topic_path=f"{scratch}/topic")
    src = {r.id: r for r in spark.read.parquet(f"{tables_dir}/stream_comments.parquet").collect()}
    rows = out.collect()
    assert len(rows) == len(src)
    for r in rows:
        msg = json.loads(r.value)
        assert list(msg) == ["id", "event_time", "airline", "text", "sentiment"]
        s = src[r.id]
        assert msg["id"] == r.id
        want_t = s.event_time.strftime("%Y-%m-%d %H:%M:%S") if s.event_time else None
        assert (msg["event_time"], msg["airline"], msg["text"], msg["sentiment"]) == \
            (want_t, s.airline, s.text, s.sentiment)


def test_build_history_tables_overwrites_and_appends(spark, tables_dir, scratch):
    target = f"{scratch}/history"
    facts = jobs.build_history_tables(spark, tables_dir, target=target)
    n = spark.read.parquet(f"{tables_dir}/airline_posts.parquet").count()
    ids = sorted(r.id for r in facts.select("id").collect())
    assert ids == list(range(1, n + 1))
    want = Counter(tuple(r) for r in spark.read.parquet(f"{tables_dir}/airline_posts.parquet")
                   .select("airline", "airline_sentiment", "negativereason").collect())
    got = Counter(tuple(r) for r in facts.select("airline", "sentiment", "negativereason").collect())
    assert got == want
    totals = spark.read.parquet(f"{target}/total_sentiments")
    assert totals.count() == facts.select("airline").distinct().count()
    again = jobs.build_history_tables(spark, tables_dir, target=target)
    assert again.count() == n
    appended = jobs.build_history_tables(spark, tables_dir, target=target, mode="append")
    assert appended.count() == 2 * n
