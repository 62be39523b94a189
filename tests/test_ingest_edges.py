"""Made-up crawler pages and topic messages with every odd shape the ingest jobs accept."""

import json

from aerosent.operators import listing, messages


def _page(children):
    return json.dumps({"kind": "Listing", "data": {"children": [{"kind": "t1", "data": c} for c in children]}})


def test_listing_edges(spark):
    pages = spark.createDataFrame([
        (1, "srcA", 200, _page([{"id": "c1", "body": " hi\n", "created_utc": 10.7},
                                {"id": "c2", "body": None, "created_utc": None},
                                {"body": "no id"}])),
        (2, "srcA", 429, '{"message": "Too Many Requests"}'),
        (3, "srcB", 200, '{"data": {"children": [{"data": {"id": "c1", "bo'),
        (4, "srcB", 200, '{"kind": "Listing", "data": {}}'),
        (5, "unmapped", 200, _page([{"id": "c9", "body": "x", "created_utc": 1.0}])),
        (6, "srcB", 200, _page([{"id": "c1", "body": "later copy", "created_utc": 10.0},
                                {"id": "c3", "body": "[deleted]", "created_utc": 5.0}])),
        (7, "srcB", 200, None),
        (8, "srcA", 200, _page([])),
    ], "fetch_seq bigint, subreddit string, status int, payload string")
    sightings = listing.explode_listing(pages).collect()
    got = {(r.fetch_seq, r.pos): (r.comment_id, r.body, r.created_utc) for r in sightings}
    assert got == {(1, 0): ("c1", " hi\n", 10.7), (1, 1): ("c2", "", 0.0), (1, 2): (None, "no id", 0.0),
                   (5, 0): ("c9", "x", 1.0), (6, 0): ("c1", "later copy", 10.0),
                   (6, 1): ("c3", "[deleted]", 5.0)}
    rejects = {r.fetch_seq: r.reason for r in listing.listing_rejects(pages).collect()}
    assert rejects == {2: "status", 3: "bad_payload", 7: "bad_payload"}
    source_map = spark.createDataFrame([("srcA", "Air A"), ("srcB", "Air B")], "subreddit string, airline string")
    tagged = listing.tag_airline(listing.explode_listing(pages), source_map)
    assert {r.fetch_seq for r in tagged.collect()} == {1, 6}
    first = {r.comment_id: (r.fetch_seq, r.airline) for r in listing.first_sightings(tagged).collect()}
    assert first == {"c1": (1, "Air A"), "c2": (1, "Air A"), None: (1, "Air A"), "c3": (6, "Air B")}
    cleaned = {r.comment_id: (r.text, r.event_time)
               for r in listing.clean_comments(listing.first_sightings(tagged)).collect()}
    assert cleaned == {"c1": ("hi", "1970-01-01 00:00:10"), None: ("no id", "1970-01-01 00:00:00"),
                       "c3": ("[deleted]", "1970-01-01 00:00:05")}
    summary = {r.subreddit: tuple(r)[1:] for r in listing.page_status_summary(pages).collect()}
    assert summary["srcA"] == (3, 2, 1, 0, 0, 3)
    assert summary["srcB"] == (4, 4, 0, 0, 2, 2)
    repeats = {r.comment_id: (r.sightings, r.sources, r.body_changed)
               for r in listing.repeat_sightings(listing.explode_listing(pages)).collect()}
    assert repeats["c1"] == (2, 2, True) and None not in repeats


def test_message_edges(spark):
    # Made-up topic records, one per odd shape.
    vals = [
        '{"id": 1, "event_time": "2026-06-01 00:00:01", "airline": "A", "text": "t", "sentiment": "positive"}',
        '{"id": 2, "event_time": "2026-06-01 00:00:01.123456", "airline": null, "text": 5, "source": "x"}',
        '{"id": "3", "event_time": "2026-06-01 00:00:01"}',
        '{"event_time": "2026-06-01 00:00:01"}',
        '{"id": 4, "event_time": "2026-13-01 00:00:00", "sentiment": "mixed"}',
        '{"id": 5, "event_time": 1780000000}',
        '{"id": 6, "event_time": "2026-06-01T00:00:01Z"}',
        'ping', '[1, 2, 3]', '', 'null', '"just a string"', '{"id": 7, "airline": "cut',
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "msg_offset bigint, value string")
    decoded = {r.msg_offset: r for r in messages.decode_messages(df).collect()}
    assert set(decoded) == {0, 1, 4, 5, 6}
    assert decoded[1].text is None and decoded[1].airline is None
    assert decoded[1].event_time.microsecond == 123000
    assert decoded[4].event_time is None and decoded[4].sentiment == "mixed"
    assert decoded[5].event_time is None and decoded[6].event_time is None
    rejects = {r.msg_offset for r in messages.message_rejects(df).collect()}
    assert rejects == set(range(len(vals))) - set(decoded)


def test_merge_keeps_stored_rows(spark):
    table = spark.createDataFrame([(1, None, "A", "stored", "positive")], messages.COMMENT_SCHEMA)
    decoded = spark.createDataFrame(
        [(10, 1, None, "A", "clash", "negative"), (11, 2, None, "B", "second", "neutral"),
         (9, 2, None, "B", "first", "neutral")],
        "msg_offset bigint, " + messages.COMMENT_SCHEMA)
    merged = {r.id: r.text for r in messages.new_comments(table, decoded).collect()}
    assert merged == {2: "first"}
    assert messages.new_comments(table.unionByName(messages.new_comments(table, decoded)), decoded).count() == 0
