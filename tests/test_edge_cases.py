"""Edge cases of the trend, feed and history operators on a small made-up table."""

import datetime as dt

import pytest

from aerosent.operators import history, live, trends
from aerosent.operators.joins import densify

T = dt.datetime


@pytest.fixture()
def edge(spark):
    rows = [
        (1, T(2025, 1, 1, 23, 59, 55), "A", "bucket start", "positive"),
        (2, T(2025, 1, 1, 23, 59, 59), "A", "bucket end", "negative"),
        (3, T(2025, 1, 2, 0, 0, 0), "A", "after midnight", "neutral"),
        (4, T(2025, 1, 2, 0, 0, 0), "B", "tied time", "positive"),
        (5, T(2025, 1, 2, 0, 0, 20), "B", "unknown label", "mixed"),
        (6, T(2025, 1, 1, 0, 0, 0), "B", "late, same clock", "negative"),
        (7, None, "A", "no time", "positive"),
        (8, T(2025, 1, 2, 0, 0, 21), None, "no airline", "neutral"),
    ]
    return spark.createDataFrame(rows, "id bigint, event_time timestamp, airline string, text string, sentiment string")


def test_sentiment_counts_and_scores(edge):
    counts = {r.airline: (r.total_positive, r.total_negative, r.total_neutral)
              for r in history.sentiment_counts(edge).collect()}
    assert counts == {"A": (2, 1, 1), "B": (1, 1, 0), None: (0, 0, 1)}
    tot = history.sentiment_totals(history.sentiment_counts(edge)).collect()[0]
    assert (tot.positive, tot.negative, tot.neutral) == (3, 2, 2)
    scores = {r.airline: r.avg_score for r in live.live_airline_scores(edge).collect()}
    assert scores == {"A": 0.625, "B": 0.5, None: 0.5}


def test_totals_of_empty_input_are_null(spark, edge):
    tot = history.sentiment_totals(history.sentiment_counts(edge.limit(0))).collect()
    assert len(tot) == 1 and tuple(tot[0]) == (None, None, None)


def test_bucket_scores(edge):
    got = {(r.time_bucket, r.airline): r.avg_score for r in trends.bucket_scores(edge, 5).collect()}
    assert got == {(T(2025, 1, 1), "B"): 0.0, (T(2025, 1, 1, 23, 59, 55), "A"): 0.5,
                   (T(2025, 1, 2), "A"): 0.5, (T(2025, 1, 2), "B"): 1.0,
                   (T(2025, 1, 2, 0, 0, 20), "B"): None, (T(2025, 1, 2, 0, 0, 20), None): 0.5}


def test_latest_buckets_and_feed(edge):
    got = [r.time_bucket for r in trends.latest_buckets(trends.bucketed(edge, 5), 2).collect()]
    assert sorted(got) == [T(2025, 1, 2), T(2025, 1, 2, 0, 0, 20)]
    feed = live.latest_comments(edge, None, 4).collect()
    assert [r.id for r in feed] == [8, 5, 4, 3] and [r.rank for r in feed] == [1, 2, 3, 4]
    assert live.latest_comments(edge, None, 0).count() == 0
    with pytest.raises(ValueError):
        live.latest_comments(edge, None, -1)
    everything = live.latest_comments(edge, "", 100).collect()
    assert everything[-1].id == 7 and everything[-1].time_label is None


def test_required_airline_and_positive_interval(edge):
    with pytest.raises(ValueError):
        trends.airline_trend(edge, None)
    with pytest.raises(ValueError):
        trends.airline_bucket_counts(edge, "")
    with pytest.raises(ValueError):
        trends.bucket_scores(edge, 0)


def test_trend_keys_on_full_timestamp(edge):
    # Rows 1 and 6 share a clock time on different days; they must stay apart.
    rows = trends.airline_trend(edge, "B", 5).collect()
    buckets = {r.time_bucket for r in rows}
    assert T(2025, 1, 1) in buckets and T(2025, 1, 2) in buckets
    labels = {r.sentiment for r in rows}
    assert labels == {"Negative", "Positive", "Mixed"}
    assert len(rows) == len(buckets) * len(labels)


def test_score_trend_fills_absent_cells_and_keeps_null_cells(edge):
    rows = {(r.time_bucket, r.airline): r.avg_score for r in trends.score_trend(edge, 5, 2).collect()}
    assert rows[(T(2025, 1, 2, 0, 0, 20), "B")] is None
    assert rows[(T(2025, 1, 2, 0, 0, 20), "Unknown")] == 0.5
    assert rows[(T(2025, 1, 2, 0, 0, 20), "A")] == 0.0
    assert rows[(T(2025, 1, 2), "Unknown")] == 0.0
    assert len(rows) == 2 * 3


def test_densify_preserves_totals_and_handles_null_series(spark):
    counts = spark.createDataFrame(
        [(1, None, 3), (1, "x", 1), (2, "y", 5), (3, None, 2)], "b int, s string, n bigint")
    dense = densify(counts, ["b"], "s", "n", fill=0).collect()
    assert len(dense) == 9
    assert sum(r.n for r in dense) == 11
    assert {(r.b, r.s): r.n for r in dense}[(2, None)] == 0


def test_reason_counts_keep_null_and_empty_apart(spark):
    facts = spark.createDataFrame([("A", "negative", None), ("A", "negative", ""), ("A", "positive", None),
                                   ("A", "negative", "Late"), ("A", "negative", "Unknown")],
                                  "airline string, sentiment string, negativereason string")
    allr = {r.negativereason: r.total for r in history.reason_counts(facts).collect()}
    assert allr == {None: 2, "": 1, "Late": 1, "Unknown": 1}
    neg = {r.negativereason: r.total for r in history.reason_counts(facts, negative_only=True).collect()}
    assert neg == {None: 1, "": 1, "Late": 1, "Unknown": 1}
    ranked = {r.negativereason: (r.total, r.rank) for r in history.reason_ranking(facts).collect()}
    assert ranked == {"Unknown": (4, 1), "Late": (1, 2)}
    nested = history.nested_reasons(facts).collect()[0]
    assert list(nested.labels) == ["Unknown", "Late"] and list(nested.data) == [3, 1]
