import datetime as dt
from pyspark.sql import functions as F

from aerosent.functions import (clock_label, display_label, format_epoch,
                                label_from_logits, or_unknown, parse_second_text,
                                sentiment_weight, time_bucket
                                )

PY_WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def test_python_whitespace_set_is_the_documented_one():
    assert len(PY_WHITESPACE) == 29


def test_time_bucket_is_epoch_aligned(spark):
    ts = [dt.datetime(2025, 1, 1, 23, 59, 59, 999000), dt.datetime(2025, 1, 2, 0, 0, 0),
          dt.datetime(1969, 12, 31, 23, 59, 58), None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    for n in (5, 7, 3600):
        got = [r[0] for r in df.select(time_bucket("t", n)).collect()]
        for t, b in zip(ts, got):
            if t is None:
                assert b is None
                continue
            epoch = (t.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()
            want = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=(epoch // n) * n)
            assert b == want, (n, t, b, want)


def test_format_epoch_drops_fraction_in_utc(spark):
    df = spark.createDataFrame([(1780245795.9,), (0.0,), (-1.5,)], "x double")
    assert [r[0] for r in df.select(format_epoch("x")).collect()] == [
        "2026-05-31 16:43:15", "1970-01-01 00:00:00", "1969-12-31 23:59:58"]


def test_parse_second_text(spark):
    vals = ["2026-06-01 00:00:01", "2026-06-01 00:00:01.123456", "2026-13-01 00:00:00",
            "2026-06-01T00:00:01Z", "not a time", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_second_text("s")).collect()]
    assert got[0] == dt.datetime(2026, 6, 1, 0, 0, 1)
    assert got[1] == dt.datetime(2026, 6, 1, 0, 0, 1, 123000)
    assert got[2:] == [None] * 5


def test_labels(spark):
    vals = ["positive", "neutral", "negative", "Positive", "", None, " neutral", "NEGATIVE"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    rows = df.select(sentiment_weight("s"), or_unknown("s"), display_label("s")).collect()
    assert [r[0] for r in rows] == [1.0, 0.5, 0.0, None, None, None, None, None]
    assert [r[1] for r in rows] == vals[:4] + ["Unknown", "Unknown", " neutral", "NEGATIVE"]
    assert [r[2] for r in rows] == ["Positive", "Neutral", "Negative", "Positive", "Unknown",
                                    "Unknown", " neutral", "Negative"]


def test_label_from_logits_first_on_ties_and_unmapped_index(spark):
    df = spark.createDataFrame([([1.0, 0.5, 1.0],), ([0.0, 0.5, 0.0],), ([0.0, 0.5, 2.0],),
                                ([0.0, 0.5, 0.0, 9.0],)], "a array<double>")
    assert [r[0] for r in df.select(label_from_logits("a")).collect()] == [
        "negative", "neutral", "positive", "neutral"]


def test_clock_label(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 0, 0, 5),), (None,)], "t timestamp")
    assert [r[0] for r in df.select(clock_label("t")).collect()] == ["00:00:05", None]
    assert df.select(F.col("t")).count() == 2
