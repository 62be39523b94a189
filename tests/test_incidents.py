from datetime import datetime, timedelta, timezone

from aerosent.operators.incidents import sentiment_incidents

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def comments(spark, hourly, label="negative"):
    rows = [(airline, START + timedelta(hours=h, minutes=i % 60), label)
            for airline, h, n in hourly for i in range(n)]
    return spark.createDataFrame(rows, "airline string, event_time timestamp, sentiment string")


def found(df):
    return sorted((r.airline, int((r.start_time.timestamp() - START.timestamp()) / 3600),
                   int((r.end_time.timestamp() - START.timestamp()) / 3600), r.negative_comments, round(r.expected_comments, 6))
                  for r in df.collect())


def test_successive_hours_are_one_incident_and_the_usual_is_none(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = comments(spark, [("A", 0, 1), ("A", 80, 4), ("A", 81, 5), ("A", 83, 4),  # 4 > 3 * sqrt(1), 3 isn't
                            ("A", 90, 3), ("B", 71, 50), ("B", 95, 50), ("B", 119, 50), ("B", 143, 50)])
    # B's first surge has no past of 72 hours; the later ones get more usual from day to day
    assert found(sentiment_incidents(rows)) == [
        ("A", 80, 82, 9, 0.0), ("A", 83, 84, 4, 0.0), ("B", 95, 96, 50, 16.666667)]


def test_other_labels_begin_the_history_and_rows_without_airline_or_time_do_not_count(spark):
    early = comments(spark, [("A", 0, 1)], "positive")
    late = comments(spark, [("A", 72, 9), (None, 72, 9)])
    untimed = late.selectExpr("airline", "CAST(NULL AS timestamp) AS event_time", "sentiment")
    assert found(sentiment_incidents(early.union(late).union(untimed))) == [("A", 72, 73, 9, 0.0)]
    assert found(sentiment_incidents(late)) == []
    assert found(sentiment_incidents(late.limit(0))) == []
