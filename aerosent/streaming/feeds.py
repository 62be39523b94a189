"""The latest-comments feed, kept current as comments arrive.

Sorting an unaggregated stream is not allowed, so each micro-batch takes its
own top ``limit`` rows (a distributed top-k), merges them with the previous
feed snapshot (at most ``limit`` rows) and stores the new snapshot.  A late
comment enters the feed only if its event time places it there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerosent.operators.live import check_limit, latest_comments, newest_first
from aerosent.operators.trends import filter_comments
from aerosent.streaming.sinks import BATCH_COL, SnapshotTable

FEED_COLUMNS = ("id", "event_time", "airline", "text", "sentiment")


def latest_comments_feed(stream: DataFrame, sink_path: str, checkpoint: str,
                         airline: str | None = None, limit: int = 10,
                         trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    check_limit(limit)
    table = SnapshotTable(sink_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One action per batch: the top-k below is computed and written once.
        rows = filter_comments(batch.select(*FEED_COLUMNS), airline)
        previous = table.latest_before(spark, batch_id)
        if previous is not None:
            rows = rows.unionByName(previous.select(*FEED_COLUMNS))
        table.write_batch(rows.orderBy(*newest_first()).limit(limit), batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_latest_comments(spark: SparkSession, sink_path: str, limit: int = 10) -> DataFrame:
    snap = SnapshotTable(sink_path).current(spark)
    if snap is None:
        snap = spark.createDataFrame(
            [], "id bigint, event_time timestamp, airline string, text string, sentiment string")
    return latest_comments(snap.drop(BATCH_COL) if BATCH_COL in snap.columns else snap, None, limit)
