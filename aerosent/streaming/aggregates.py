"""Live aggregates of the comment stream, kept current as comments arrive.

Each function starts one streaming query and returns it.  Counts and sums add
up, so a micro-batch only writes what its own rows contribute, and the query
keeps no state: memory doesn't grow with the history, and a comment reaches its
bucket however late it arrives.  The matching ``current_*`` function sums the
contributions (an ``AdditiveTable`` compacts them now and then), and the trend
functions derive the dashboard views with the same operators as batch jobs.

``bucket_counts_with_lateness`` lets Spark keep the counts as state instead, so
each bucket is written whole; rows later than a set lateness may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerosent.functions import (check_seconds, display_label, is_label, or_unknown,
                                sentiment_weight, time_bucket)
from aerosent.operators.history import SENTIMENT_COLUMNS
from aerosent.operators.trends import (require_airline, score_trend_from_cells,
                                       trend_from_counts)
from aerosent.streaming.sinks import AdditiveTable, VersionedTable

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _start(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None,
           name: str | None, mode: str = "append") -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _add_up(rows: DataFrame, keys: Sequence[str], sums: Sequence[Column], sink_path: str, checkpoint: str,
            trigger: dict | None, name: str | None) -> StreamingQuery:
    """Add each micro-batch's ``sums`` per key to the table at ``sink_path``."""
    table = AdditiveTable(sink_path, keys)
    return _start(rows, lambda batch, i: table.write_batch(batch.groupBy(*keys).agg(*sums), i), checkpoint, trigger, name)


def _bucketed(stream: DataFrame, seconds: int) -> DataFrame:
    check_seconds(seconds)
    return stream.filter(F.col("event_time").isNotNull()) \
        .withColumn("time_bucket", time_bucket("event_time", seconds))


COUNT_KEYS = ("time_bucket", "sentiment")
COUNT_SCHEMA = "time_bucket timestamp, sentiment string, total_count bigint"


def bucket_counts(stream: DataFrame, sink_path: str, checkpoint: str, seconds: int = 5,
                  airline: str | None = None, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Keep per-(bucket, exact label) counts current; ``airline`` follows one airline only."""
    src = stream
    if airline is not None:
        src = src.filter(F.col("airline") == F.lit(require_airline(airline)))
    return _add_up(_bucketed(src, seconds), COUNT_KEYS, [F.count(F.lit(1)).alias("total_count")], sink_path, checkpoint, trigger, name)


def current_bucket_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    return AdditiveTable(sink_path, COUNT_KEYS).current(spark, COUNT_SCHEMA) \
        .select("time_bucket", "sentiment", "total_count")


def bucket_counts_with_lateness(stream: DataFrame, sink_path: str, checkpoint: str,
                                seconds: int = 5, max_lateness_seconds: int = 600,
                                trigger: dict | None = None,
                                name: str | None = None) -> StreamingQuery:
    """Per-(bucket, label) counts with bounded state.

    The watermark trails the newest event time seen by ``max_lateness_seconds``:
    a row at most that late always counts, a later one may be dropped, and a
    bucket's state is released once the watermark passes its end.
    """
    check_seconds(seconds)
    src = stream.filter(F.col("event_time").isNotNull()) \
        .withWatermark("event_time", f"{int(max_lateness_seconds)} seconds")
    agg = src.groupBy(F.window("event_time", f"{seconds} seconds"), "sentiment") \
        .agg(F.count(F.lit(1)).alias("total_count")) \
        .select(F.col("window.start").alias("time_bucket"), "sentiment", "total_count")
    return _start(agg, VersionedTable(sink_path, COUNT_KEYS).write_batch, checkpoint, trigger, name, "update")


def current_bucket_counts_with_lateness(spark: SparkSession, sink_path: str) -> DataFrame:
    return VersionedTable(sink_path, COUNT_KEYS).current(spark, COUNT_SCHEMA) \
        .select("time_bucket", "sentiment", "total_count")


SCORE_KEYS = ("airline", "time_bucket")
SCORE_SCHEMA = "airline string, time_bucket timestamp, weight double, weighed bigint"


def bucket_scores(stream: DataFrame, sink_path: str, checkpoint: str, interval_sec: int = 5,
                  airline_col: Column | None = None, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Keep the mean sentiment weight per (airline, bucket) current."""
    src = _bucketed(stream, interval_sec)
    if airline_col is not None:
        src = src.withColumn("airline", airline_col)
    weight = sentiment_weight("sentiment")
    sums = [F.coalesce(F.sum(weight), F.lit(0.0)).alias("weight"), F.count(weight).alias("weighed")]
    return _add_up(src, SCORE_KEYS, sums, sink_path, checkpoint, trigger, name)


def current_bucket_scores(spark: SparkSession, sink_path: str) -> DataFrame:
    return AdditiveTable(sink_path, SCORE_KEYS).current(spark, SCORE_SCHEMA) \
        .select("airline", "time_bucket", F.try_divide("weight", "weighed").alias("avg_score"))


SENTIMENT_SCHEMA = "airline string, total_positive bigint, total_negative bigint, total_neutral bigint"


def sentiment_counts(stream: DataFrame, sink_path: str, checkpoint: str,
                     trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Keep per-airline positive, negative and neutral counts current (rows without a time count)."""
    sums = [F.count_if(is_label("sentiment", label)).alias(col) for label, col in SENTIMENT_COLUMNS.items()]
    return _add_up(stream, ["airline"], sums, sink_path, checkpoint, trigger, name)


def current_sentiment_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    return AdditiveTable(sink_path, ["airline"]).current(spark, SENTIMENT_SCHEMA) \
        .select("airline", "total_positive", "total_negative", "total_neutral")


def sentiment_trend(stream: DataFrame, sink_path: str, checkpoint: str, seconds: int = 5,
                    trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Keep per-(bucket, display label) counts current; read the trend with ``current_sentiment_trend``."""
    shown = stream.withColumn("sentiment", display_label("sentiment"))
    return bucket_counts(shown, sink_path, checkpoint, seconds, trigger=trigger, name=name)


def current_sentiment_trend(spark: SparkSession, sink_path: str, n: int = 20) -> DataFrame:
    """The zero-filled trend over the ``n`` newest non-empty buckets of the maintained counts."""
    return trend_from_counts(current_bucket_counts(spark, sink_path), n)


def score_trend(stream: DataFrame, sink_path: str, checkpoint: str, interval_sec: int = 5,
                trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Keep per-(airline or Unknown, bucket) scores current; read with ``current_score_trend``."""
    return bucket_scores(stream, sink_path, checkpoint, interval_sec,
                         airline_col=or_unknown("airline"), trigger=trigger, name=name)


def current_score_trend(spark: SparkSession, sink_path: str, n: int = 20,
                        fill: float | None = 0.0) -> DataFrame:
    """Filled per-airline scores over the ``n`` newest buckets of the maintained cells."""
    return score_trend_from_cells(current_bucket_scores(spark, sink_path), n, fill)
