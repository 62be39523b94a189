"""Surges of negative live comments, judged against the same hour of the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The hours of the past, counted back from an hour, that show what is usual then.
USUAL = (24, 48, 72)


def sentiment_incidents(comments: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Runs of hours in which an airline gets far more negative comments than usual.

    What is usual for an hour is the mean of the counts 24, 48 and 72 hours
    before, an hour without comments counting 0.  An hour stands out if it
    exceeds that by more than ``deviations`` times the square root of the mean
    plus one.  The first 72 hours of the whole history have no past and are not
    judged.  Rows without a time or an airline don't count, but any row with a time begins the history.

    Each count is also carried forward to the three hours that it is the past
    of, so one aggregation brings an hour and its past together.
    """
    hour = F.floor(F.unix_seconds(F.date_trunc("hour", "event_time")) / 3600)
    counts = comments.filter((F.col("sentiment") == "negative") & F.col("airline").isNotNull() & F.col("event_time").isNotNull()) \
        .groupBy("airline", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    steps = F.explode(F.array(*[F.lit(h) for h in (0, *USUAL)])).alias("step")
    hours = counts.select("airline", "hour", "n", steps) \
        .groupBy("airline", (F.col("hour") + F.col("step")).alias("hour")) \
        .agg(F.sum(F.when(F.col("step") == 0, F.col("n"))).alias("n"),
             (F.sum(F.when(F.col("step") > 0, F.col("n")).otherwise(0)) / len(USUAL)).alias("usual"))
    begin = comments.agg(F.min(hour)).scalar()
    surges = hours.filter((F.col("n") - F.col("usual") > deviations * F.sqrt(F.col("usual") + 1))
                          & (F.col("hour") >= begin + max(USUAL)))
    # successive hours keep their distance to their place in the list
    place = F.row_number().over(Window.partitionBy("airline").orderBy("hour"))
    return surges.withColumn("_run", F.col("hour") - place).groupBy("airline", "_run") \
        .agg(F.timestamp_seconds(F.min("hour") * 3600).alias("start_time"),
             F.timestamp_seconds((F.max("hour") + 1) * 3600).alias("end_time"),
             F.sum("n").alias("negative_comments"), F.sum("usual").alias("expected_comments")) \
        .drop("_run")
