"""Intermediate tables in the session's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosent.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write df below spark.checkpoint.dir and read it back.

    Later steps neither repeat the work nor depend on the executors that did it,
    and the planner knows the table's real size when it chooses joins.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_keys(keys: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Mark a saved table of a few numbers a row for broadcast if it has at most `most` rows.

    That is 50 to 150 MB on an executor.  A larger table stays as it is, and the
    planner joins it by a shuffle.  Counting reads the files' footers only.
    """
    return F.broadcast(keys) if keys.count() <= most else keys
