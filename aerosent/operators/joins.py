"""Densifying sparse counts: a value for every observed series at every observed group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def densify(counts: DataFrame, group_cols: Sequence[str], series_col: str, value_col: str,
            fill=0, series_scope: Sequence[str] = ()) -> DataFrame:
    """Give every observed series a value at every observed group, ``fill`` where absent.

    ``counts`` holds at most one row per (group_cols, series).  The groups are
    the distinct ``group_cols`` values present; no empty group is created.  With
    ``series_scope`` (some of ``group_cols``, e.g. the airline) each scope
    only gets the series it has itself; without it every group gets every
    series.  A present cell keeps its value, even a NULL one; NULL is a series
    like any other.

    The result has a row per group and series by definition.  The cells of a group
    fold into one row, which gets an empty cell for each series that it lacks.
    The lists of series come from the same folded rows, so Spark shuffles
    ``counts`` once, and reads what it is made from once.
    """
    group_cols, scope = list(group_cols), list(series_scope)
    cell = F.struct(F.struct(F.col(series_col).alias("s")).alias("k"), F.col(value_col).alias("v"))
    groups = counts.groupBy(*group_cols).agg(F.collect_list(cell).alias("_cells"))
    names = groups.select(*scope, F.explode("_cells").alias("_c")).groupBy(*scope).agg(F.collect_set("_c.k").alias("_names"))
    if scope:
        groups = groups.join(names, scope)
    else:
        groups = groups.withColumn("_names", names.scalar())
    value = F.lit(fill).cast(counts.schema[value_col].dataType)
    empty = F.transform(F.array_except("_names", "_cells.k"), lambda k: F.struct(k.alias("k"), value.alias("v")))
    return groups.select(*group_cols, F.explode(F.concat("_cells", empty)).alias("_c")) \
        .select(*group_cols, F.col("_c.k.s").alias(series_col), F.col("_c.v").alias(value_col))


def newest_series(counts: DataFrame, n: int, series_col: str, value_col: str, fill=0) -> DataFrame:
    """``densify`` over the ``n`` newest time buckets of (time_bucket, series, value), in one pass.

    Each bucket's cells fold into one row, a distributed top-n keeps ``n`` of
    them, and the series found in those are laid over all of them.  Series
    must not be NULL.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    cell = F.struct(F.col(series_col), F.col(value_col))
    newest = counts.groupBy("time_bucket").agg(F.map_from_entries(F.collect_list(cell)).alias("_cells")) \
        .orderBy(F.col("time_bucket").desc()).limit(n)
    every = newest.agg(F.collect_list(F.struct("time_bucket", "_cells")).alias("_rows"),
                       F.array_distinct(F.flatten(F.collect_list(F.map_keys("_cells")))).alias("_names"))
    cells = every.select("_names", F.explode("_rows").alias("_r")).select("_r", F.explode("_names").alias(series_col))
    held = F.map_contains_key("_r._cells", F.col(series_col))
    return cells.select(F.col("_r.time_bucket").alias("time_bucket"), series_col,
                        F.when(held, F.element_at("_r._cells", F.col(series_col))).otherwise(F.lit(fill)).alias(value_col))
