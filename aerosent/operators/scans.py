"""Running (prefix) aggregates over an ordered table without a global window.

A window ordered over a whole table runs in one task.  Here the order key is
split into ranges at approximate quantiles; each range is scanned with a
window partitioned by the range, and the totals of earlier ranges - a small
table of one row per range - are added in.  The work is spread over as many
tasks as there are ranges whatever the data's skew on other columns, and the
result is exact: the ranges only decide where the work happens.

Used for gap-free numbering in arrival order, for the newest event time seen
before each row, and for quote parity when parsing CSV files stored as blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_scan_range"
ROWS_PER_RANGE = 250_000


def _range_splits(df: DataFrame, order_col: str, num_ranges: int) -> list[float]:
    probs = [i / num_ranges for i in range(1, num_ranges)]
    rel_err = 1.0 / (4 * num_ranges)
    cuts = df.select(F.col(order_col).cast("double").alias(order_col)) \
        .approxQuantile(order_col, probs, rel_err) if probs else []
    return sorted(set(c for c in cuts if c is not None))


def _with_range(df: DataFrame, order_col: str, splits: list[float]) -> DataFrame:
    """Add the index of the range holding the order key (a JVM binary search)."""
    if not splits:
        return df.withColumn(_RANGE, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    keyed = df.withColumn("_scan_key", F.col(order_col).cast("double"))
    bucketizer = Bucketizer(splits=[float("-inf")] + splits + [float("inf")],
                            inputCol="_scan_key", outputCol="_scan_bucket", handleInvalid="keep")
    return bucketizer.transform(keyed) \
        .withColumn(_RANGE, F.col("_scan_bucket").cast("int")).drop("_scan_key", "_scan_bucket")


def default_num_ranges(df: DataFrame) -> int:
    """As many ranges as the rows need, two at least, so a window task sorts ROWS_PER_RANGE rows at most."""
    return df.count() // ROWS_PER_RANGE + 2


def running_aggregates(
    df: DataFrame,
    order_cols: Sequence[str],
    aggregates: dict[str, tuple[str, Column]],
    partition_cols: Sequence[str] = (),
    inclusive: bool = True,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add prefix aggregates in ``order_cols`` order, optionally per ``partition_cols``.

    ``aggregates`` maps an output name to ``(kind, expr)`` with kind ``"sum"``
    or ``"max"``.  ``inclusive`` decides whether a row's own value counts.
    The first order column decides the ranges and must be numeric; together
    the order columns must order rows within a partition key without ties.  Sums of nothing are 0,
    maxima of nothing NULL.
    """
    order_cols = list(order_cols)
    partition_cols = list(partition_cols)
    n = num_ranges or default_num_ranges(df)
    splits = _range_splits(df, order_cols[0], n)
    staged = _with_range(df, order_cols[0], splits)

    def combine(kind: str, a: Column, b: Column) -> Column:
        if kind == "sum":
            return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        return F.greatest(a, b)

    def agg_fn(kind: str, e: Column) -> Column:
        return F.sum(e) if kind == "sum" else F.max(e)

    vals = {name: f"_scan_v_{i}" for i, name in enumerate(aggregates)}
    for name, (kind, expr) in aggregates.items():
        staged = staged.withColumn(vals[name], expr)

    # Totals per (key, range): a small table, one row per range and key.
    per_range = staged.groupBy(*partition_cols, _RANGE).agg(
        *[agg_fn(kind, F.col(vals[name])).alias(vals[name])
          for name, (kind, _) in aggregates.items()])
    before = Window.partitionBy(*partition_cols).orderBy(_RANGE) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(
        *[F.col(c).alias(f"_c_{c}") for c in partition_cols], F.col(_RANGE).alias("_c_range"),
        *[agg_fn(kind, F.col(vals[name])).over(before).alias(f"_carry_{vals[name]}")
          for name, (kind, _) in aggregates.items()])

    inside = Window.partitionBy(*partition_cols, _RANGE).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    # Partition keys may be NULL, so join null-safely.  The carry table has one
    # row per (key, range), so the planner broadcasts it when it is small.
    cond = [staged[_RANGE] == carry["_c_range"]] + [
        staged[c].eqNullSafe(carry[f"_c_{c}"]) for c in partition_cols]
    joined = staged.join(carry, cond, "left")
    out = joined.select(
        *[staged[c] for c in df.columns], staged[_RANGE],
        *[staged[vals[name]] for name in aggregates],
        *[carry[f"_carry_{vals[name]}"] for name in aggregates])
    for name, (kind, _) in aggregates.items():
        within = agg_fn(kind, F.col(vals[name])).over(inside)
        out = out.withColumn(name, combine(kind, F.col(f"_carry_{vals[name]}"), within))
    drop = [_RANGE] + list(vals.values()) + [f"_carry_{v}" for v in vals.values()]
    return out.drop(*drop)


def assign_ids(df: DataFrame, order_cols: Sequence[str] | str, id_col: str = "seq",
               start: int = 1, num_ranges: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order, without gaps or repeats.

    The order columns must not tie.  Unlike ``row_number()`` over an unpartitioned
    window this never funnels the table through one task, and unlike
    ``monotonically_increasing_id`` it leaves no gaps.
    """
    if isinstance(order_cols, str):
        order_cols = [order_cols]
    counted = running_aggregates(df, order_cols, {"_scan_n": ("sum", F.lit(1).cast("long"))},
                                 inclusive=True, num_ranges=num_ranges)
    return counted.withColumn(id_col, (F.col("_scan_n") + F.lit(start - 1)).cast("long")) \
        .drop("_scan_n")
