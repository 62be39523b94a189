from pyspark.sql import functions as F

from aerosent.operators.scans import assign_ids, running_aggregates


def test_ids_are_gap_free_under_any_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k"))
    for parts, ranges in ((1, 1), (3, 5), (17, 64)):
        df = base.repartition(parts)
        got = sorted((r.k, r.seq) for r in assign_ids(df, "k", "seq", num_ranges=ranges).collect())
        assert [s for _, s in got] == list(range(1, 5001))
        assert [k for k, _ in got] == sorted(k for k, _ in got)


def test_running_max_exclusive_per_partition_key(spark):
    rows = [("f1", 1, 5), ("f1", 2, 3), ("f1", 3, 9), ("f2", 1, 1), (None, 1, 4), (None, 2, 2)]
    df = spark.createDataFrame(rows, "f string, o int, v int")
    out = running_aggregates(df, ["o"], {"m": ("max", F.col("v")), "s": ("sum", F.col("v"))},
                             partition_cols=["f"], inclusive=False, num_ranges=3)
    got = {(r.f, r.o): (r.m, r.s) for r in out.collect()}
    assert got == {("f1", 1): (None, 0), ("f1", 2): (5, 5), ("f1", 3): (5, 8), ("f2", 1): (None, 0),
                   (None, 1): (None, 0), (None, 2): (4, 4)}
