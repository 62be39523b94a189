"""Table sinks for batch results: JDBC databases or Parquet folders.

A target is either ``{"url": ..., "table": ..., "properties": {...}}`` for a
JDBC database, or a folder path for Parquet.  Writes overwrite by default, so a
rerun replaces a table instead of doubling it; ``mode="append"`` adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, target, mode: str = "overwrite") -> None:
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    if isinstance(target, dict):
        df.write.mode(mode).jdbc(target["url"], target["table"],
                                 properties=dict(target.get("properties", {})))
    else:
        df.write.mode(mode).parquet(str(target))


def read_table_target(spark: SparkSession, target, partition_column: str | None = None,
                      num_partitions: int = 8) -> DataFrame:
    """Read back a table target.  JDBC reads may be split on a numeric column."""
    if isinstance(target, dict):
        props = dict(target.get("properties", {}))
        if partition_column:
            bounds = spark.read.jdbc(
                target["url"],
                f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                f"FROM {target['table']}) b", properties=props).first()
            if bounds and bounds[0] is not None:
                return spark.read.jdbc(target["url"], target["table"], column=partition_column,
                                       lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                                       numPartitions=num_partitions, properties=props)
        return spark.read.jdbc(target["url"], target["table"], properties=props)
    return spark.read.parquet(str(target))


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def last_id(spark: SparkSession, target, column: str = "id") -> int:
    """The largest id that a table target holds; 0 if it is empty or a folder that doesn't exist yet."""
    if not isinstance(target, dict) and not path_exists(spark, target):
        return 0
    return int(read_table_target(spark, target).agg({column: "max"}).first()[0] or 0)
