"""Session helpers shared by the jobs.

All jobs assume a UTC session: time buckets, clock labels and the
``yyyy-MM-dd HH:mm:ss`` text forms are defined in UTC.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Comment payloads may repeat a field; the last one counts.  Times are written in the
# form that has file statistics, so that a search for new comments can skip old files.
SESSION_CONF = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true",
                "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (time buckets and labels depend on it), and how JSON is read and times are written."""
    for name, value in SESSION_CONF.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for working data, named by ``spark.checkpoint.dir``.

    Jobs that persist models, stream checkpoints or intermediate tables put
    them below this folder, which on a cluster must be shared storage.  Where
    the setting is missing, a folder in the session's warehouse serves, which
    all executors reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jsc_dir.get() if jsc_dir.isDefined() else f"{spark.conf.get('spark.sql.warehouse.dir')}/_work"
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/aerosent-{uuid.uuid4().hex[:12]}/{name}"


def recommended_conf(total_input_bytes: int | None = None) -> dict[str, str]:
    """Session settings the jobs are designed for.

    Adaptive execution re-plans joins from measured sizes, splits skewed join
    partitions and coalesces small shuffle partitions, so the initial
    partition count can be generous.  With ``total_input_bytes`` the initial
    shuffle partition count targets about 128 MB of input per partition.
    """
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if total_input_bytes:
        parts = max(200, total_input_bytes // (128 * 1024 * 1024))
        conf["spark.sql.shuffle.partitions"] = str(int(parts))
    return conf
