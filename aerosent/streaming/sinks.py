"""Replay-safe sinks for ``foreachBatch``.

``foreachBatch`` is at-least-once: after a failure the last micro-batch runs
again with the same batch id and the same input.  Every sink here writes a
batch into its own folder ``batch_id=<n>`` in overwrite mode, so a replay
replaces its own output instead of adding a second copy.

* ``VersionedTable`` keeps the rows an update-mode aggregation emits.  Each
  batch holds the new values of the keys it changed; the current table is the
  newest version of every key.  Only changed keys are written per batch, so
  the write cost follows the input rate, not the size of the state.
  ``compact`` writes the current table as a base (``base_upto=<n>``); readers
  then read the newest base plus the batches after it.  Nothing is deleted.
* ``AdditiveTable`` keeps what each batch adds to counts and sums, so the
  stream itself needs no state; the current table is the sum of all batches.
* ``SnapshotTable`` keeps a small result (a top-k feed) whole per batch; the
  current table is the newest snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COL}={int(batch_id)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def committed(spark: SparkSession, folder: str) -> bool:
    return _exists(spark, f"{folder}/_SUCCESS")


def _numbered_folders(spark: SparkSession, path: str, prefix: str, after: int = -1) -> list[int]:
    """Numbers n > ``after`` of the committed ``<prefix>=<n>`` folders under ``path`` (one listing, no job)."""
    if not _exists(spark, path):
        return []
    hpath, fs = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    found = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(prefix + "="))
    return [n for n in found if n > after and committed(spark, f"{path.rstrip('/')}/{prefix}={n}")]


class VersionedTable:
    """Upserts by key, one folder per micro-batch; read the newest version of each key."""

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 100):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch; every ``compact_every`` batches the table is compacted as well."""
        df.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))
        if batch_id and batch_id % self.compact_every == 0:
            self.compact(df.sparkSession)

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The newest row of every key (NULL keys included).

        Reads the newest compacted base, if any, and the batches written after it.
        """
        bases = _numbered_folders(spark, f"{self.path}/_compacted", "base_upto")
        batches = _numbered_folders(spark, self.path, BATCH_COL, after=bases[-1] if bases else -1)
        if not batches and not bases:
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema)
        parts = []
        upto = bases[-1] if bases else -1
        if bases:
            parts.append(spark.read.parquet(f"{self.path}/_compacted/base_upto={upto}")
                         .withColumn(BATCH_COL, F.lit(upto)))
        if batches:
            parts.append(spark.read.option("basePath", self.path)
                         .parquet(*[batch_folder(self.path, b) for b in batches]))
        versions = parts[0]
        for p in parts[1:]:
            versions = versions.unionByName(p)
        return self._merge(versions, [c for c in versions.columns if c not in self.keys and c != BATCH_COL])

    def _merge(self, versions: DataFrame, values: list[str]) -> DataFrame:
        newest = versions.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current table as a base covering every batch so far; returns its batch id."""
        batches = _numbered_folders(spark, self.path, BATCH_COL)
        if not batches:
            return None
        upto = batches[-1]
        if committed(spark, f"{self.path}/_compacted/base_upto={upto}"):  # a replayed batch: its base stands
            return upto
        self.current(spark).write.mode("overwrite") \
            .parquet(f"{self.path}/_compacted/base_upto={upto}")
        return upto


class AdditiveTable(VersionedTable):
    """Partial sums by key, one folder per micro-batch; reading adds them up."""

    def _merge(self, versions: DataFrame, values: list[str]) -> DataFrame:
        return versions.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])


class SnapshotTable:
    """A whole small result per micro-batch; read the newest snapshot."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))

    def last_batch(self, spark: SparkSession) -> int | None:
        """The number of the newest finished snapshot."""
        return max(_numbered_folders(spark, self.path, BATCH_COL), default=None)

    def latest_before(self, spark: SparkSession, batch_id: int | None) -> DataFrame | None:
        """The newest snapshot written by a batch before ``batch_id`` (all batches when None).

        That is nearly always the batch just before, so it is tried without a listing.
        """
        if batch_id and committed(spark, batch_folder(self.path, batch_id - 1)):
            return spark.read.parquet(batch_folder(self.path, batch_id - 1))
        done = [b for b in _numbered_folders(spark, self.path, BATCH_COL)
                if batch_id is None or b < batch_id]
        if not done:
            return None
        return spark.read.parquet(batch_folder(self.path, done[-1]))

    def current(self, spark: SparkSession) -> DataFrame | None:
        return self.latest_before(spark, None)


class DatabaseTable:
    """Insert rows into a database table once per key, through a staging table.

    A batch replaces the staging rows, then one transaction inserts those whose
    key the table lacks and records the batch as finished, so a replayed batch
    changes nothing.  ``execute(statements)`` runs SQL statements in one
    transaction on a connection of the caller's.  The statements are plain SQL
    as PostgreSQL takes it.
    """

    def __init__(self, url: str, table: str, key: str, execute: Callable[[list[str]], None], properties: dict | None = None):
        self.url, self.table, self.key, self.execute = url, table, key, execute
        self.properties = dict(properties or {})

    def statements(self, columns: Sequence[str], batch_id: int) -> list[str]:
        """The transaction that moves a staged batch into the table."""
        names = ", ".join(columns)
        done = f"SELECT 1 FROM {self.table}_batches WHERE batch_id = {int(batch_id)}"
        return [
            f"CREATE TABLE IF NOT EXISTS {self.table}_batches (batch_id BIGINT PRIMARY KEY)",
            f"INSERT INTO {self.table} ({names}) SELECT {names} FROM {self.table}_staging "
            f"WHERE NOT EXISTS ({done}) ON CONFLICT ({self.key}) DO NOTHING",
            f"INSERT INTO {self.table}_batches (batch_id) VALUES ({int(batch_id)}) ON CONFLICT (batch_id) DO NOTHING",
        ]

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").jdbc(self.url, f"{self.table}_staging", properties=self.properties)
        self.execute(self.statements(df.columns, batch_id))
