"""First sightings on a stream, exact across micro-batches and restarts, with only keys in the state.

``dropDuplicates`` remembers keys alone but keeps an arbitrary copy of a key
within a micro-batch.  So each micro-batch is first reduced to the least row of
every key, in Arrow batches and without any state.  Sources deliver rows in their order
(poll sequence, topic offset), so the first batch that holds a key also holds
its first sighting.  Rows with a NULL key share one key.

The state can start from keys that a table already holds, and can forget keys
after a while.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerosent.streaming.sinks import batch_folder

#: Rows that a task gathers before it reduces them.
GATHERED = 100_000


def least_per_key(rows: pa.Table, key: str, order: Sequence[tuple[str, str]]) -> pa.Table:
    """The first row of each key in the given order, NULLs first."""
    rows = rows.take(pc.sort_indices(rows, [(key, "ascending"), *order], null_placement="at_start"))
    codes = rows[key].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return rows.take(pa.array(np.flatnonzero(np.diff(codes, prepend=-1))))


def first_per_key(stream: DataFrame, key: str, order: Sequence[str], seen: DataFrame | None = None,
                  forget_after: str | None = None) -> DataFrame:
    """One row per key over the whole stream: the least ``order`` row of its first batch.

    ``seen`` is a stream of rows whose keys count as seen before, e.g. those of
    a stored table; it has to arrive with the first batch.  With
    ``forget_after`` (an interval such as "90 days") a key leaves the state
    that long after its first sighting, and counts as new from then on.
    """
    rows = stream.withColumn("_seen", F.lit(False))
    if seen is not None:
        rows = rows.unionByName(seen.select(key).withColumn("_seen", F.lit(True)), allowMissingColumns=True)
    by = [("_seen", "descending"), *((c, "ascending") for c in order)]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, kept = [], 0
        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]))
            if sum(map(len, waiting)) > GATHERED + 2 * kept:
                waiting = [least_per_key(pa.concat_tables(waiting), key, by)]
                kept = len(waiting[0])
        if waiting:
            yield from least_per_key(pa.concat_tables(waiting), key, by).to_batches()

    least = rows.repartition(F.col(key)).mapInArrow(reduce, rows.schema)
    if forget_after:
        new = least.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", forget_after) \
            .dropDuplicatesWithinWatermark([key])
    else:
        new = least.dropDuplicates([key])
    return new.filter(~F.col("_seen")).select(*stream.columns)


def write_new_keys(new_rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                   write: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start a ``first_per_key`` stream that lands each batch in a folder of its own.

    A replayed batch overwrites its folder.  ``write(rows, batch_id)`` replaces
    the Parquet folders by another target that takes a batch twice without harm.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        if write:
            write(batch, batch_id)
        else:
            batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return new_rows.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})).start()
