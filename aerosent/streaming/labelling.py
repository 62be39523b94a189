"""The comment labelling job as a stream over landed listing pages.

Pages arrive in poll order.  Sightings are exploded and tagged with their
source's airline (a stream-static broadcast join), each comment id's first
sighting is kept with checkpointed state, and every micro-batch of new first
sightings is cleaned, classified, numbered and written to three replay-safe
outputs: the labelled rows, the CSV comment archive and the comment topic.
The next id is stored per batch, so ids continue after a restart and a
replayed batch reuses its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerosent.operators.listing import explode_listing, tag_airline
from aerosent.operators.messages import encode_messages
from aerosent.plans.labelling import LABELLED_COLUMNS, label_first_sightings
from aerosent.sources.csv import append_archive
from aerosent.sources.topics import publish_to_files
from aerosent.streaming.dedupe import first_per_key
from aerosent.streaming.sinks import BATCH_COL, SnapshotTable, batch_folder


class LabellingOutputs:
    """Folders of the labelling job below one base folder."""

    def __init__(self, base: str):
        base = base.rstrip("/")
        self.rows = f"{base}/labelled"
        self.archive = f"{base}/archive"
        self.topic = f"{base}/topic"
        self.ids = f"{base}/ids"
        self.checkpoint = f"{base}/checkpoint"


def _next_id(ids: SnapshotTable, spark: SparkSession, batch_id: int) -> int:
    prev = ids.latest_before(spark, batch_id)
    if prev is None:
        return 1
    row = prev.first()
    return int(row["first_id"]) + int(row["n"])


def label_comment_stream(pages: DataFrame, source_map: DataFrame, model, base: str,
                         trigger: dict | None = None, publish=None) -> StreamingQuery:
    """Start the labelling stream; outputs go below ``base`` (see ``LabellingOutputs``).

    ``publish(messages_df, batch_id)`` sends a batch's (id, value) messages; by
    default they are landed as files in the topic folder.
    """
    out = LabellingOutputs(base)
    ids = SnapshotTable(out.ids)
    sightings = tag_airline(explode_listing(pages), source_map)
    first = first_per_key(sightings, "comment_id", ["fetch_seq", "pos"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = _next_id(ids, spark, batch_id)
        # Every action on the batch would re-run the micro-batch plan (and its
        # state function); keep the batch once and work from it.
        batch = batch.persist()
        try:
            rows = label_first_sightings(batch, model, start)
            rows.write.mode("overwrite").parquet(batch_folder(out.rows, batch_id))
            written = spark.read.parquet(batch_folder(out.rows, batch_id))
            append_archive(written, out.archive, batch_id)
            messages = encode_messages(written)
            if publish is None:
                publish_to_files(messages, out.topic, batch_id)
            else:
                publish(messages, batch_id)
            n = written.count()
            ids.write_batch(spark.createDataFrame([(start, n)], "first_id long, n long"), batch_id)
        finally:
            batch.unpersist()

    return first.writeStream.option("checkpointLocation", out.checkpoint).foreachBatch(handle) \
        .trigger(**(trigger or {"availableNow": True})).start()


def labelled_rows(spark: SparkSession, base: str) -> DataFrame:
    """All labelled rows written so far."""
    out = LabellingOutputs(base)
    return spark.read.parquet(out.rows).drop(BATCH_COL).select(*LABELLED_COLUMNS)
