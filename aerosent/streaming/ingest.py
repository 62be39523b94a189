"""The comment ingest job: topic messages to the comments table, once per id.

Well-formed messages are typed (see ``aerosent.operators.messages``) and the
first message of each id - the least offset - is appended to the comments
table; records that cannot become comments go to a rejects table.  Both run
as checkpointed queries whose sinks take a replayed batch without harm, so a
restart neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerosent.operators.messages import COMMENT_COLUMNS, COMMENT_SCHEMA, decode_messages, message_rejects
from aerosent.streaming.dedupe import first_per_key, write_new_keys
from aerosent.streaming.sinks import batch_folder, committed

#: The part of the comments table that holds what was stored before the stream.
STORED = -1


def quarantine_messages(messages: DataFrame, rejects_path: str, checkpoint: str, trigger: dict | None = None,
                        order: Sequence[str] = ("msg_offset",)) -> StreamingQuery:
    """Start only the rejects query: records that cannot become comments, with their place in the topic."""
    return message_rejects(messages, keep=tuple(order)).writeStream.format("parquet").option("path", rejects_path) \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def store_comments(comments: DataFrame, comments_path: str) -> None:
    """Write comments that exist before the stream starts as the first part of the comments table."""
    comments.select(*COMMENT_COLUMNS).write.parquet(batch_folder(comments_path, STORED))


def ingest_comments(messages: DataFrame, comments_path: str, rejects_path: str, checkpoint: str,
                    trigger: dict | None = None, order: Sequence[str] = ("msg_offset",),
                    forget_after: str | None = None, write: Callable[[DataFrame, int], None] | None = None,
                    ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the typed-comments query and the rejects query over one message stream.

    ``order`` names the columns that order the messages; a topic of several
    partitions needs ``sources.topics.TOPIC_ORDER``.  ``comments_path`` is the
    comments table; each batch adds a part to it.  Ids that ``store_comments``
    put there before are read once, with the first batch, and count as seen:
    the first write of an id wins.  With ``forget_after`` an id may come again
    that long after its first message, which bounds the state.  ``write``
    sends the rows elsewhere, e.g. a ``DatabaseTable``.
    """
    spark, trig = messages.sparkSession, trigger or {"availableNow": True}
    stored = None
    if committed(spark, batch_folder(comments_path, STORED)):
        stored = spark.readStream.schema(COMMENT_SCHEMA).parquet(batch_folder(comments_path, STORED))
    typed = first_per_key(decode_messages(messages, keep=tuple(order)), "id", order, stored, forget_after)
    q_rows = write_new_keys(typed.select(*COMMENT_COLUMNS), comments_path, f"{checkpoint.rstrip('/')}/comments", trig, write)
    q_bad = quarantine_messages(messages, rejects_path, f"{checkpoint.rstrip('/')}/rejects", trig, order)
    return q_rows, q_bad
