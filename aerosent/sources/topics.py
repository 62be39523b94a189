"""The comment topic: reading raw messages as a stream and publishing messages.

In production the topic is Kafka (the ``spark-sql-kafka`` connector must be on
the classpath).  Landed message files - Parquet with ``msg_offset``,
``published_at`` and ``value`` - serve the same role for replays and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_ORDER = ("published_at", "partition", "msg_offset")


def topic_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> dict[str, str]:
    """Reader options of a Kafka topic.

    The comment service starts at the latest offset; pass ``"earliest"`` to
    replay the topic, or offsets per partition as JSON.
    """
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": starting_offsets}


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """Raw messages of a Kafka topic as a stream of (partition, msg_offset, published_at, value).

    Messages are spread over partitions, so a record is known by its partition
    and offset, and ``TOPIC_ORDER`` is the order of publishing.
    """
    raw = spark.readStream.format("kafka").options(**topic_options(bootstrap_servers, topic, starting_offsets)).load()
    return raw.select("partition", F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("published_at"),
                      F.col("value").cast("string").alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send (value) rows unkeyed to a Kafka topic (at-least-once)."""
    messages.select(F.col("value").cast("binary").alias("value")).write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()


def publish_to_files(messages: DataFrame, path: str, batch_id: int) -> str:
    """Land (id, value) messages as Parquet under ``batch=<id>``; a replayed batch overwrites itself."""
    target = f"{path.rstrip('/')}/batch={int(batch_id)}"
    messages.select("id", "value").write.mode("overwrite").parquet(target)
    return target
