"""Comment messages of the comment topic: decoding, quarantine and merging into the table.

A message is UTF-8 JSON ``{"id", "event_time", "airline", "text", "sentiment"}``.
It is well-formed when it is a JSON object whose ``id`` is a JSON integer.
Text fields keep their JSON strings; anything that is not a string becomes
NULL.  ``event_time`` is ``yyyy-MM-dd HH:mm:ss`` with an optional fraction,
read as UTC and truncated to milliseconds; anything else is NULL but the row
stays.  Parsing uses the VARIANT type, which keeps each value's JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosent.functions import format_second, parse_json_value, parse_second_text

COMMENT_COLUMNS = ("id", "event_time", "airline", "text", "sentiment")
COMMENT_SCHEMA = "id bigint, event_time timestamp, airline string, text string, sentiment string"


def _field_type(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_doc, '{path}'))")


def _string_field(name: str) -> Column:
    path = f"$.{name}"
    return F.when(_field_type(path) == "STRING",
                  F.expr(f"variant_get(_doc, '{path}', 'string')"))


def _with_doc(messages: DataFrame, value: str) -> DataFrame:
    doc = messages.withColumn("_doc", parse_json_value(value))
    return doc.withColumn("_ok", F.coalesce(_field_type("$.id") == "BIGINT", F.lit(False)))


def decode_messages(messages: DataFrame, value: str = "value",
                    keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Typed comment rows, one per well-formed message, repeats kept."""
    doc = _with_doc(messages, value).filter("_ok")
    return doc.select(
        *keep,
        F.expr("variant_get(_doc, '$.id', 'bigint')").alias("id"),
        parse_second_text(_string_field("event_time")).alias("event_time"),
        _string_field("airline").alias("airline"),
        _string_field("text").alias("text"),
        _string_field("sentiment").alias("sentiment"))


def message_rejects(messages: DataFrame, value: str = "value",
                    keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Messages that cannot become comments: not JSON, not an object, or no integer id."""
    return _with_doc(messages, value).filter(~F.col("_ok")).select(*keep, value)


def first_per_id(decoded: DataFrame, order_col: str = "msg_offset") -> DataFrame:
    """One row per id: the one with the least ``order_col`` (combined map-side)."""
    first = decoded.groupBy("id").agg(F.min(F.struct(order_col, *COMMENT_COLUMNS[1:])).alias("_m"))
    return first.select("id", *[F.col(f"_m.{c}").alias(c) for c in COMMENT_COLUMNS[1:]])


def new_comments(table: DataFrame, decoded: DataFrame, order_col: str = "msg_offset") -> DataFrame:
    """One row per id that the table does not hold yet: a primary-key insert where the first write wins.

    Once these rows are in the table, the same messages add nothing.
    """
    return first_per_id(decoded, order_col).join(table.select("id"), "id", "left_anti").select(*COMMENT_COLUMNS)


def missing_comments(table: DataFrame, archived: DataFrame) -> DataFrame:
    """Archived comments that the table doesn't hold, each once: file_name, id and the other comment columns.

    Archive ids restart in each file, so two comments are the same if their
    time (to the second), airline and text are equal; NULL equals ''.  Of
    repeats, the one with the least (file_name, id) is taken.
    """
    def same(df: DataFrame) -> DataFrame:
        return df.withColumns({"_time": F.date_trunc("second", "event_time"), "_airline": F.coalesce("airline", F.lit("")),
                               "_text": F.coalesce("text", F.lit(""))})

    key = ["_time", "_airline", "_text"]
    first = same(archived).groupBy(*key).agg(F.min(F.struct("file_name", *COMMENT_COLUMNS)).alias("_c"))
    return first.join(same(table.filter(F.col("event_time").isNotNull())).select(*key), key, "left_anti").select("_c.*")


def encode_messages(comments: DataFrame) -> DataFrame:
    """(id, value): the JSON message of each comment, keys in order, NULLs written as null.

    ``event_time`` is sent as ``yyyy-MM-dd HH:mm:ss`` in UTC without the fraction
    (a time already in that text form is sent as it is).
    """
    ts = F.col("event_time") if dict(comments.dtypes)["event_time"] == "string" \
        else format_second("event_time")
    body = F.struct(F.col("id"), ts.alias("event_time"),
                    F.col("airline"), F.col("text"), F.col("sentiment"))
    return comments.select("id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
