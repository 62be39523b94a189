"""CSV sources and sinks: the labelled post export and the comment archive.

The comment archive is what the crawler appends: header-less CSV rows in the
order id, event_time, airline, text, sentiment, quoted only where needed
(comma, quote, CR or LF), quotes doubled, lines ending in CRLF.  The files
begin with a header that names the columns in the wrong order, so they are
always read by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerosent.functions import format_second, parse_second_text
from aerosent.sources.split_csv import csv_records, infer_types

ARCHIVE_FIELDS = ("id", "event_time", "airline", "text", "sentiment")
ARCHIVE_TEXT_SCHEMA = "id string, event_time string, airline string, text string, sentiment string"
# The header line the crawler writes at the top of each archive file.
ARCHIVE_HEADER = "id,sentiment,airline,text,event_time"


def read_posts_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A labelled post export: CSV with a header, quoted multi-line fields, doubled quotes.

    A large file is read by many tasks (see ``sources.split_csv``).  Column types
    are inferred from all values unless ``schema`` is given, which saves a pass
    over the data; values that don't fit it read as NULL, as do empty fields.
    """
    options = {"quote": '"', "escape": '"'}
    if schema:
        types = {f.name: f.dataType for f in StructType.fromDDL(schema)}
    else:
        types = dict.fromkeys(spark.read.options(header="true", **options).csv(path).columns)
    fields = ", ".join(f"`{c.replace('`', '``')}` string" for c in types)
    text = csv_records(spark, path).filter(~F.col("first")).select(F.from_csv("record", fields, options).alias("_f")) \
        .select("_f.*")
    text = text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in types])
    types = types if schema else infer_types(text)
    return text.select(*[F.col(f"`{c}`").try_cast(kind).alias(c) for c, kind in types.items()])


def archive_rows(comments: DataFrame) -> DataFrame:
    """Comments in archive field order, the time as ``yyyy-MM-dd HH:mm:ss`` (UTC, no fraction)."""
    ts = F.col("event_time") if dict(comments.dtypes)["event_time"] == "string" \
        else format_second("event_time")
    return comments.select(F.col("id").cast("string").alias("id"), ts.alias("event_time"),
                           "airline", "text", "sentiment")


def _csv_line(columns) -> Column:
    """One CSV record of text columns, quoted only where needed; NULL and '' are empty fields.

    Spark's CSV writer turns a line feed inside a value into the file's line
    end, so the record is put together here, which keeps every value as it is.
    """
    def field(c):
        quoted = F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(F.col(c).rlike('[,"\r\n]'), quoted).otherwise(F.col(c)), F.lit(""))

    return F.concat_ws(",", *[field(c) for c in columns])


def append_archive(comments: DataFrame, path: str, batch_id: int) -> str:
    """Append comments to the archive as header-less CSV files of batch ``batch_id``.

    Each batch writes its own folder ``batch=<id>`` in overwrite mode, so a
    replayed batch rewrites the same files instead of adding a second copy,
    while a new batch id appends.
    """
    target = f"{path.rstrip('/')}/batch={int(batch_id)}"
    archive_rows(comments).select(_csv_line(ARCHIVE_FIELDS).alias("value")) \
        .write.mode("overwrite").option("lineSep", "\r\n").text(target)
    return target


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Archive CSV files read back by position (any header line is skipped).

    Fields stay text; empty fields read as NULL.
    """
    raw = spark.read.schema(ARCHIVE_TEXT_SCHEMA).option("header", "false") \
        .option("multiLine", "true").option("escape", '"').option("quote", '"') \
        .option("lineSep", "\r\n") \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .csv(path)
    return raw.filter(~((F.col("id") == "id") & (F.col("event_time") == "sentiment")))


# ---------------------------------------------------------------------------
# Archive files stored as appended blocks
# ---------------------------------------------------------------------------

def _segments(blocks: DataFrame) -> DataFrame:
    """Split every block at LF into segments; all but the last end with an LF."""
    parts = F.split(F.col("content"), "\n", -1)
    seg = blocks.select("file_name", "block_id", F.posexplode(parts).alias("seg_no", "seg"),
                        F.size(parts).alias("_n"))
    return seg.withColumn("ends_line", F.col("seg_no") < F.col("_n") - 1).drop("_n") \
        .withColumn("quotes", F.length("seg") - F.length(F.replace("seg", F.lit('"'), F.lit(""))))


def archive_records(blocks: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Rebuild CSV records of archive files stored as (file_name, block_id, content) blocks.

    A file is its blocks' content in block_id order.  A record ends at an LF
    (or CRLF) outside quotes, so the quote parity at each line end decides.
    Both the parity and the record number are running sums over a file's
    lines, computed with range-partitioned scans: a long file is spread over
    many tasks and never concatenated in one place.  Each record is then
    assembled from its own few line segments.

    Returns (file_name, record_no, record) with the line end removed.
    """
    from aerosent.operators.scans import running_aggregates

    seg = _segments(blocks)
    parity = running_aggregates(seg, ["block_id", "seg_no"], {"_q": ("sum", F.col("quotes"))},
                                partition_cols=["file_name"], inclusive=True, num_ranges=num_ranges)
    ends = parity.withColumn("_end", (F.col("ends_line") & (F.col("_q") % 2 == 0)).cast("long"))
    numbered = running_aggregates(ends, ["block_id", "seg_no"], {"record_no": ("sum", F.col("_end"))},
                                  partition_cols=["file_name"], inclusive=False,
                                  num_ranges=num_ranges)
    piece = F.concat(F.col("seg"), F.when(F.col("ends_line"), F.lit("\n")).otherwise(F.lit("")))
    records = numbered.groupBy("file_name", "record_no").agg(
        F.sort_array(F.collect_list(F.struct("block_id", "seg_no", piece.alias("p")))).alias("_ps"))
    text = F.array_join(F.transform("_ps", lambda x: x["p"]), "")
    return records.select("file_name", "record_no",
                          F.regexp_replace(text, "\r?\n$", "").alias("record"))


def _field_count(record) -> F.Column:
    """Fields of a CSV record: commas outside quoted sections, plus one."""
    # Unrolled and possessive, so long quoted fields cannot exhaust the regex stack.
    unquoted = F.regexp_replace(record, '"[^"]*+(?:""[^"]*+)*+"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def parse_archive_blocks(blocks: DataFrame, num_ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse block-stored archive files by position; returns ``(rows, rejects)``.

    rows: (file_name, id, event_time, airline, text, sentiment) for records with
    exactly five fields, a whole-number id and a ``yyyy-MM-dd HH:mm:ss`` time.
    A first line equal to the archive header and empty lines are skipped.
    Empty fields are NULL; other values are kept unchanged.  rejects:
    (file_name, record_no, record) for every other record.
    """
    rec = archive_records(blocks, num_ranges)
    rec = rec.filter(~((F.col("record_no") == 0) & (F.col("record") == ARCHIVE_HEADER))) \
        .filter(F.length(F.regexp_replace("record", "\r", "")) > 0)
    opts = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    parsed = rec.withColumn("_f", F.from_csv("record", ARCHIVE_TEXT_SCHEMA, opts)) \
        .withColumn("_nf", _field_count(F.col("record")))
    id_ok = F.coalesce(F.col("_f.id").rlike(r"^[+-]?\d+$"), F.lit(False)) \
        & F.col("_f.id").try_cast("long").isNotNull()
    ts = parse_second_text(F.col("_f.event_time"), allow_fraction=False)
    good = (F.col("_nf") == 5) & id_ok & ts.isNotNull()
    checked = parsed.withColumn("_good", good).withColumn("_ts", ts)

    def blank_null(c):
        return F.nullif(F.col(f"_f.{c}"), F.lit(""))

    rows = checked.filter("_good").select(
        "file_name", F.col("_f.id").cast("long").alias("id"), F.col("_ts").alias("event_time"),
        blank_null("airline").alias("airline"), blank_null("text").alias("text"),
        blank_null("sentiment").alias("sentiment"))
    rejects = checked.filter(~F.col("_good")).select("file_name", "record_no", "record")
    return rows, rejects
