"""CSV files with line breaks inside quotes, each read by many tasks.

Whether a line break ends a record depends on all quotes before it, which is
why a reader usually takes such a file in one piece.  Here tasks read byte
ranges: a first pass counts the quotes of each range, so that a second one knows
whether its range begins inside quotes.  It puts whole records together on
the spot; only the few that cross a range or a batch are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerosent.session import work_dir

_PIECES = "file_no int, start long, no long, continues boolean, open boolean, record string"


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of batches of lines (file_no, start, odd, value), which arrive in file order.

    A piece ``continues`` the one before it, or is ``open`` to the next, where a record crosses a batch.
    """
    place, odd, no = None, 0, 0
    for batch in batches:
        file_no, start, begins_odd = (batch.column(i).to_numpy() for i in range(3))
        new_range = np.flatnonzero((np.diff(file_no) != 0) | (np.diff(start) != 0)) + 1
        for a, b in zip([0, *new_range], [*new_range, len(batch)]):
            if a == b:
                continue
            if place != (file_no[a], start[a]):
                place, odd, no = (file_no[a], start[a]), int(begins_odd[a]), 0
            lines = batch.column(3).slice(a, b - a)
            inside = (odd + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
            ends = np.flatnonzero(inside == 0) + 1
            bounds = np.concatenate([[0], ends, [b - a] if inside[-1] else []]).astype(np.int32)
            n = len(bounds) - 1
            continues, open_ = np.zeros(n, bool), np.zeros(n, bool)
            continues[0], open_[-1] = odd, inside[-1]
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays([lines]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, place[0], np.int32)), pa.array(np.full(n, place[1], np.int64)), pa.array(np.arange(no, no + n)),
                 pa.array(continues), pa.array(open_), pc.binary_join(lists, "\n")],
                ["file_no", "start", "no", "continues", "open", "record"])
            odd, no = int(inside[-1]), no + n


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text, with ``first`` marking each file's first one.

    Records end at a line feed outside quotes; a carriage return before it goes,
    as do empty lines.  Every quote must belong to a quoted field.  The records
    are written once to the working folder, so later steps don't read the files again.
    """
    lines = spark.read.text(path, lineSep="\n") \
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = work_dir(spark, "csv_ranges")
    # one row for each range of spark.sql.files.maxPartitionBytes: small enough to number in one task and to broadcast
    lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")) \
        .select("file", "start", F.coalesce(F.sum("quotes").over(before) % 2, F.lit(0)).cast("int").alias("odd")) \
        .withColumn("file_no", F.dense_rank().over(Window.orderBy("file"))).write.parquet(ranges)
    # Ranges can change if the cluster grows between the passes: better to fail than to misread.
    known = F.coalesce("odd", F.raise_error(F.lit("the files were split differently this time; read them again")).cast("int"))
    pieces = work_dir(spark, "csv_records")
    lines.join(F.broadcast(spark.read.parquet(ranges)), ["file", "start"], "left") \
        .select("file_no", "start", known.alias("odd"), "value").mapInArrow(_join_lines, _PIECES).write.parquet(pieces)

    stored = spark.read.schema(_PIECES).parquet(pieces)
    crosses = F.col("continues") | F.col("open")
    first = (F.col("start") == 0) & (F.col("no") == 0)
    whole = stored.filter(~crosses).select(first.alias("first"), "record")
    begun = F.count_if(~F.col("continues")).over(Window.partitionBy("file_no").orderBy("start", "no"))
    joined = stored.filter(crosses).withColumn("_nth", begun).groupBy("file_no", "_nth") \
        .agg(F.max(first).alias("first"), F.sort_array(F.collect_list(F.struct("start", "no", "record"))).alias("_p")) \
        .select("first", F.array_join("_p.record", "\n").alias("record"))
    return whole.unionByName(joined).withColumn("record", F.regexp_replace("record", "\r$", "")).filter("record <> ''")


#: Types that a value can have, narrowest first, and its form; what fits none is a string.
_FORMS = {"int": r"^[+-]?\d+$", "bigint": r"^[+-]?\d+$", "double": r"^([+-]?[\d.]+([eE][+-]?\d+)?|NaN|-?Infinity)$",
          "date": r"^\d{4}-\d\d-\d\d$", "timestamp": r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d", "boolean": "^(?i)(true|false)$"}
_KINDS = [*_FORMS, "string"]
#: Types whose values can share a column, which then has the widest of them.
_FAMILIES = (("int", "bigint", "double"), ("date", "timestamp"), ("boolean",))


def infer_types(text: DataFrame) -> dict[str, str]:
    """The narrowest type that holds every value of each text column, in one pass; NULLs fit any."""
    def kind(value: Column) -> Column:
        fits = F.when(value.isNull(), F.lit(None).cast("int"))
        for i, (name, form) in enumerate(_FORMS.items()):
            fits = fits.when(value.rlike(form) & value.try_cast(name).isNotNull(), i)
        return fits.otherwise(len(_FORMS))

    kinds = text.select(*[kind(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(text.columns)])
    ends = kinds.agg(*[F.struct(F.min(i), F.max(i)) for i in kinds.columns]).first()
    types = {}
    for column, (least, most) in zip(text.columns, ends):
        found = set() if least is None else {_KINDS[least], _KINDS[most]}
        types[column] = _KINDS[most] if found and any(found <= set(family) for family in _FAMILIES) else "string"
    return types
