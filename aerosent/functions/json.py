"""JSON texts as Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_value(c) -> Column:
    """The one JSON value that a text holds, or NULL if it holds anything else.

    Spark's parser stops after the first value, so ``{} trailing`` would pass.
    It is therefore read as the first element of an array whose second one is
    the text's own hash, with which no text can close that array itself.
    """
    text = F.col(c) if isinstance(c, str) else c
    own = F.xxhash64(text)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), own.cast("string"), F.lit("]"))),
                             "$", "array<variant>")
    return F.when((F.size(pair) == 2) & (F.try_variant_get(pair[1], "$", "bigint") == own), pair[0])
