"""Compare a Spark result with the same result stated in SQL and run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("stream_comments", "airline_posts", "listing_pages", "comment_messages",
          "archive_blocks", "source_map", "sentiment_lexicon", "word_vectors")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    table = df.toArrow()
    return Counter(tuple(norm(r[c]) for c in table.column_names) for r in table.to_pylist())


def duck_rows(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, label=""):
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())}; "
                             f"unexpected {extra}; missing {missing}")
