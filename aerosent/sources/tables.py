"""Reading the Parquet tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a directory of ``<name>.parquet`` tables.

    Plans built on the result keep only the columns they use, and equality
    filters reach the scan, so a narrow query reads a narrow slice.
    """
    return spark.read.parquet(table_path(tables_dir, name))
