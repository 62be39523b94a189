"""Turn raw documents into a sharded training corpus.

run(spark, tables_dir) applies STAGES in order to <tables_dir>/documents.parquet.
Each stage gets what the one before kept, written as Parquet and read again, so
a lost executor costs no more than the stage at hand.  All stages but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosent.llm.decontamination import find_benchmark_passages
from aerosent.llm.language import UNKNOWN, detect_language, fit_language
from aerosent.llm.mixing import mix_sources
from aerosent.llm.near_duplicates import drop_near_duplicates, row_hash
from aerosent.llm.sharding import balanced_tree, shard_of
from aerosent.llm.storage import broadcast_keys, saved
from aerosent.sources.tables import read_table

SHARDS = 8


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language (no text, or not one letter) and fill in a missing lang."""
    model = fit_language(docs)
    found = detect_language(docs.select(F.struct(*docs.columns).alias("_document"), "text"), model, ["_document"])
    if model.languages:
        found = found.where(F.col("lang_pred") != UNKNOWN)
    else:  # nothing to learn from: only texts without a letter are in no language for certain
        found = found.withColumn("lang_pred", F.lit(None).cast("string")).where(F.col("_document.text").rlike(r"\p{L}"))
    return found.select(*(F.coalesce(f"_document.{c}", "lang_pred").alias(c) if c == "lang" else F.col("_document")[c].alias(c)
                          for c in docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs, words=5, threshold=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of <tables_dir>/benchmark.parquet."""
    keyed = docs.select(row_hash().alias("doc_id"), "text")
    leaks = find_benchmark_passages(keyed, read_table(spark, tables_dir, "benchmark"))
    leaks = saved(leaks.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    keyed = docs.select(row_hash().alias("_row"), F.struct(*docs.columns).alias("_document"))
    return keyed.join(broadcast_keys(leaks), "_row", "left_anti").select("_document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2, 1 in turn, with three passes at most."""
    mixed = mix_sources(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_document")), (5, 2, 1), 3)
    return (mixed.where(F.col("repeats") > 0)
            .select("_document", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("_document.*"))


def assign_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard each document belongs to; copies of a document share it."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), balanced_tree(SHARDS)))


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("mixture", mix_to_weights),
    ("shards", assign_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
