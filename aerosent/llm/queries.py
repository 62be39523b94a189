"""Jobs over a folder of corpus tables, each with the signature job(spark, tables_dir).

They read <tables_dir>/documents.parquet, labels, embeddings, pages and
benchmark, and run an operator of this package over every row.  Jobs that need
a tokenizer take its folder from the argument or from TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosent.llm.decontamination import find_benchmark_passages
from aerosent.llm.language import detect_language, fit_language
from aerosent.llm.lexical_search import search_documents
from aerosent.llm.license_scan import scan_licenses
from aerosent.llm.main_text import main_text
from aerosent.llm.mixing import mix_sources
from aerosent.llm.near_duplicates import near_duplicates
from aerosent.llm.sharding import assign_shards, balanced_tree
from aerosent.llm.token_counts import count_tokens
from aerosent.llm.token_files import read_token_spans, write_token_files
from aerosent.llm.toxicity import fit_toxicity, score_toxicity
from aerosent.llm.vector_search import search_vectors
from aerosent.sources.tables import read_table


def id_fold(folds: int) -> Column:
    """Which of `folds` parts a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(id_fold(5) != 0))
    return (score_toxicity(docs, model).withColumn("held_out", id_fold(5) == 0)
            .select("doc_id", "held_out", "score", "predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language(docs.where(id_fold(4) != 2))
    return (detect_language(docs, model).withColumn("held_out", id_fold(4) == 2)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in eight shards, and where it goes if a ninth joins."""
    return (assign_shards(read_table(spark, tables_dir, "documents"), balanced_tree(8))
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a context of 4,096."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/piece_bpe_32k.model", limit=4096)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return search_vectors(read_table(spark, tables_dir, "embeddings"), k=5, every=50, scale=256)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to sequence files, and check them by reading them back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return read_token_spans(write_token_files(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mixture with source weights 5, 2, 1 in turn takes each document, three times at most."""
    docs = read_table(spark, tables_dir, "documents")
    return (mix_sources(docs, weights=(5, 2, 1), max_epochs=3)
            .select("doc_id", "size", "source_size", "target", "taken", "source", "repeats"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text(read_table(spark, tables_dir, "pages"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return (near_duplicates(read_table(spark, tables_dir, "documents"), words=3, threshold=85)
            .select("doc_id", "n_shingles", "component_id", "kept"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the passage and where it is."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return (scan_licenses(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)
