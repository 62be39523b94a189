"""Language identification with naive Bayes over hashed character n-grams.

Letters keep their lower-case form, everything else becomes a word boundary.
Each document is a sparse row of n-gram buckets (one to three characters);
its score per language is the sum of those buckets' log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosent.llm.textbytes import TextSlice, stretches, text_slices

BUCKETS = 1 << 16
UNKNOWN = "und"
_codes: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or 0 for what isn't a letter."""
    if not _codes:
        table = np.zeros(0x110000, dtype=np.uint32)
        for i in range(0x32400):  # no letters are assigned above
            if (c := chr(i)).isalpha():
                low = c.lower()
                table[i] = ord(low) if len(low) == 1 else i
        _codes.append(table)
    return _codes[0]


def ngram_rows(part: TextSlice) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """N-gram buckets at each character, for n of 1 to 3; where each text starts; whether it has letters.

    Bucket 0 stands for n-grams without letters and counts for nothing.
    """
    raw = part.data.tobytes()
    texts = [raw[a:b].decode("utf-8", "replace") + "\n\n\n" for a, b in zip(part.offsets, part.offsets[1:])]
    ends = np.cumsum([len(t) for t in texts])
    chars = _letter_codes()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    starts = np.concatenate([[0], ends[:-1]])
    value, some, rows = np.zeros(len(chars), np.uint32), np.zeros(len(chars), bool), []
    for n in range(3):
        moved = np.append(chars[n:], np.zeros(n, np.uint32))
        value = value * np.uint32(0x01000193) + moved + np.uint32(n + 1)
        some = some | (moved > 0)
        row = ((value * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
        row = np.where(some, np.maximum(row, 1), 0)
        for pad in (1, 2, 3):  # n-grams that begin in the padding reach into the next text
            row[ends - pad] = 0
        rows.append(row)
    return rows, starts, np.logical_or.reduceat(chars > 0, starts)


@dataclass
class LanguageModel:
    """Languages, and per n-gram bucket its log probability in each."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, part: TextSlice) -> tuple[list[str], np.ndarray]:
        """Best language and its posterior probability; `und` and 0 without letters."""
        if not self.languages:
            return [UNKNOWN] * len(part), np.zeros(len(part))
        total, letters = np.zeros((len(part), len(self.languages))), np.zeros(len(part), bool)
        for piece in stretches(part):
            rows, starts, some = ngram_rows(piece)
            total += sum(np.add.reduceat(self.weights[row], starts, axis=0, dtype=np.float64) for row in rows)
            letters |= some
        best = total.argmax(axis=1)
        share = 1 / np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700)).sum(axis=1)
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)], np.where(letters, share, 0.0))


def fit_language(docs: DataFrame, docs_per_language: int = 1000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from documents with text and lang.

    About docs_per_language documents of each language count (all, if there are
    fewer): those whose id has a hash below that share of its range, so no task
    gathers a language.  The n-grams are counted on the executors.  Those get a
    number per language, far less than the model's column for it.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    share = known.groupBy("lang").agg((docs_per_language / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for part in (piece for part in text_slices(batch.column(1)) for piece in stretches(part)):
                rows, starts, _ = ngram_rows(part)
                text = np.repeat(np.arange(len(part)), np.diff(np.append(starts, len(rows[0]))))
                own = names[part.first: part.first + len(part)]
                for name in set(own):
                    mine = (own == name)[text]
                    total = sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                    for row in rows:
                        total += np.bincount(row[mine], minlength=BUCKETS)
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])],
                ["lang", "bucket", "n"])

    counts = (known.select("lang", "doc_id", "text").join(F.broadcast(share), "lang").where(draw < F.col("_share")).select("lang", "text")
              .mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), smoothing)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    table[0] = 0
    weights = np.log(np.maximum(table, 1e-300) / table.sum(axis=0)) if languages else table
    weights[0] = 0
    return LanguageModel(languages, weights.astype(np.float32))


def detect_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Columns keep of docs (doc_id by default; NULLs stay) with lang_pred and score.

    A NULL text, or one without a letter, is `und` with score 0.  Only the texts
    leave the JVM; other columns don't pass through Python.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(part) for part in text_slices(texts)]
        names = pa.array([name for names, _ in found for name in names], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate([score for _, score in found] or [[]]), pa.float64())],
                                          ["lang_pred", "score"])

    # marked as nondeterministic, it runs once a row even where a filter uses the result
    found = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    columns = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep or ["doc_id"])]
    return (docs.select(*columns, found("text").alias("found")).select(*(f"k{i}" for i in range(len(columns))), "found.*")
            .toDF(*(keep or ["doc_id"]), "lang_pred", "score"))
