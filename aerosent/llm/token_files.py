"""Token ids packed into Arrow files of equal-length sequences.

Documents are encoded in ascending order of their id, each closed by an end id,
and laid end to end into sequences of fixed length.  A file holds the sequences
as fixed-size lists, with a mask that is false where the last one is padded, so
a reader maps the file and takes any sequence, or any document's span, without
copying or decoding the rest.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerosent.llm.storage import saved
from aerosent.session import work_dir

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 256
#: Words and word parts that a worker remembers, in some 200 MB.
CACHED_WORDS, CACHED_PARTS = 800_000, 500_000
#: A space between two visible characters: byte-level BPE never joins what lies on its two sides.
_GAP = re.compile(r"(?<=\S) (?=\S)")
_TWO_SPACES = re.compile(r"\s\s")
#: Parts of a word with its leading space that BPE keeps apart: letters and digits, and what else
#: there is with the letters that follow it.
_PARTS = re.compile(r" ?[^\W_]+|(?:(?!(?<=\S) [^\W_])[\W_])+[^\W_]*")
#: How byte-level BPE writes a space.
SPACE = "Ġ"
_PROBE = "It's  a test:\n\n  2²x_y <b>Über</b>.\tEnd\n"


def _byte_letters() -> dict[int, int]:
    """The letters that byte-level BPE writes for bytes: visible ones stand for themselves."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts with a GPT-2 style byte-level BPE tokenizer.

    It remembers the ids of words and of their parts, so the tokenizer sees
    each part once, not once per occurrence.  Texts that hold one of the
    tokenizer's special strings go to it whole.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        self.tokenizer, self.type = Tokenizer.from_str(tokenizer_json), "H" if dtype.itemsize == 2 else "I"
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters, self.words, self.parts = _byte_letters(), {}, {}
        if self.encode([_PROBE]) != [self._whole(_PROBE)]:
            raise ValueError("the tokenizer splits texts in another way than byte-level BPE")

    def _whole(self, text: str) -> bytes:
        return array(self.type, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """A word of letters with its leading space: one unit for BPE, so there is no need to split it again."""
        unit = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array(self.type, [t.id for t in self.tokenizer.model.tokenize(SPACE + unit)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Any other word with its leading space, part by part."""
        ids = []
        for part in _PARTS.findall(" " + word):
            if part[0] == " " and part[1:].isalpha():
                known = self.words.get(part[1:])
                if known is None:
                    known = self.words[part[1:]] = self._letters(part[1:])
            else:
                known = self.parts.get(part)
                if known is None:
                    known = self.parts[part] = self._whole(part)
            ids.append(known)
        return b"".join(ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian numbers."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
        texts = [t or "" for t in texts]
        split = [None if any(s in t for s in self.special) else _GAP.split(t) if _TWO_SPACES.search(t) else t.split(" ")
                 for t in texts]
        starts = [self._whole(t if words is None else words.pop(0)) for t, words in zip(texts, split)]
        for word in set().union(*filter(None, split)).difference(self.words):
            self.words[word] = self._letters(word) if word.isalpha() else self._word(word)
        known = self.words.__getitem__
        return [start + b"".join(map(known, words)) if words else start for start, words in zip(starts, split)]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str, dtype: np.dtype) -> TextEncoder:
    """The encoder of a worker process, which keeps what it has learnt from task to task."""
    return TextEncoder(tokenizer_json, dtype)


def arrow_path(path: str) -> str:
    """A path that Spark writes to as Arrow names it: s3a:// and s3n:// are s3://, and dbfs:/ is mounted at /dbfs/."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme.lower() in ("s3a", "s3n"):
        return f"s3:{rest}"
    return f"/dbfs/{rest.lstrip('/')}" if colon and scheme.lower() == "dbfs" else path


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    path = arrow_path(path)
    return pyarrow.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
        pyarrow.fs.LocalFileSystem(), path)


class SequenceWriter:
    """Lays ids end to end and writes them as sequences of equal length."""

    def __init__(self, path: str, dtype: np.dtype, length: int) -> None:
        self.dtype, self.length, self.waiting, self.size = dtype, length, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        files, name = _open(path)
        files.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.stream = files.open_output_stream(name)
        self.file = pa.ipc.new_file(self.stream, self.schema)

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= self.length * self.dtype.itemsize * SEQUENCES_PER_BATCH:
            self._write(SEQUENCES_PER_BATCH * self.length)

    def _write(self, at_once: int) -> None:
        """Write full batches; at_once of 0 writes what is left, padded."""
        ids = np.frombuffer(b"".join(self.waiting), self.dtype)
        whole = len(ids) // at_once * at_once if at_once else len(ids)
        for i in range(0, whole, SEQUENCES_PER_BATCH * self.length):
            part = ids[i: min(whole, i + SEQUENCES_PER_BATCH * self.length)]
            pad = -len(part) % self.length
            mask = np.arange(len(part) + pad) < len(part)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (np.pad(part, (0, pad)), mask)]
            self.file.write_batch(pa.record_batch(columns, schema=self.schema))
        self.waiting = [ids[whole:].tobytes()]
        self.size = len(self.waiting[0])

    def close(self) -> None:
        self._write(0)
        self.file.close()
        self.stream.close()


class SequenceReader:
    """Random access to one file: sequences by number, spans of ids by position."""

    def __init__(self, path: str) -> None:
        files, name = _open(path)
        local = isinstance(files, pyarrow.fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(name) if local else files.open_input_file(name))
        self.length = self.file.schema.field("ids").type.list_size
        self.last: tuple[int, np.ndarray] = (-1, np.zeros(0))

    def _batch(self, i: int) -> np.ndarray:
        if self.last[0] != i:
            self.last = (i, self.file.get_batch(i).column(0).flatten().to_numpy())
        return self.last[1]

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        row = self.file.get_batch(i // SEQUENCES_PER_BATCH).slice(i % SEQUENCES_PER_BATCH, 1)
        return tuple(row.column(k).flatten().to_numpy(zero_copy_only=not k) for k in (0, 1))

    def span(self, start: int, n: int) -> np.ndarray:
        """The n ids from position start on."""
        size, parts = SEQUENCES_PER_BATCH * self.length, []
        while n > 0:
            part = self._batch(start // size)[start % size:][:n]
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 2,
                      length: int = SEQUENCE, key: str = "doc_id") -> DataFrame:
    """Encode docs into files below folder; returns the index of the documents in them.

    folder must be shared by all executors; by default it is a new one below
    spark.checkpoint.dir.  It lies in a store that Arrow can write to (see arrow_path).  The index has the key, part (files in ascending order
    of the key), file, at (position in the file) and n_tokens (with the end id).
    A NULL text is an empty one: its end id alone.  NULL keys come first; rows
    that share a key follow each other.  A task that runs again writes a file of
    its own, and the index names the one that counts.
    """
    from tokenizers import Tokenizer

    folder = folder or work_dir(docs.sparkSession, "token-files")
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    dtype = np.dtype("<u2" if max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    tokenizer = docs.sparkSession.sparkContext.broadcast(text)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer.value, dtype), np.array([end_id], dtype).tobytes()
        part, writer, at = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                if writer is None and len(rows):
                    name = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
                    writer = SequenceWriter(name, dtype, length)
                sizes = []
                for ids in encoder.encode(rows.column(1).to_pylist()):
                    writer.add(ids + end)
                    sizes.append(len(ids) // dtype.itemsize + 1)
                starts = at + np.cumsum([0, *sizes])
                at = int(starts[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([part] * len(rows), pa.int32()), pa.array([name] * len(rows), pa.string()),
                     pa.array(starts[:-1], pa.int64()), pa.array(sizes, pa.int64())], ["key", "part", "file", "at", "n_tokens"])
        if writer:
            writer.close()

    order = [F.col("key"), F.xxhash64("text")]  # the hash lets many rows of one key spread over files
    index = (docs.select(F.col(key).alias("key"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(run, f"key {kind}, part int, file string, at long, n_tokens long"))
    return saved(index, "token-index").withColumnRenamed("key", key)


def read_token_spans(index: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of an index, read from its file: key, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it; ids_crc32 is the CRC-32 of
    its ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
             .select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: tuple[str, SequenceReader | None] = ("", None)
        for batch in batches:
            sums = []
            for file, at, n in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                if opened[0] != file:
                    opened = (file, SequenceReader(file))
                sums.append(zlib.crc32(opened[1].span(at, n).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 1, 3, 4)), pa.array(sums, pa.int64())],
                                             ["key", "part", "at", "n_tokens", "ids_crc32"])

    kind = index.schema[key].dataType.simpleString()
    read = (index.select(F.col(key).alias("key"), "part", "file", "at", "n_tokens")
            .mapInArrow(run, f"key {kind}, part int, at long, n_tokens long, ids_crc32 long"))
    return (read.join(parts, "part")
            .select(F.col("key").alias(key), (F.col("at") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"))
