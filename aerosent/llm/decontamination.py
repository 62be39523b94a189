"""Benchmark passages in documents, found by counting shared q-grams.

If a passage of m characters occurs in a text with at most e edits, the two
share at least m - q + 1 - q * e q-grams whose offsets differ by no more than e
(the q-gram lemma).  Shared q-grams are counted in overlapping bands of such
diagonals; bands with enough of them are verified by an alignment that is
banded itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosent.llm.textbytes import WHITE, TextSlice, text_slices

Q = 8
#: Items are searched in overlapping parts: any copied run of PART + STEP - 1 bytes holds a whole part.
PART, STEP = 128, 64
ITEMS_PER_PASS = 10_000
#: Places of shared q-grams that are counted at once.
HITS = 1 << 22
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[WHITE] = 32


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with each run of white space as one space and longer runs of any byte as three of it.

    Such runs say little, but would share their q-grams with each other in every
    place.  Also returns where each text now starts, and where each byte was.
    """
    data = _FOLD[data]
    same = np.diff(data, prepend=0) == 0
    same[offsets[:-1][offsets[:-1] < len(data)]] = False
    fourth = same.copy()
    fourth[1:] &= same[:-1]
    fourth[2:] &= same[:-2]
    fourth[:2] = False
    kept = np.flatnonzero(~(fourth | same & (data == 32)))
    return data[kept], np.searchsorted(kept, offsets), kept


def _qgrams(data: np.ndarray) -> np.ndarray:
    """The Q bytes at each position as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(data) - Q + 1,), "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


def _slot(grams: np.ndarray, size: int) -> np.ndarray:
    """A place for each q-gram in a table of size 2**n."""
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - size.bit_length())


def _between_words(text: np.ndarray, at: int) -> bool:
    """Whether no word of a UTF-8 text runs across a position."""
    before = text[max(0, at - 4): at].tobytes().decode("utf-8", "ignore")
    after = text[at: at + 4].tobytes().decode("utf-8", "ignore")
    return not (before[-1:].isalnum() and after[:1].isalnum())


@dataclass
class PassageIndex:
    """The q-grams of benchmark parts, with each one's budget of edits, and the items too short for a q-gram."""

    items: np.ndarray
    whole: np.ndarray
    parts: list[np.ndarray]
    edits: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    postings: np.ndarray
    table: np.ndarray
    tiny: dict[int, dict[int, list[int]]]

    @classmethod
    def build(cls, items: list[tuple[int, str]], edit_rate: float) -> PassageIndex:
        owners, whole, parts, tiny = [], [], [], {}
        for item, text in items:
            raw = np.frombuffer(text.strip().lower().encode("utf-8", "replace"), np.uint8)
            data = fold(raw, np.array([0, len(raw)]))[0]
            if len(data) >= Q:
                last = max(0, len(data) - PART)
                own = [data[i: i + PART] for i in (*range(0, last, STEP), last)]
                owners += [item] * len(own)
                whole += [len(own) == 1] * len(own)
                parts += own
            elif len(data):
                tiny.setdefault(len(data), {}).setdefault(int.from_bytes(data.tobytes(), "little"), []).append(item)
        lengths = np.array([len(p) for p in parts], np.int64)
        edits = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - Q) // (2 * Q))
        flat = np.concatenate([_qgrams(p) for p in parts]) if parts else np.zeros(0, np.uint64)
        counts = lengths - Q + 1
        part = np.repeat(np.arange(len(parts)), counts)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.argsort(flat, kind="stable")
        grams, starts = np.unique(flat[order], return_index=True)
        table = np.zeros(1 << max(16, (16 * len(grams)).bit_length()), bool)
        table[_slot(grams, len(table))] = True
        return cls(np.array(owners, np.int64), np.array(whole, bool), parts, edits, grams, np.append(starts, len(flat)),
                   np.stack([part, place], axis=1).astype(np.int32)[order], table, tiny)

    def find(self, texts: TextSlice) -> dict[tuple[int, int], tuple[int, int]]:
        """Edits and position (bytes) of the best passage for each row of a slice and item found in it."""
        data, offsets, kept = fold(texts.data, texts.offsets)
        found: dict[tuple[int, int], tuple[int, int]] = {}

        def add(row: int, item: int, cost: int, at: int) -> None:
            spot = (cost, int(kept[at] - texts.offsets[row]))
            found[row, item] = min(found.get((row, item), spot), spot)

        def row_of(at: np.ndarray) -> np.ndarray:
            return np.searchsorted(offsets, at, side="right") - 1

        def apart(row: int, at: int, end: int) -> bool:
            text, low = data[offsets[row]: offsets[row + 1]], offsets[row]
            return _between_words(text, at - low) and _between_words(text, end - low)

        grams = _qgrams(data)
        if self.tiny:
            padded = _qgrams(np.append(data, np.zeros(Q - 1, np.uint8)))
            for size, items in self.tiny.items():
                value = padded & np.uint64((1 << 8 * size) - 1)
                for at in np.flatnonzero(np.isin(value, np.array(list(items), np.uint64))).tolist():
                    row = int(row_of(at))
                    if at + size <= offsets[row + 1] and apart(row, at, at + size):
                        for item in items[int(value[at])]:
                            add(row, item, 0, at)
        at = np.flatnonzero(self.table[_slot(grams, len(self.table))])
        if not len(at) or not len(self.grams):
            return found
        g = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[g] == grams[at]
        part, band, n = self._bands(at[real], g[real])
        lengths = np.array([len(p) for p in self.parts])
        enough = n >= lengths[part] - Q + 1 - Q * self.edits[part]
        part, start = part[enough], band[enough] * (self.edits[part[enough]] + 1) - PART
        row = row_of(np.clip(start + lengths[part] // 2, 0, len(data) - 1))
        exact = self.edits[part] == 0
        for r, p, s in zip(*(x[exact].tolist() for x in (row, part, start))):
            end = s + len(self.parts[p])
            if offsets[r] <= s and end <= offsets[r + 1] and np.array_equal(data[s: end], self.parts[p]) and (
                    not self.whole[p] or apart(r, s, end)):
                add(r, int(self.items[p]), 0, s)
        part, start, row = part[~exact], start[~exact], row[~exact]
        if len(part):
            cost, begin = self._align(data, part, start, offsets[row], offsets[row + 1])
            good = cost <= self.edits[part]
            for r, item, c, s in zip(*(x[good].tolist() for x in (row, self.items[part], cost, begin))):
                add(r, item, c, s)
        return found

    def _bands(self, at: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts, bands of diagonals and how many q-grams they share there, for q-grams of the index at positions of a text."""
        lots, total = [], np.cumsum(self.starts[gram + 1] - self.starts[gram])
        for lot in np.split(np.arange(len(at)), np.flatnonzero(np.diff(total // HITS)) + 1):
            count = self.starts[gram[lot] + 1] - self.starts[gram[lot]]
            hit = np.repeat(self.starts[gram[lot]], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            part, place = self.postings[hit].T.astype(np.int64)
            # diagonals are counted from the slice's start, so texts can't share one by more than their edges
            key = (part << 40) + (np.repeat(at[lot], count) - place + PART) // (self.edits[part] + 1)
            lots.append(np.unique(np.concatenate([key, key - 1]), return_counts=True))  # band b joins b and b + 1
        keys, back = np.unique(np.concatenate([k for k, _ in lots]), return_inverse=True)
        n = np.bincount(back, np.concatenate([n for _, n in lots]), len(keys))
        return keys >> 40, keys & ((1 << 40) - 1), n

    def _align(self, data: np.ndarray, part: np.ndarray, start: np.ndarray, low: np.ndarray,
               high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least edits that turn each part into a stretch of the text near a band, for all bands at once."""
        e = self.edits[part]
        lengths = np.array([len(self.parts[p]) for p in part])
        reach = int(4 * e.max()) + 4
        rows = np.zeros((len(part), lengths.max()), np.uint8)
        for i, p in enumerate(part):
            rows[i, : lengths[i]] = self.parts[p]
        base = start - e - 1
        k = np.arange(reach)
        inside = lambda at: (at >= low[:, None]) & (at <= high[:, None])
        far = 1 << 20
        cost = np.where(inside(base[:, None] + k), 0, far)  # the stretch may begin anywhere in the band
        final = np.full(len(part), far)
        for i in range(rows.shape[1]):
            at = base[:, None] + k + i
            letter = data[np.clip(at, 0, len(data) - 1)]
            step = cost + (letter != rows[:, i, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            step = np.where(inside(at + 1), step, far)
            cost = np.minimum.accumulate(step - k, axis=1) + k
            done = lengths == i + 1
            final[done] = cost[done].min(axis=1)
        return final, np.maximum(start, low)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05) -> DataFrame:
    """Benchmark items that documents contain, whole or in part.

    docs has doc_id and text, benchmark has item_id and text.  Returns one row per
    document row and item found: doc_id, item_id, at (the first byte of the passage,
    to within the edits) and edits (of the best occurrence).  Documents without a
    passage have no row; NULL and blank items match nothing.  Letter case doesn't
    count, nor do the kind and length of white space.

    An item is found where PART bytes of it (all, if it is shorter) occur with at
    most edit_rate edits a byte, so any copied run of PART + STEP - 1 bytes is found.
    An item too short for an edit must stand between words.  A benchmark of any
    size is searched in passes of ITEMS_PER_PASS items, so what is sent to the
    executors has a bound.
    """
    if not 0 <= edit_rate < 1 / Q:
        raise ValueError(f"edit_rate must be at least 0 and below {1 / Q}")
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    passes = items.count() // ITEMS_PER_PASS + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = None
    for k in range(passes):
        lot = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(PassageIndex.build([(r["item_id"], r["text"]) for r in lot], edit_rate))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for part in text_slices(pc.utf8_lower(batch.column(1))):
                    best |= {(part.first + row, item): spot for (row, item), spot in index.value.find(part).items()}
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r for r, _ in best], pa.int64())), pa.array([i for _, i in best], pa.int64()),
                     pa.array([a for _, a in best.values()], pa.int64()), pa.array([e for e, _ in best.values()], pa.int64())],
                    ["doc_id", "item_id", "at", "edits"])

        found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, item_id long, at long, edits long")
        result = found if result is None else result.unionByName(found)
    return result
