"""Vectorised views of Arrow text columns: bytes, words and their hashes.

Python workers receive whole Arrow batches.  These helpers hand out slices of
bounded size as flat NumPy arrays, so that operators hash and count without a
Python loop over words.  A NULL text reads as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Separators of words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Separators of terms: every ASCII character but letters and digits.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash factor, or of its inverse, modulo 2**64."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        step = np.full(max(n, 2 * SLICE_BYTES), _FACTOR if kind == "up" else _INVERSE)
        step[0] = 1
        have = _powers[kind] = np.multiply.accumulate(step)
        if n > 8 * SLICE_BYTES:  # one huge text must not pin memory in a reused worker
            _powers.pop(kind)
    return have


@dataclass
class TextSlice:
    """Consecutive rows of a batch: their UTF-8 bytes end to end, and where each starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and how many words each row has."""
        inside = ~separators[self.data]
        starts, ends = inside.copy(), inside.copy()
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        before, after = np.empty_like(inside), np.empty_like(inside)
        if len(inside):
            before[0], before[1:] = False, inside[:-1]
            after[-1], after[:-1] = False, inside[1:]
            before[edges] = False
            after[edges - 1] = False
        starts = np.flatnonzero(starts & ~before)
        ends = np.flatnonzero(ends & ~after) + 1
        return starts, ends, np.diff(np.searchsorted(starts, self.offsets))

    def prefix_hash(self) -> np.ndarray:
        """Running sums from which span_hash reads the hash of any span."""
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power("up", len(self.data))[: len(self.data)], out=sums[1:])
        return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; A-Z hash like a-z.  Equal spans hash equally anywhere."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


def stretches(part: TextSlice, separators: np.ndarray = WHITE) -> Iterator[TextSlice]:
    """The slice as it is, or a very long text in stretches of about SLICE_BYTES, cut before a separator."""
    if len(part) > 1 or len(part.data) <= 2 * SLICE_BYTES:
        yield part
        return
    at, size = 0, len(part.data)
    while at < size:
        end = min(size, at + SLICE_BYTES)
        while end < size:
            gap = separators[part.data[end: end + SLICE_BYTES]]
            if gap.any():
                end += int(gap.argmax())
                break
            end = min(size, end + SLICE_BYTES)  # a word longer than a stretch stays whole
        yield TextSlice(part.first, part.data[at: end], np.array([0, end - at]))
        at = end


def word_hashes(part: TextSlice, separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a slice's words in order, and how many each row has."""
    found, counts = [], 0
    for piece in stretches(part, separators):
        starts, ends, count = piece.words(separators)
        found.append(span_hash(piece.prefix_hash(), starts, ends))
        counts = counts + count
    return np.concatenate(found), counts


def text_slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Split a text column into slices of about max_bytes; a longer text is a slice of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(n, max(end, row + 1))
        yield TextSlice(row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row])
        row = end
