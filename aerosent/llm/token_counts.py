"""Token counts of a SentencePiece BPE model, computed with NumPy.

Texts fall into pieces that no merge can cross (a piece begins at each run of
spaces), and each distinct piece is merged once.  Pieces are rows of integer
arrays; in every round each row applies its own best pair, the leftmost of
equals, until no row has a pair left.  What survives is the token count.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A piece: leading spaces and what follows them, spaces at a line's end, or line feeds.
PIECES = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
NO_PAIR = np.float32(np.inf)
#: Pieces of more characters are merged one at a time with a priority queue.
LONG_PIECE = 1024
CACHED_PIECES = 400_000


@dataclass
class PairRanks:
    """Merge rules as sorted arrays: left * size + right, the pair's rank and the symbol it becomes."""

    characters: dict[str, int]
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    size: int

    @classmethod
    def load(cls, model_file: str) -> PairRanks:
        """Read a BPE model with identity normalisation and byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in ids}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces) or model.normalize("ﬁ  x") != f"{SPACE}ﬁ{SPACE * 2}x":
            raise ValueError(f"{model_file}: pieces across spaces or lines, or a normalising model, aren't supported")
        rules = [(pieces[p[:k]] * (1 << 32) + pieces[p[k:]], -model.get_score(i), i)
                 for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]
        keys, ranks, merged = zip(*sorted(rules))
        return cls({p: i for p, i in pieces.items() if len(p) == 1}, np.array(keys, np.int64),
                   np.array(ranks, np.float64).astype(np.float32), np.array(merged, np.int64), 1 << 32)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (infinite if it doesn't merge), and what it becomes."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR), self.merged[at]

    def count(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece.  A character without a symbol counts as its UTF-8 bytes."""
        counts = np.zeros(len(pieces), np.int64)
        lengths = np.array([len(p) for p in pieces])
        order = np.argsort(lengths, kind="stable")
        long = np.searchsorted(lengths[order], LONG_PIECE, side="right")
        for i in order[long:]:
            counts[i] = self._count_long(pieces[i])
        begin = 0
        while begin < long:
            widest = max(8, int(lengths[order[begin]] * 1.3))
            end = min(long, np.searchsorted(lengths[order], widest, side="right"), begin + max(1, (1 << 18) // widest))
            counts[order[begin:end]] = self._count_rows([pieces[i] for i in order[begin:end]])
            begin = end
        return counts.tolist()

    def _symbols(self, piece: str) -> list[int]:
        """Symbols of the characters; those without one are below 0: minus their UTF-8 bytes."""
        get = self.characters.get
        return [s if (s := get(c)) is not None else -len(c.encode("utf-8", "replace")) for c in piece]

    def _count_rows(self, pieces: list[str]) -> np.ndarray:
        width = max(len(p) for p in pieces)
        end = -(1 << 20)  # fills rows up; it forms no pair
        rows = np.array([(s := self._symbols(p)) + [end] * (width - len(s)) for p in pieces], np.int64)
        counts = np.where((rows < 0) & (rows > end), -rows - 1, 0).sum(axis=1) + np.array([len(p) for p in pieces])
        if width == 1:
            return counts
        ranks = self.look_up(rows[:, :-1], rows[:, 1:])[0]
        ranks[(rows[:, :-1] < 0) | (rows[:, 1:] < 0)] = NO_PAIR
        live = np.arange(len(rows))
        while True:
            at = ranks.argmin(axis=1)
            go = ranks[np.arange(len(ranks)), at] < NO_PAIR
            if not go.all():
                live, rows, ranks, at = live[go], rows[go], ranks[go], at[go]
            if not len(live):
                return counts
            counts[live] -= 1
            n = np.arange(len(live))
            rows[n, at] = self.look_up(rows[n, at], rows[n, at + 1])[1]
            # drop the right symbol of the pair, and the pair itself
            rows = rows[:, :-1] if rows.shape[1] == 2 else np.take_along_axis(
                rows, (k := np.arange(rows.shape[1] - 1)) + (k > at[:, None]), axis=1)
            if rows.shape[1] == 1:
                return counts
            ranks = np.take_along_axis(ranks, (k := np.arange(ranks.shape[1] - 1)) + (k >= at[:, None]), axis=1)
            for shift in (0, 1):  # the new symbol's pairs with its left and right neighbours
                some = np.flatnonzero((at - 1 + shift >= 0) & (at - 1 + shift < ranks.shape[1]))
                left = at[some] - 1 + shift
                a, b = rows[some, left], rows[some, left + 1]
                ranks[some, left] = np.where((a < 0) | (b < 0), NO_PAIR, self.look_up(a, b)[0])

    def _count_long(self, piece: str) -> int:
        """The same merges for one long piece, in n log n steps."""
        symbols = self._symbols(piece)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        rules = self._rules()
        queue = [(rule[0], i, symbols[i], symbols[i + 1]) for i in range(n - 1)
                 if (rule := rules.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(queue)
        count = sum(1 if s >= 0 else -s for s in symbols)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = rules[left, right][1], None
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            count -= 1
            for a in (before[i], i):
                b = after[a] if a >= 0 else n
                if a >= 0 and b < n and (rule := rules.get((symbols[a], symbols[b]))):
                    heapq.heappush(queue, (rule[0], a, symbols[a], symbols[b]))
        return count

    def _rules(self) -> dict[tuple[int, int], tuple[float, int]]:
        if not hasattr(self, "_by_pair"):
            self._by_pair = {divmod(int(k), self.size): (float(r), int(m))
                             for k, r, m in zip(self.keys, self.ranks, self.merged)}
        return self._by_pair


class TokenCounter:
    """Counts the tokens of texts; remembers the pieces it has merged."""

    def __init__(self, pairs: PairRanks) -> None:
        self.pairs, self.known = pairs, {}

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        split = [PIECES.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.pairs.count(new) if new else []))
        return [sum(map(self.known.__getitem__, pieces)) for pieces in split]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, key: str = "doc_id") -> DataFrame:
    """Per row of docs: its key, n_bytes (UTF-8), n_tokens and over_limit (more than limit tokens).

    Tokens are those of the model without begin and end; a NULL text is an empty one.
    """
    pairs = docs.sparkSession.sparkContext.broadcast(PairRanks.load(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(pairs.value)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                counts = pa.array(counter.count(part.column(2).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), counts], ["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select(F.col(key).alias("key"), size.alias("n_bytes"), "text")
            .mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("key", key))
