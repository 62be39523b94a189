"""Licences in documents, by the matching statistics of a generalised suffix automaton.

The automaton holds every word sequence of the licence texts.  A document
streams through it; at each word the automaton knows the longest stretch ending
there that some licence contains.  Names of licences are found where such a
stretch ends in the whole name, and long stretches that follow each other in a
document and in a licence text are chained into the span that text covers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosent.llm.license_texts import LICENSE_PHRASES, LICENSE_TEXTS
from aerosent.llm.textbytes import PUNCTUATION, text_slices, word_hashes

#: Words of the shortest stretch that counts as quoted, and the most that may lie between two stretches of a span.
QUOTED, GAP = 5, 30


@dataclass
class Chain:
    """A span of a document that follows one licence text: its words there, and how far into the text it came."""

    first: int
    last: int
    covered: int
    reached: int


@dataclass
class LicenseAutomaton:
    """Suffix automaton of phrases and texts; state 0 is the start, and words are 64-bit hashes."""

    labels: list[str]
    lengths: list[int]
    phrases: int
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    ends: list[set[tuple[int, int]]] = field(default_factory=lambda: [set()])
    whole: list[tuple[tuple[int, int], ...]] = field(default_factory=list)
    vocabulary: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    @classmethod
    def build(cls, phrases: Mapping[str, str], texts: Mapping[str, str]) -> LicenseAutomaton:
        """phrases maps phrase to label, texts label to text."""
        entries = [*((label, phrase) for phrase, label in phrases.items()), *texts.items()]
        column = pa.array([text for _, text in entries], pa.string())
        words = [w for part in text_slices(column) for w in np.split(*_hashes_and_bounds(part))]
        if not all(map(len, words)):
            raise ValueError("a licence phrase or text has no word")
        it = cls([label for label, _ in entries], [len(w) for w in words], len(phrases))
        whole: dict[int, list[tuple[int, int]]] = {}
        for number, sequence in enumerate(words):
            state = 0
            for at, word in enumerate(sequence.tolist()):
                state = it._extend(state, word)
                it.ends[state].add((number, at + 1))
            if number < it.phrases:
                whole.setdefault(state, []).append((number, len(sequence)))
        it.whole = [()] * len(it.next)
        by_length = sorted(range(1, len(it.next)), key=it.longest.__getitem__)
        for state in by_length:
            it.whole[state] = (*it.whole[it.link[state]], *whole.get(state, ()))
        for state in reversed(by_length):
            if it.longest[it.link[state]] >= QUOTED:
                it.ends[it.link[state]] |= it.ends[state]
        it.vocabulary = np.unique(np.concatenate(words)) if words else it.vocabulary
        return it

    def _new(self, **values: object) -> int:
        for name in ("next", "link", "longest", "ends"):
            getattr(self, name).append(values[name])
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the stretch that state and word form a state of its own, apart from target's longer ones."""
        copy = self._new(next=dict(self.next[target]), link=self.link[target], longest=self.longest[state] + 1, ends=set())
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence at last with one more word."""
        target = self.next[last].get(word)
        if target is not None:
            return target if self.longest[target] == self.longest[last] + 1 else self._split(last, word, target)
        new = self._new(next={}, link=0, longest=self.longest[last] + 1, ends=set())
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            self.link[new] = target if self.longest[target] == self.longest[last] + 1 else self._split(last, word, target)
        return new

    def scan(self, words: np.ndarray) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str, float]]]:
        """Phrases (first word, last word, label), and spans of texts (the same and the share of the text covered)."""
        known = self.vocabulary[np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)] == words
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False)).reshape(-1, 2)
        named: list[tuple[int, int, str]] = []
        spans: list[tuple[int, int, str, float]] = []
        chains: dict[int, Chain] = {}
        for begin, end in edges[np.diff(edges)[:, 0] >= min(QUOTED, *self.lengths)].tolist():
            state = length = 0
            for at, word in enumerate(words[begin:end].tolist(), begin):
                if length >= QUOTED and word not in self.next[state]:
                    self._quote(chains, spans, state, at - length, length)
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.longest[state]
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
                for number, size in self.whole[state]:
                    if size <= length:
                        named.append((at - size + 1, at, self.labels[number]))
            if length >= QUOTED:
                self._quote(chains, spans, state, end - length, length)
        spans += [self._span(number, chain) for number, chain in chains.items()]
        return named, spans

    def _span(self, number: int, chain: Chain) -> tuple[int, int, str, float]:
        return chain.first, chain.last, self.labels[number], chain.covered / self.lengths[number]

    def _quote(self, chains: dict[int, Chain], spans: list, state: int, first: int, length: int) -> None:
        """Add a stretch of a document to the chain of each text that contains it, or begin a new chain."""
        places: dict[int, list[int]] = {}
        for number, reached in self.ends[state]:
            if number >= self.phrases:
                places.setdefault(number, []).append(reached)
        for number, ends in places.items():
            chain = chains.get(number)
            if chain and first <= chain.last and first + length - 1 - chain.last < QUOTED:
                continue  # nearly all of it is in the chain already
            further = [e for e in ends if chain and e > chain.reached]
            if further and first - chain.last <= GAP:
                ahead = chain.reached + first + length - 1 - chain.last
                reached = min(further, key=lambda e: (abs(e - ahead), e))  # a repeated stretch: as far on as in the document
                chain.covered += min(reached - chain.reached, first + length - 1 - chain.last)
                chain.last, chain.reached = first + length - 1, reached
            else:
                if chain:
                    spans.append(self._span(number, chain))
                chains[number] = Chain(first, first + length - 1, length, min(ends))


def _hashes_and_bounds(part) -> tuple[np.ndarray, np.ndarray]:
    hashes, count = word_hashes(part, PUNCTUATION)
    return hashes, np.cumsum(count)[:-1]


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = LICENSE_PHRASES, texts: Mapping[str, str] = LICENSE_TEXTS,
                  share: float = 0.5) -> DataFrame:
    """Licences that each row of docs names or quotes.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
    phrases maps a licence's name to a label, texts a label to its text; a text
    counts where a chain of stretches of QUOTED words or more covers `share` of it.
    Returns doc_id, n_words, n_base (places of phrases, however many), first_word
    and last_word (the first and last place, words from 0; NULL without one),
    base_labels (of phrases) and labels (with those of texts), both distinct,
    sorted and joined by commas, score (1 if a phrase occurs, else the largest share
    of a text that a chain covers, however small) and spans (label, first_word,
    last_word and share of each chain that counts).  A NULL text has no words.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(LicenseAutomaton.build(phrases, texts))
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])

    def describe(words: np.ndarray) -> tuple:
        named, quoted = automaton.value.scan(words)
        spans = sorted(s for s in quoted if s[3] >= share)
        base = {label for _, _, label in named}
        places = [first for first, _, _ in named]
        return (len(named), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | {label for _, _, label, _ in spans})),
                1.0 if named else max((s[3] for s in quoted), default=0.0),
                [dict(zip(("label", "first_word", "last_word", "share"), (s[2], *s[:2], s[3]))) for s in spans])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.list_(span))
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words, bounds = _hashes_and_bounds(part)
                texts_words = np.split(words, bounds)
                found = zip(*map(describe, texts_words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), pa.array([len(w) for w in texts_words], pa.int64()),
                     *(pa.array(values, kind) for values, kind in zip(found, kinds))], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double, spans array<struct<label: string, first_word: long, last_word: long, share: double>>")
