"""Toxicity scores from a small bidirectional gated recurrent network.

Each word enters the network as a hashed word vector plus the sum of its
hashed character n-grams, so that unseen inflections of a learned stem still
count.  The network reads overlapping windows of words in both directions,
pools the states by attention and gives one logit per window; a text scores
as its most toxic window.  Training and scoring are plain NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosent.llm.textbytes import TextSlice, span_hash, text_slices

WINDOW, STRIDE = 64, 48
WORD_ROWS, CHAR_ROWS = 1 << 14, 1 << 17
WIDTH, HIDDEN = 8, 8
NGRAMS = (4, 5)
#: Updates in one pass over the training texts, at least.
LEAST_STEPS = 40
#: Everything but ASCII letters, digits and non-ASCII characters separates words.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Windows:
    """Windows of words: per distinct word its inputs, per window the words, per row its windows."""

    word_row: np.ndarray
    char_rows: np.ndarray
    char_starts: np.ndarray
    index: np.ndarray
    per_text: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def windows_of(part: TextSlice) -> Windows:
    """All overlapping windows of a slice; word 0 pads windows, and stands for a text without words."""
    starts, ends, n_words = part.words(_SEPARATORS)
    sums = part.prefix_hash()
    _, first, inverse = np.unique(span_hash(sums, starts, ends), return_index=True, return_inverse=True)
    s, e = starts[first], ends[first]
    word_row = np.concatenate([[0], 1 + span_hash(sums, s, e) % np.uint64(WORD_ROWS - 1)]).astype(np.int64)
    grams, owner = [], []
    for n in NGRAMS:  # the first n-gram of a word is told apart from the same letters inside it
        count = np.maximum(e - s - n + 1, 0)
        own = np.repeat(np.arange(len(s)), count)
        at = np.repeat(s, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        h = span_hash(sums, at, at + n) + np.uint64(n) + np.where(at == s[own], np.uint64(1 << 20), np.uint64(0))
        grams.append(1 + (h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(CHAR_ROWS - 1))
        owner.append(own + 1)
    # row 0 of every word keeps segments non-empty; its vector stays zero
    owner = np.concatenate([np.arange(len(s) + 1), *owner])
    grams = np.concatenate([np.zeros(len(s) + 1, dtype=np.uint64), *grams]).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    per_text = np.maximum(1, -(-(n_words - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(part)), per_text)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
    base = (np.cumsum(n_words) - n_words)[text]
    at = begin[:, None] + np.arange(WINDOW)
    real = at < n_words[text][:, None]
    words = np.append(inverse + 1, 0)
    index = np.where(real, words[np.where(real, base[:, None] + at, len(inverse))], 0)
    return Windows(word_row, grams[order], np.searchsorted(owner[order], np.arange(len(s) + 1)), index, per_text)


@dataclass
class ToxicityModel:
    """The network's parameters; see train() and score()."""

    p: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 7) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        p = {"word": np.zeros((WORD_ROWS, WIDTH), np.float32), "char": np.zeros((CHAR_ROWS, WIDTH), np.float32),
             "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            p |= {f"in_{d}": draw(2 * WIDTH, 3 * HIDDEN), f"rec_{d}": draw(HIDDEN, 3 * HIDDEN),
                  f"bias_{d}": np.zeros(3 * HIDDEN, np.float32)}
        return cls(p)

    def _inputs(self, w: Windows) -> np.ndarray:
        chars = np.add.reduceat(self.p["char"][w.char_rows], w.char_starts, axis=0)
        return np.concatenate([self.p["word"][w.word_row], chars], axis=1)

    def _read(self, x: np.ndarray, index: np.ndarray, d: str, tape: list | None = None) -> np.ndarray:
        """States after each word, reading forwards (f) or backwards (b)."""
        rec, n = self.p[f"rec_{d}"], HIDDEN
        gates = x @ self.p[f"in_{d}"] + self.p[f"bias_{d}"]
        h = np.zeros((len(index), n), np.float32)
        states = np.empty((WINDOW, len(index), n), np.float32)
        for t in range(WINDOW) if d == "f" else reversed(range(WINDOW)):
            g = gates[index[:, t]]
            zr = _sigmoid(g[:, :2 * n] + h @ rec[:, :2 * n])
            z, r = zr[:, :n], zr[:, n:]
            c = np.tanh(g[:, 2 * n:] + (r * h) @ rec[:, 2 * n:])
            if tape is not None:
                tape.append((t, h, z, r, c))
            h = h + z * (c - h)
            states[t] = h
        return states

    def logits(self, w: Windows, index: np.ndarray, tape: dict | None = None) -> np.ndarray:
        x = self._inputs(w)
        tapes = {"f": [], "b": []} if tape is not None else {"f": None, "b": None}
        states = np.concatenate([self._read(x, index, d, tapes[d]) for d in "fb"], axis=2)
        weight = states @ self.p["attend"]
        weight = np.where(index.T > 0, weight, -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if tape is not None:
            tape |= {"x": x, "tapes": tapes, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, w: Windows, index: np.ndarray, slope: np.ndarray, tape: dict) -> dict[str, np.ndarray]:
        """Backpropagate the loss's slope by each window's logit."""
        p, n = self.p, HIDDEN
        x, states, weight = tape["x"], tape["states"], tape["weight"]
        g = {"out": slope @ tape["pooled"], "bias": slope.sum(keepdims=True)}
        d_pool = slope[:, None] * p["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pool, states)
        d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", d_weight, states)
        d_states = weight[:, :, None] * d_pool + d_weight[:, :, None] * p["attend"]
        d_x = np.zeros_like(x)
        for k, d in enumerate("fb"):
            rec, dh = p[f"rec_{d}"], np.zeros((len(index), n), np.float32)
            g_rec = np.zeros_like(rec)
            d_gates = np.zeros((len(x), 3 * n), np.float32)
            for t, h, z, r, c in reversed(tape["tapes"][d]):
                dh = dh + d_states[t][:, k * n:(k + 1) * n]
                dc = dh * z * (1 - c * c)
                d_rh = dc @ rec[:, 2 * n:].T
                dzr = np.concatenate([dh * (c - h) * z * (1 - z), d_rh * h * r * (1 - r)], axis=1)
                g_rec[:, :2 * n] += h.T @ dzr
                g_rec[:, 2 * n:] += (r * h).T @ dc
                dh = dh * (1 - z) + d_rh * r + dzr @ rec[:, :2 * n].T
                step = np.concatenate([dzr, dc], axis=1)
                order = np.argsort(index[:, t], kind="stable")
                seen, at = np.unique(index[order, t], return_index=True)
                d_gates[seen] += np.add.reduceat(step[order], at, axis=0)
            g |= {f"rec_{d}": g_rec, f"in_{d}": x.T @ d_gates, f"bias_{d}": d_gates.sum(axis=0)}
            d_x += d_gates @ p[f"in_{d}"].T
        sizes = np.diff(np.append(w.char_starts, len(w.char_rows)))
        for name, rows, values in (("word", w.word_row, d_x[:, :WIDTH]),
                                   ("char", w.char_rows, np.repeat(d_x[:, WIDTH:], sizes, axis=0))):
            total = np.stack([np.bincount(rows, values[:, i], len(p[name])) for i in range(WIDTH)], axis=1)
            total[0] = 0
            g[name] = total.astype(np.float32)
        return g

    def score(self, part: TextSlice, batch: int = 8192) -> np.ndarray:
        """Probability of the most toxic window of each text."""
        w = windows_of(part)
        logits = np.concatenate([self.logits(w, w.index[i: i + batch]) for i in range(0, len(w.index), batch)])
        return _sigmoid(np.maximum.reduceat(logits, np.cumsum(w.per_text) - w.per_text).astype(np.float64))


def train(texts: list[str], labels: np.ndarray, epochs: int = 8, rate: float = 0.005, seed: int = 7) -> ToxicityModel:
    """Fit the network with Adam on labelled texts.

    Only some windows of a toxic text are toxic.  The first epoch gives every
    window its text's label; later ones teach label 1 only to the windows of a
    toxic text that score highest, and label 0 to all windows of clean texts.
    """
    model, rng = ToxicityModel.fresh(seed), np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    shuffled = pa.array([texts[i] for i in order], pa.large_string())
    parts = [(windows_of(s), labels[order][s.first: s.first + len(s)].astype(np.float32))
             for s in text_slices(shuffled, min(1 << 17, shuffled.nbytes // LEAST_STEPS + 1))]
    mean = {k: np.zeros_like(v) for k, v in model.p.items()}
    square = {k: np.zeros_like(v) for k, v in model.p.items()}
    step = 0
    for epoch in range(epochs):
        for i in rng.permutation(len(parts)):
            w, truth = parts[i]
            text = np.repeat(np.arange(len(truth)), w.per_text)
            tape: dict = {}
            logits = model.logits(w, w.index, tape)
            goal = truth[text]
            weight = 1 / (1 + (goal > 0) * 1.0)
            if epoch:
                top = np.maximum.reduceat(logits, np.cumsum(w.per_text) - w.per_text)[text]
                weight = np.where(goal > 0, (logits >= top - 1) * 2.0, 1.0)
            slope = ((_sigmoid(logits) - goal) * weight / weight.sum()).astype(np.float32)
            step += 1
            for k, g in model.gradients(w, w.index, slope, tape).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                model.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_docs: int = 600, clean_docs: int = 1200) -> ToxicityModel:
    """Train on a bounded sample of labelled documents.

    docs has doc_id and text, labels has doc_id and toxic (0 or 1; other values
    and NULL ids are left out).  At most toxic_docs and clean_docs documents are
    read to the driver, chosen by a hash of their id.  Without toxic documents
    the model finds every text clean.
    """
    truth = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    pick = lambda label, n: truth.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = F.broadcast(pick(1, toxic_docs).unionByName(pick(0, clean_docs)))
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(sample, "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic"))
            .toArrow().to_pandas().sort_values("doc_id"))
    if not rows["toxic"].any():
        model = ToxicityModel.fresh()
        model.p["bias"] -= 20
        return model
    return train(list(rows["text"]), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """Per row of docs: its key, score (0 to 1) and predicted (1 from 0.5 on).

    NULL and empty texts score like a text without words.  Every row is scored
    on its own, so repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                score = shared.value.score(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), pa.array(score),
                     pa.array((score >= 0.5).astype(np.int32))], ["key", "score", "predicted"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), "text")
            .mapInArrow(run, f"key {kind}, score double, predicted int").withColumnRenamed("key", key))
