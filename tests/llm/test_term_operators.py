"""Licence scans, spelling variants and lexical search on made-up texts, against plain searches."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerosent.llm.lexical_search import search_documents
from aerosent.llm.license_scan import scan_licenses
from aerosent.llm.license_texts import LICENSE_PHRASES, LICENSE_TEXTS
from aerosent.llm.spelling import spelling_variants, text_words
from aerosent.llm.textbytes import PUNCTUATION, SLICE_BYTES, text_slices, word_hashes

DOCS = "doc_id long, text string, term string, score double, row long, n int"
TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " .,-\n", "ÄÖ é x", "word " * 30_000, "y" * 9000, "same words here", "same words here"]


def terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "t", 0.5, 1, 2) for i, t in enumerate(texts)], DOCS)


def test_hashes_of_a_very_long_text_equal_those_of_its_parts():
    words = [f"w{i % 977}" for i in range(900_000)]
    whole = next(text_slices(pa.array([", ".join(words)])))
    assert len(whole.data) > 2 * SLICE_BYTES
    hashes, count = word_hashes(whole, PUNCTUATION)
    expected, _ = word_hashes(next(text_slices(pa.array([" ".join(words[:977])]))))
    assert count.tolist() == [len(words)] and np.array_equal(hashes, expected[np.arange(len(words)) % 977])


def test_licence_names_are_found_wherever_their_words_stand(spark):
    rng = random.Random(3)
    parts = "GNU general Public license, apache-license cc by. mit é License version the".split(" ")
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)] + ODD_TEXTS + ["mit license " * 3000]
    for row in scan_licenses(table(spark, texts)).collect():
        words = terms(texts[row.doc_id])
        places = [(i, label) for phrase, label in LICENSE_PHRASES.items() for i in range(len(words))
                  if words[i: i + len(phrase.split())] == phrase.split()]
        at, labels = [i for i, _ in places], ",".join(sorted({label for _, label in places}))
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert row.base_labels == labels and 0 <= row.score <= 1 and (row.score == 1) >= bool(at)
        assert set(labels.split(",")) <= set(row.labels.split(",")) | {""}


@pytest.mark.parametrize("label", sorted(LICENSE_TEXTS))
def test_an_edited_licence_text_is_found_with_its_place(spark, label):
    notice = LICENSE_TEXTS[label].split()
    edited = [w for i, w in enumerate(notice) if i % 17 != 5]
    before = "these words come first in this file".split()
    rows = [(1, " ".join([*before, *edited, "and", "some", "more"])), (2, " ".join(notice[:12])), (3, " ".join(before * 20))]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = {s.label: s for s in got[1].spans}
    assert label in got[1].labels.split(",") and found[label].share > 0.8
    assert abs(found[label].first_word - len(before)) <= 2 and found[label].last_word >= 0.9 * len(terms(rows[0][1])) - 5
    assert label not in got[2].labels.split(",") and (got[3].labels, got[3].score) == ("", 0)


def edits(word, letters):
    halves = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in halves if b} | {a + c + b for a, b in halves for c in letters}
            | {a + c + b[1:] for a, b in halves if b for c in letters}) - {word}


def test_spelling_variants_equal_a_search_of_all_edits(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("aab") for _ in range(rng.randrange(4, 10))): rng.choice((1, 4, 5, 8, 30, 200, 1500)) for _ in range(500)}
    words |= {"größer": 50, "grösser": 9, "größere": 10, "x" * 4000: 6, "x" * 4001: 31, "x" * 3999 + "y": 6}
    rows = spark.createDataFrame([*words.items(), (None, 9)], "word string, times int")
    got = spelling_variants(rows.select("word", F.explode(F.sequence(F.lit(1), "times")))).collect()
    counts = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: edits(w, "abßsey" if len(w) < 20 else "xy") & counts.keys() for w in counts}
    form = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if counts[f] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}
    assert {r.word: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert any(root(w) != f for w, f in form.items())  # some chains have several steps


def test_words_of_odd_texts(spark):
    docs = table(spark, [*ODD_TEXTS, "Straße ÉTUDES übermorgen1abcdef ab_Letters×x"])
    assert sorted(r.word for r in text_words(docs).where("doc_id = 8").collect()) == [
        "abcdef", "letters×x", "straße", "Études", "übermorgen"]
    assert spelling_variants(text_words(docs)).count() == 0  # nothing occurs five times
    assert spelling_variants(text_words(docs.limit(0))).count() == 0


def test_lexical_search_equals_scoring_every_document(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.expovariate(0.02))}" for _ in range(rng.choice((3, 40, 400)))) for _ in range(500)]
    texts += [*ODD_TEXTS, texts[0], "SAME, words"]
    queries = [(1, texts[7]), (2, "Same words"), (3, "w1 w1 w2"), (4, None), (5, "nothing of that"), (6, texts[0]), (2, "here"), (None, "w3")]
    got = search_documents(table(spark, texts).repartition(3), spark.createDataFrame(queries, "item_id long, text string")).collect()

    counts = [Counter(terms(t)) for t in texts]
    docs, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    held = Counter(t for c in counts for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    expected = []
    for item, wanted in asked.items():
        scores = [(-sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * docs // total))) for t in wanted if t in c), i)
                  for i, c in enumerate(counts)]
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:10], 1)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_lexical_search_of_empty_tables(spark):
    docs, queries = table(spark, ODD_TEXTS), spark.createDataFrame([(1, "same")], "item_id long, text string")
    assert search_documents(docs.limit(0), queries).count() == 0
    assert search_documents(docs, queries.limit(0)).count() == 0
