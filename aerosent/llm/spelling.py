"""Spelling variants in a vocabulary, by finite-state composition.

Words within one edit of each other share their first half or their second.  So
words meet in groups that share a half: all of them leave the initial state of
the vocabulary's acceptor (or of the reversed one) by the same path.  In each
group the minimised acceptor of what remains is composed with a transducer that
makes one edit and with the acceptor again, and the accepted pairs are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosent.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A state of an acceptor: whether a word ends here, and the next state for each letter.
State = tuple[bool, dict[str, int]]


def text_words(docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ", min_length: int = 6) -> DataFrame:
    """One row per word of min_length letters or more in each text: doc_id and word, with A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def minimal_acceptor(words: list[str]) -> list[State]:
    """The smallest acceptor of sorted distinct words; the last state is the initial one."""
    states: list[State] = []
    known: dict[tuple, int] = {}
    path: list[State] = [(False, {})]
    last = ""
    for word in [*words, ""]:
        same = 0
        while same < len(word) and same < len(last) and word[same] == last[same]:
            same += 1
        while len(path) > same + 1:  # no later word goes through these states
            ends, arcs = path.pop()
            key = (ends, *arcs.items())
            if key not in known:
                known[key] = len(states)
                states.append((ends, arcs))
            path[-1][1][last[len(path) - 1]] = known[key]
        if word:
            path += [(False, {}) for _ in word[same:]]
            path[-1] = (True, path[-1][1])
        last = word
    return [*states, path[0]]


def one_edit_pairs(left: list[State], right: list[State], insert: bool) -> Iterator[tuple[str, str]]:
    """Words of two acceptors that differ by a letter that right has in addition, or else has in exchange.

    The edit is where the words first differ, so each pair comes once.  For an
    exchange both acceptors are the same, and the word in front comes first.
    """
    todo = [(len(left) - 1, len(right) - 1, "", "", False, "")]
    while todo:
        p, q, a, b, edited, barred = todo.pop()
        (p_ends, p_arcs), (q_ends, q_arcs) = left[p], right[q]
        if edited and p_ends and q_ends:
            yield a, b
        for letter, p_next in p_arcs.items():
            if letter in q_arcs and letter != barred:
                todo.append((p_next, q_arcs[letter], a + letter, b + letter, edited, ""))
            if not edited and not insert:
                todo += [(p_next, q_next, a + letter, b + other, True, "") for other, q_next in q_arcs.items() if letter < other]
        if not edited and insert:
            todo += [(p, q_next, a, b + other, True, other) for other, q_next in q_arcs.items()]


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """All ordered pairs of words one inserted, deleted or replaced letter apart: word, other, other_n.

    words has distinct words of min_length letters or more, and their counts n.
    """
    length = F.length("word")

    def halves(size: Column, longer: bool) -> list[Column]:
        """The groups where a word meets those of `size` letters: one by its first half, one by its second."""
        cut = F.floor(size / 2).cast("int")
        return [F.struct(F.concat(size.cast("string"), F.lit(side), key).alias("half"), F.lit(longer).alias("longer"), rest.alias("rest"))
                for side, key, rest in (("<", F.substr("word", F.lit(1), cut), F.substr("word", cut + 1)),
                                        (">", F.right("word", size - cut), F.substr("word", F.lit(1), length - size + cut)))]

    meets = F.array(*halves(length, False), *halves(length - 1, True))
    parts = (words.select("word", "n", F.explode(meets).alias("part")).select("part.*", "n")
             .where(~F.col("longer") | (F.regexp_extract("half", r"^\d+", 0).cast("int") >= min_length)))

    def pairs(half: str, short: dict[str, int], long: dict[str, int]) -> Iterator[tuple[str, str, int, int]]:
        if not short or len(short) + len(long) < 2:
            return
        shared, front = half.lstrip("0123456789")[1:], "<" in half
        one = minimal_acceptor(list(short))
        found = [(a, b, short[a], short[b]) for a, b in one_edit_pairs(one, one, False)]
        if long:  # a letter added right before the shared second half is found by the first one
            found += [(a, b, short[a], long[b]) for a, b in one_edit_pairs(one, minimal_acceptor(list(long)), True)
                      if front or not b.startswith(a)]
        for a, b, n, m in found:
            yield (shared + a, shared + b, n, m) if front else (a + shared, b + shared, n, m)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(found: list[tuple[str, str, int, int]]) -> pa.RecordBatch:
            a, b, n, m = map(list, zip(*found)) if found else ([], [], [], [])
            return pa.RecordBatch.from_arrays([pa.array(a + b, pa.string()), pa.array(b + a, pa.string()), pa.array(m + n, pa.int64())],
                                              ["word", "other", "other_n"])

        half, short, long = None, {}, {}
        for batch in batches:
            found = []
            for key, longer, rest, n in zip(*(column.to_pylist() for column in batch.columns)):
                if key != half:
                    if half is not None:
                        found += pairs(half, short, long)
                    half, short, long = key, {}, {}
                (long if longer else short)[rest] = n
            yield packed(found)
        if half is not None:
            yield packed(list(pairs(half, short, long)))

    return parts.repartition("half").sortWithinPartitions("half", "rest").mapInArrow(run, "word string, other string, other_n long")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """For each frequent word, the far more frequent one that it is a spelling of.

    words has a column word with one row per occurrence; NULL and words under
    min_length code points or min_count occurrences don't count.  Words are near
    if one inserted, deleted or replaced code point turns one into the other.
    Returns word, form (its most frequent near word, ties to the first in code
    point order, if that occurs ratio times as often; else NULL), root (where
    following forms from word to word ends), n, n_near (near words) and form_n.
    """
    counts = saved(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count), "vocabulary")
    first = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = near_words(counts, min_length).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    forms = saved(counts.join(near, "word", "left")
                  .select("word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far a root lies ahead, and counts along the way grow by ratio a step
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
