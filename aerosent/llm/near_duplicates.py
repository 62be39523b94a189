"""Near-duplicate documents by SuperMinHash signatures.

Documents are sets of word shingles.  Each shingle ranks the signature's slots
in a random order of its own, and a slot keeps the least rank it gets, so slots
depend on each other in a way that lowers the variance; a document stops as soon
as no later rank can change its signature.  Documents that agree on a band of
slots become candidates, groups of candidates are compared on their full sets,
and linked documents are joined by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosent.llm.components import connected_components
from aerosent.llm.storage import broadcast_keys, saved
from aerosent.llm.textbytes import TextSlice, mix, span_hash, text_slices

#: Sets with a similarity of 80 % share no band once in 14,000 pairs, those with 85 % once in a million.
BANDS, ROWS = 24, 5
#: Bounds of a block in which all documents are compared with each other.
BLOCK_DOCS, BLOCK_BYTES = 1024, 8 << 20
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(part: TextSlice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, end to end and sorted, and where each text's begin.

    A text with fewer words than a shingle has its whole sequence as its only one.
    """
    starts, ends, n_words = part.words()
    h = span_hash(part.prefix_hash(), starts, ends)
    base = np.cumsum(n_words) - n_words
    short = np.flatnonzero((n_words > 0) & (n_words < words))
    count = np.maximum(n_words - words + 1, 0)
    at = np.repeat(base, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    rolled = np.zeros(len(at), np.uint64)
    for i in range(words):
        rolled += h[at + i] * _PLACES[i % 64]
    rolled = mix(rolled)
    count[short] = 1
    bounds = np.concatenate([[0], np.cumsum(count)])
    sets = np.empty(bounds[-1], np.uint64)
    whole = np.zeros(len(sets), bool)
    whole[bounds[short]] = True
    sets[~whole] = rolled
    for i in short:
        n = n_words[i]
        sets[bounds[i]] = mix((h[base[i]: base[i] + n] * _PLACES[np.arange(n) % 64]).sum(keepdims=True) + np.uint64(n))[0]
    for a, b in zip(bounds, bounds[1:]):
        sets[a:b].sort()
    new = np.ones(len(sets), bool)
    new[1:] = sets[1:] != sets[:-1]
    new[bounds[:-1][count > 0]] = True
    return sets[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def super_minhash(sets: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """Signatures of non-empty sets: per slot the least (rank, fraction) of any element."""
    n = len(bounds) - 1
    signature = np.full(n * slots, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = None
    for j in range(slots):
        draw = mix(sets + np.uint64((j + 1) * 0xD1B54A32D192ED03 % (1 << 64)))
        pick = j + ((draw >> np.uint64(32)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:  # the Fisher-Yates step j of each element's own permutation
            rows = np.arange(len(sets))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, j]
        value = (np.uint64(j) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(signature, owner * slots + slot, value)
        # the next rank can't improve a signature whose slots all have a lower one
        open_ = signature.reshape(n, slots).max(axis=1) >= np.uint64(j + 1) << np.uint64(32)
        if not open_.any():
            break
        keep = open_[owner]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (int(keep.sum()), 1))
            rows = np.arange(len(order))
            order[rows, pick[keep]] = 0
        elif not keep.all():
            order = order[keep]
        if not keep.all():
            sets, owner = sets[keep], owner[keep]
    return signature.reshape(n, slots)


def link_block(sets: list[np.ndarray], threshold: int, split: int = 0) -> list[tuple[int, int]]:
    """Links that connect the sets of a block with 100 * |a & b| >= threshold * |a | b|.

    All sets are compared by their full contents, those below split only with
    those from split on (0: with all).  Links within a component are left out
    where others already connect it.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    first = np.append(True, flat[1:] != flat[:-1])
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    width = column[-1] + 1 if len(column) else 0
    for begin in range(0, width, 4096):  # set sizes stay far below 2**24, so float sums are exact
        a, b = np.searchsorted(column, [begin, begin + 4096])
        member = np.zeros((n, min(4096, width - begin)), np.float32)
        member[owner[a:b], column[a:b] - begin] = 1
        common += member @ member.T
    either = sizes[:, None] + sizes - common
    linked = 100 * common.astype(np.float64) >= threshold * either.astype(np.float64)
    if split:
        linked[:split, :split] = linked[split:, split:] = False
    np.fill_diagonal(linked, False)
    links, new = [], np.ones(n, bool)
    for i in range(n):
        queue = [i] if new[i] else []
        new[i] = False
        while queue:
            a = queue.pop()
            found = np.flatnonzero(linked[a] & new)
            new[found] = False
            links += [(a, int(b)) for b in found]
            queue += found.tolist()
    return links


def row_hash() -> Column:
    """Identifies a document by id and text; equal rows are the same document."""
    return F.xxhash64("doc_id", "text")


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Per row of docs: doc_id, row, n_bytes, n_shingles, a hash of its set and the keys of its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for part in text_slices(batch.column(3)):
                sets, bounds = shingle_sets(part, words)
                count = np.diff(bounds)
                full = count > 0
                signature = super_minhash(sets, np.append(bounds[:-1][full], bounds[-1]), BANDS * ROWS)
                bands = mix((signature * place).reshape(-1, BANDS, ROWS).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets), dtype=np.uint64)])
                whole = mix(total[bounds[1:]] - total[bounds[:-1]] + count.astype(np.uint64)).view(np.int64)
                keys = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full * BANDS)]), pa.int32()),
                                                pa.array(bands.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(part.first, len(part)) for i in range(3)),
                     pa.array(count), pa.array(whole, mask=~full), keys],
                    ["doc_id", "row", "n_bytes", "n_shingles", "node", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", row_hash().alias("row"), F.octet_length("text").cast("long").alias("n_bytes"), "text")
            .mapInArrow(run, f"doc_id {kind}, row long, n_bytes long, n_shingles long, node long, bands array<long>"))


def _compare(members: DataFrame, words: int, threshold: int) -> DataFrame:
    """Links (a, b) within blocks; members has block, side, node and text."""

    def links(block: list[tuple[int, int, np.ndarray]]) -> Iterator[tuple[int, int]]:
        block.sort(key=lambda x: x[:2])
        split = sum(side == 0 for side, _, _ in block)
        pairs = link_block([s for _, _, s in block], threshold, 0 if split == len(block) else split)
        return ((block[a][1], block[b][1]) for a, b in pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, []
        for batch in batches:
            found = []
            keys, sides, nodes = (batch.column(i).to_pylist() for i in range(3))
            for part in text_slices(batch.column(3)):
                sets, bounds = shingle_sets(part, words)
                for i, a, b in zip(range(part.first, part.first + len(part)), bounds, bounds[1:]):
                    if keys[i] != key:
                        if len(block) > 1:
                            found += links(block)
                        key, block = keys[i], []
                    if not block or nodes[i] != block[-1][1]:  # repeated rows have one text
                        block.append((sides[i], nodes[i], sets[a:b].copy()))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
        if len(block) > 1:
            found = list(links(block))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (members.repartition("block").sortWithinPartitions("block", "node")
            .select("block", "side", "node", "text").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of threshold percent or more.

    A-Z count as a-z; words are what white space separates.  Returns per row of
    docs: doc_id, n_shingles, component_id (the least doc_id linked to it over any
    number of links, itself included), kept (it is that doc_id), group (names the
    component; NULL without words) and row (see row_hash).  A text without
    words has no shingles and no links.  Rows with a NULL doc_id are compared too;
    where a whole component has no id, component_id and kept are NULL.

    Documents with equal sets are one node from the start, however many they
    are, and only one of them brings its bands.  Nodes that share a band form
    candidate groups; a group too large for one block is dealt into parts, and a
    node meets the parts in which a node shares a band with it.  So no group has
    to fit one task, no pair goes missing, and long chains of weak candidates cost
    no more than their links.
    """
    prints = saved(_fingerprints(docs, words), "fingerprints")
    nodes = saved(prints.where(F.col("node").isNotNull()).groupBy("node")
                  .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("row", "n_bytes")).alias("text"),
                       F.first("bands").alias("bands")), "nodes")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where(F.col("hub") < F.col("last"))
    near = bands.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = saved(nodes.join(connected_components(near), "node").select("node", "component", "text.*", "bands"), "candidates")
    links = saved(_compare(_blocks(docs, groups), words, threshold), "near-links")
    joined = (nodes.join(connected_components(links), "node", "left")
              .select("node", "least_id", F.coalesce("component", "node").alias("component")))
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = saved(joined.join(least, "component").select("node", "component_id", F.col("component").alias("group")), "components")
    return (prints.select("doc_id", "row", "n_shingles", "node").join(ids, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"), "group", "row"))


def _meetings(groups: DataFrame) -> DataFrame:
    """Deal candidate groups into blocks of bounded size: row, node, side and block.

    groups has node, component, row, n_bytes and bands.  A group's nodes are dealt
    into parts; a block joins two parts, but holds only those of their nodes that
    share a band with a node of the other part.
    """
    parts = (groups.groupBy("component")
             .agg(F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_bytes") / BLOCK_BYTES)).alias("parts")))
    dealt = groups.join(parts, "component").withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
    bands = dealt.where(F.col("parts") > 1).select("node", "own", F.explode("bands").alias("band"))
    present = bands.groupBy("band").agg(F.collect_set("own").alias("others")).where(F.size("others") > 1)
    others = (bands.join(present, "band").groupBy("node")
              .agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")))
    return (dealt.join(others, "node", "left")
            .withColumn("other", F.explode(F.coalesce("others", F.array("own"))))
            .select("row", "node", (F.col("own") > F.col("other")).cast("int").alias("side"),
                    F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("block")))


def _blocks(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts of each block: block, side, node and text."""
    texts = docs.where(F.col("text").isNotNull()).select(row_hash().alias("row"), "text")
    return texts.join(broadcast_keys(saved(_meetings(groups), "blocks")), "row").select("block", "side", "node", "text")


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """The rows of docs without near duplicates: of each group the one with the least doc_id stays.

    Rows without words stay, but of rows equal in doc_id and text only one does.
    """
    groups = saved(near_duplicates(docs, words, threshold).select("doc_id", "group", "row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))["row"]
    chosen = groups.where(F.col("group").isNotNull()).groupBy("group").agg(first.alias("chosen"))
    members = groups.groupBy("row").agg(F.first("group").alias("group"), F.count("*").alias("n"))
    rows = members.join(chosen, "group", "left").withColumn("goes", F.coalesce(F.col("row") != F.col("chosen"), F.lit(False)))
    # few rows go, and few repeat as a whole: the others pass without a shuffle
    apart = saved(rows.where(F.col("goes") | (F.col("n") > 1)).select(F.col("row").alias("_row"), "goes"), "apart")
    repeated = saved(apart.where(~F.col("goes")).select("_row"), "repeated")
    keyed = docs.select(row_hash().alias("_row"), F.struct(*docs.columns).alias("_document"))
    return (keyed.join(broadcast_keys(apart.select("_row")), "_row", "left_anti")
            .unionByName(keyed.join(broadcast_keys(repeated), "_row", "left_semi").dropDuplicates(["_row"]))
            .select("_document.*"))
