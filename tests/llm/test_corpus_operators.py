"""Corpus operators on small made-up rows, against brute force, round trips and the public tokenizers."""

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerosent.llm.components import connected_components
from aerosent.llm.decontamination import find_benchmark_passages
from aerosent.llm.language import detect_language, fit_language
from aerosent.llm.main_text import extract_main_text, main_text
from aerosent.llm.mixing import mix_sources
from aerosent.llm.near_duplicates import _meetings, drop_near_duplicates, near_duplicates
from aerosent.llm.sharding import Shard, assign_shards, balanced_tree, grow, shard_of
from aerosent.llm.token_counts import count_tokens
from aerosent.llm.token_files import SequenceReader, arrow_path, read_token_spans, write_token_files
from aerosent.llm.toxicity import fit_toxicity, score_toxicity
from aerosent.llm.vector_search import search_vectors

DOCS = "doc_id long, text string, lang string, source string, score double, key string, row long"
ODD_TEXTS = [None, "", " \n\t", "a", "ÄÖÜ ß", "1234 !!", "x" * 5000, "word " * 30_000, "same text here today ok", "same text here today ok"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, a NULL id, and columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 0.5, "k", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id at all", "en", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def test_toxicity_learns_a_stem_and_keeps_every_row(spark, odd, empty):
    rng = random.Random(1)
    texts = [words(rng, rng.choice((20, 90, 300))) for _ in range(240)]
    rows = [(i, t + " vilexy" + rng.choice("abcdef") * (i % 3) + " " + words(rng, 9) if i % 3 == 0 else t, int(i % 3 == 0))
            for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 180").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in score_toxicity(table, model).collect()}
    held = [(got[i].predicted, toxic) for i, _, toxic in rows if i >= 180]
    assert sum(a == b for a, b in held) >= 0.9 * len(held)
    scored = score_toxicity(odd, model).collect()
    assert len(scored) == odd.count() and all(0 <= r.score <= 1 for r in scored)
    assert score_toxicity(empty, fit_toxicity(empty, empty.select("doc_id", F.lit(1).alias("toxic")))).count() == 0


def test_language_by_held_out_accuracy(spark, tables_dir, odd, empty):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = detect_language(docs, fit_language(docs.where("doc_id % 3 > 0")), ["doc_id", "lang"]).where("doc_id % 3 = 0")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    got = detect_language(odd, fit_language(odd.where("lang = 'en'"))).collect()
    assert Counter(r.lang_pred for r in got) == {"und": 4, "en": 8}
    assert detect_language(empty, fit_language(empty)).count() == 0


def test_shards_move_only_into_the_new_one(spark, odd, empty):
    rows = assign_shards(spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")), balanced_tree(8), 500).toPandas()
    assert rows["size"].eq(3).all() and rows["text_crc32"].eq(zlib.crc32("é".encode())).all()
    sizes = rows.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    assert sizes["size"].between(2250, 2750).all()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {8} and 0.09 < len(moved) / len(rows) < 0.13
    assert assign_shards(odd, balanced_tree(3)).count() == odd.count() and assign_shards(empty, balanced_tree(3)).count() == 0


def test_rows_that_share_an_id_are_numbered_in_several_blocks(spark):
    docs = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    rows = assign_shards(docs, balanced_tree(2), 100).orderBy("slot").toPandas()
    assert rows["slot"].tolist() == list(range(2000)) and rows["shard"].nunique() == 1
    assert (rows["text_crc32"].diff() < 0).sum() == 10  # each of the 11 blocks is in order of its own


def test_a_weight_moves_rows_only_between_the_subtrees_it_changes(spark):
    tree = balanced_tree(8)
    heavier = [Shard(s.shard, s.region, s.rack, 2.0 if s.shard == 0 else 1.0) for s in tree]
    keys = spark.range(5000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), heavier).alias("b")).toPandas()
    moved = keys[keys["a"] != keys["b"]]
    assert len(moved) and set(moved["b"]) <= {0, 1, 2, 3}  # the region of shard 0
    assert len(grow(tree)) == 9


def test_token_counts_equal_the_library(spark, odd, empty):
    import sentencepiece

    rng = random.Random(2)
    alphabets = ("ab ", "aab\n ", "the in on ", "１é漢字🙂 a\x00", "=-# \t", "0123456789abcdef")
    texts = ["".join(rng.choice(a) for _ in range(rng.choice((1, 9, 200)))) for a in alphabets * 20]
    texts += ["ab" * 3000, "▁x  ▁", "<s> </s>", *(t for t in ODD_TEXTS if t)]
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in count_tokens(df, tokenizer("piece_bpe_32k.model"), limit=50).collect()}
    for i, text in enumerate(texts):
        n = len(model.encode(text))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len(text.encode()), n > 50), text[:40]
    assert count_tokens(odd, tokenizer("piece_bpe_32k.model")).count() == odd.count()
    assert count_tokens(empty, tokenizer("piece_bpe_32k.model")).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (400, 12))
    vectors[100:300] = vectors[50]  # many ties
    vectors[:40, ::2] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (550, [float("nan")] * 12), (600, [1.0, None])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search_vectors(df, k=5, every=50, query_block=3, candidate_block=90).toPandas()
    whole = np.floor(256 * vectors).astype(np.int64)
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        want = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        own = got[got["query_id"] == q].sort_values("rank")
        assert list(own["vec_id"]) == want and list(own["score"]) == list(scores[want])
    assert len(got) == 40 and search_vectors(df.limit(0)).count() == 0


def test_vectors_that_share_an_id_all_take_part(spark):
    rows = [(50, [1.0, 0.0], 1), (50, [2.0, 0.0], 1), (7, [3.0, 0.0], 1), (7, [3.0, 0.0], 1), (None, [9.0, 9.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, row int")
    got = sorted((r["score"], r["vec_id"], r["query_id"]) for r in search_vectors(df, k=5, every=50, scale=1).collect())
    assert got == [(2, 50, 50)] * 2 + [(3, 7, 50)] * 2 + [(6, 7, 50)] * 2


@pytest.mark.parametrize("path, expected", [
    ("s3a://bucket/a/b", "s3://bucket/a/b"), ("s3n://bucket/a", "s3://bucket/a"), ("dbfs:/work/a", "/dbfs/work/a"),
    ("gs://bucket/a", "gs://bucket/a"), ("file:/tmp/a", "file:/tmp/a"), ("/tmp/a", "/tmp/a")])
def test_paths_for_arrow(path, expected):
    assert arrow_path(path) == expected


def test_token_files_round_trip(spark, odd, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = [*(t for t in ODD_TEXTS), "a  b \n c", "end  ", " lead", "x<|endoftext|> y", "it's  'll", "a  b\x85 c"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    index = write_token_files(df, tokenizer("byte_bpe_50k.json"), length=16)
    got = {r.doc_id: r for r in read_token_spans(index).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), repr(text)[:40]
        start += len(ids)
    entry = index.orderBy("part", "at").first()
    ids, mask = SequenceReader(entry["file"]).sequence(0)
    assert len(ids) == len(mask) == 16 and mask.any()
    assert read_token_spans(write_token_files(odd, tokenizer("byte_bpe_50k.json"))).count() == odd.count()
    assert read_token_spans(write_token_files(empty, tokenizer("byte_bpe_50k.json"))).count() == 0


def test_mixture_meets_capped_targets(spark, odd, empty):
    rng = random.Random(4)
    rows = [(i, words(rng, rng.randrange(1, 60)), "abc"[min(2, i % 40)] if i % 11 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, (5, 2, 1), 3).toPandas()
    size = {s: g["size"].sum() for s, g in got.groupby(got["source"].fillna("~"))}
    weight, total = dict(zip(sorted(size), (5, 2, 1, 5))), sum(size.values())
    target, open_ = {}, set(size)
    while True:  # fill, clamp and fill again
        left = total - sum(target.values())
        over = [s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 3 * size[s]]
        if not over:
            break
        for s in over:
            target[s] = 3 * size[s]
            open_.remove(s)
    target |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    for s, g in got.groupby(got["source"].fillna("~")):
        assert g["target"].iloc[0] == pytest.approx(target[s]) and abs(g["taken"].sum() - target[s]) <= 60
    assert (got["taken"] <= 3 * got["size"]).all()
    again = mix_sources(docs.repartition(5), (5, 2, 1), 3).toPandas()
    assert dict(zip(got["doc_id"], got["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    assert mix_sources(odd).count() == odd.count() and mix_sources(empty).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="with-sidebar">
<nav><ul><li><a href="/">Home</a><li>News</ul></nav><div class="cookie-notice">We use cookies</div>%s
<h1>Head &amp; line</h1><p>First <b>bold</b>
 part.<script>var a = "</p><p>no";</script><div class="ad">Buy now</div><p>&Uuml;ber 5 &lt; 6.</p><p>Ok.</p>%s
<aside>More</aside><section id="comments"><p>Nice one, thanks for it all</p></section><form>Mail <input></form><footer>&copy; me</footer></body></html>"""


def test_main_text_with_and_without_an_article(spark):
    want = "Head & line First bold part. Über 5 < 6. Ok."
    assert extract_main_text(PAGE % ("<article>", "</article>")) == want
    assert extract_main_text(PAGE % ("<div>", "</div>")) == want
    assert [extract_main_text(x) for x in (None, "", "<nav>a</nav>", "just text", "a < b <!-- c", "<p>x" * 3)] \
        == ["", "", "", "just text", "a < b", "x x x"]
    rows = [(1, "u", PAGE % ("", ""), "t"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {(r.page_id, r.text, r.n_chars) for r in main_text(df).collect()} == {(1, want, len(want)), (None, "", 0)}
    assert main_text(df.limit(0)).count() == 0


def test_main_text_keeps_short_parts_between_furniture():
    share = "<ul class='share'><li>Mail</li><li>Print</li><li>Copy</li></ul>"
    related = "<aside><ul><li>One</li><li>Two</li><li>Three</li></ul></aside>"
    body = f"<h1>Head</h1>{share}<p>{'Long part. ' * 30}</p>{related}<p>The end.</p>"
    want = f"Head {'Long part. ' * 30}The end."
    assert extract_main_text(f"<div>{body}</div>") == want
    assert extract_main_text(f"<div>{body}</div><article>Teaser</article>") == want
    assert extract_main_text(f"<p>Before</p><h1>Head</h1>{share}<article><p>{'Long part. ' * 30}</p>{related}<p>The end.</p></article><p>After</p>") == want


@pytest.mark.parametrize("opening, closing", [
    ('<form method="post" id="aspnetForm"><label>Find</label><input><button>Go</button>', "</form>"),
    ('<div class="content sidebar-right">', "</div>"),
    ('<div class="elementor-widget">', "</div>"),
    ('<div class="widget">', "</div>"),
])
def test_main_text_inside_a_form_or_a_named_container(opening, closing):
    comments = f"<div class='comments'><p>{'I disagree. ' * 40}</p></div><div class='sidebar'><p>About us</p></div>"
    text = "A part of it. " * 9
    for body in (f"<h1>Head</h1><p>{text}</p>", f"<article><h2>Head</h2><p>{text}</p></article>"):
        want = f"Head {text.strip()}"
        assert extract_main_text(f"<body>{opening}{body}{closing}{comments}</body>") == want
        assert extract_main_text(f"<body>{opening}{body}{comments}{closing}</body>") == want
    assert extract_main_text(f"<h1>Head</h1>{opening}<p>{text}</p>{closing}{comments}") == want
    assert extract_main_text(f"{opening}<p>{text}</p>{closing}<div class='sidebar'><p>About us</p></div>") == text.strip()


def test_main_text_leaves_out_unnamed_menus_and_imprints():
    text = "A part of the article that is about as long as they are. " * 3
    menu = "<div class='top'><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/s'>Sports</a></li></ul></div>"
    imprint = "<div class='bottom'><p>© Example Media, 5 Some Street</p><p>All rights reserved</p></div>"
    body = f"<h2>Head</h2><p>{text}</p><p>No.</p><section><p>{text}</p></section><p>Yes.</p>"
    assert extract_main_text(f"<body>{menu}<div>{body}</div>{imprint}</body>") == f"Head {text}No. {text}Yes."


@pytest.mark.parametrize("part", ["<a href='x>", "</b>", "<div>", "<!", "<b></i>", "<script>", "<p title=\"x>y ", "<x "])
def test_broken_markup_takes_time_in_proportion(part):
    start = time.process_time()
    extract_main_text(part * 100_000)
    assert time.process_time() - start < 2


def test_main_text_of_a_very_long_page_and_of_repeated_ones(spark):
    page = f"<article>{'<p>One paragraph.</p>' * 50_000}</article>"
    rows = main_text(spark.createDataFrame([(1, "u", page)] * 3, "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.n_chars) for r in rows] == [(1, 50_000 * 15 - 1)] * 3


def test_main_text_keeps_formulas_in_their_sentence():
    formula = "<math><semantics><mrow><mi>a</mi><mo>+</mo><mn>1</mn></mrow><annotation encoding='TeX'>a+1</annotation></semantics></math>"
    assert extract_main_text(f"<p>Let {formula} be even.</p><p>Then</p>") == "Let a+1 be even. Then"


def brute_components(texts, n, threshold):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if label[i] > label[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) and sets[j]:
                    label[i], changed = label[j], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark, odd, empty, monkeypatch):
    rng = random.Random(5)
    base = [words(rng, n) for n in (4, 60, 90, 200)]
    texts = {}
    for i in range(170):
        w = rng.choice(base).split()
        for _ in range(rng.choice((0, 0, 1, 1, 2, 3, 6))):
            w[rng.randrange(len(w))] = f"n{rng.randrange(10 ** 6)}"
        texts[i] = " ".join(w).upper() if i % 7 == 0 else " ".join(w)
    texts |= {200: None, 201: "", 202: "two words", 203: "Two  words", 204: "two"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = brute_components(texts, 3, 85)
    for block in (1024, 20):  # one block for a group, and many
        monkeypatch.setattr("aerosent.llm.near_duplicates.BLOCK_DOCS", block)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, 3, 85).collect()}
        assert got == want
    assert drop_near_duplicates(df, 3, 85).count() == len({c for _, c in want.values()})
    assert near_duplicates(odd).count() == odd.count() and near_duplicates(empty).count() == 0
    kept = drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == odd.count() - 2 and drop_near_duplicates(empty).count() == 0


def test_a_chain_of_candidates_costs_no_more_than_its_links(spark, monkeypatch):
    monkeypatch.setattr("aerosent.llm.near_duplicates.BLOCK_DOCS", 20)
    chain = [(i, 0, i, 100, [i, i + 1]) for i in range(600)]  # each shares a band with the next
    groups = spark.createDataFrame(chain, "node long, component long, row long, n_bytes long, bands array<long>")
    met = _meetings(groups).collect()
    assert len(met) <= 3 * len(chain)  # 30 parts: every pair of them would send each text 30 times
    blocks = {}
    for r in met:
        blocks.setdefault(r.node, set()).add(r.block)
    assert all(blocks[i] & blocks[i + 1] for i in range(599))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(3, 3), (None, 4), (500, 1), (500, 2)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 400))} | {500: 1, 1: 1, 2: 1}
    assert got == want


def test_benchmark_passages_within_the_edit_budget(spark, odd, empty):
    rng = random.Random(6)
    items = [(i, words(rng, n, 50)) for i, n in enumerate((20, 40, 80, 400))] + [(9, "tiny"), (10, None)]
    damaged = list(items[1][1])
    for k in (10, 60, 110):
        damaged[k] = "#"
    del damaged[30]
    filler = lambda: words(rng, 200, 5000)
    texts = {1: f"{filler()} {items[0][1].upper()}", 2: items[1][1].replace(" ", "\n"), 3: f"{filler()} {''.join(damaged)} {filler()}",
             4: filler(), 5: f"{items[2][1]} {filler()} {items[3][1]}", 6: None, 7: items[2][1][:100], 8: "tiny " * 50}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in find_benchmark_passages(df, benchmark).collect()}
    # the edits are those of the best 128 bytes of an item
    assert got == {(1, 0): 0, (2, 1): 0, (3, 1): 3, (5, 2): 0, (5, 3): 0, (8, 9): 0}
    assert find_benchmark_passages(odd, benchmark).count() == 0 and find_benchmark_passages(df, benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(empty, benchmark).count() == 0


def test_copied_runs_of_benchmark_items_are_found(spark):
    rng = random.Random(8)
    items = [(0, words(rng, 200, 5000)[:394]), (1, words(rng, 400, 5000)[:1024])]
    runs = [(item, start, size) for item, text in items for size in (191, 335, 860) for start in range(0, len(text) - size + 1, 37)]
    texts = [(i, f"{words(rng, 30, 5000)} {items[item][1][start: start + size]} {words(rng, 30, 5000)}")
             for i, (item, start, size) in enumerate(runs)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = find_benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, item) for i, (item, _, _) in enumerate(runs)} and len(found) == len(runs)


def test_short_benchmark_items_match_exactly_between_word_boundaries(spark):
    items = spark.createDataFrame([(0, "Who was Ada?"), (1, "über allem")], "item_id long, text string")
    texts = ["So: who  was Ada? who was ada?", "“Über allem” stand", "über allem", "who was adam?", "darüber allem", "über allemé", "who was bda?"]
    found = find_benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert {tuple(r) for r in found} == {(0, 0, 4, 0), (1, 1, 3, 0), (2, 1, 0, 0)}


def test_runs_of_spaces_and_items_of_three_bytes(spark):
    code = [(i, "\n".join(f"{' ' * 12}value_{i}_{k} = call_{k * i}({k})" for k in range(6))) for i in range(160)] + [(500, "a+b"), (501, " ")]
    texts = [" " * 1_000_000, "-" * 500_000, "x = a+b", "x = a+bc", code[7][1].replace(" " * 12, "\t"), "é" * 3]
    found = find_benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                    spark.createDataFrame(code, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found if r.edits == 0) == [(2, 500, 0), (4, 7, 0)]
    assert {r.doc_id for r in found} == {2, 4}
