"""Corpus operators on small made-up rows, against plain Python or exact round trips."""

import io
import os
from collections import Counter, defaultdict
from hashlib import sha256
from math import isclose
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spotlight.llm import exact, html_text, mixing, near, packing, planes, quality, rules, urls
from spotlight.llm.tables import saved
from spotlight.llm.tokens import WordIds, tokenizer_path

SCHEMA = "doc_id long, text string, source string, target string, size string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{int(i)}" for i in rng.zipf(1.3, n) % 5000)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, empty and very long texts, copies, a repeated row, clashing columns."""
    long = prose(1, 6000)
    near_copy = long.replace("w1 ", "x ", 3)
    texts = [None, "", " \n", "One  two", "one  TWO", "Ä b", "ä b", long, near_copy, long, prose(2, 300), prose(3, 300)]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "t", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    rows = docs.collect()
    lower = lambda t: (t or "").encode().lower()
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r.text)].append(r.doc_id)
    want = {(r.doc_id, max(g), len(g), r.doc_id == max(g), sha256(lower(r.text)).hexdigest()) for r in rows for g in [groups[lower(r.text)]]}
    found = exact.exact_duplicates(docs).collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == want
    assert exact.exact_duplicates(empty).count() == 0


def test_rules_count_repeats(spark, empty):
    phrase = "a b c d e f g h i"
    texts = [None, "", phrase, f"{phrase}\n{phrase}\nx", "#! the " * 12, prose(4, 50), "the " + " ".join("abcdefghijklmnopqrstu")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in rules.apply_rules(df).collect()}
    for i, text in enumerate(texts):
        words, runs = (text or "").split(), defaultdict(list)
        for k in range(len(words) - 7):
            runs[tuple(words[k : k + 8])].append(k)
        repeated = {k + j for at in runs.values() if len(at) > 1 for k in at for j in range(8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(repeated))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert got[3].n_dup_lines == 1 and "symbols" in got[4].failed_rules and not got[0].kept
    assert rules.apply_rules(empty).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, "w " * (1 + i * 7 % 90), f"s{min(i % 9, 4)}") for i in range(900)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size) and r.target <= 2 * r.source_size
    assert isclose(sum(target.values()), 1.5 * sum(r.size for r in mixed))
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] for s in target)
    odd = mixing.mix_sources(docs)
    assert odd.count() == docs.count() and odd.where("size = 0 and taken > 0").count() == 0
    assert mixing.mix_sources(empty).count() == 0


def test_words_encode_like_whole_texts():
    odd = ["<|endoftext|> a", "a <|endoftext|>", "b<|endoftext|>. <|endoftext|>,", "it's I'll  x", "Ünï ß. ", "a 　 b", "½ x²,", "...  ,", "a\nb\n c\td", "", " ", " a b"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids, whole = WordIds(tokenizer_path(name), remembered=5), Tokenizer.from_file(tokenizer_path(name))
        for text in [*odd, prose(5, 60)]:
            want = whole.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids.text(text), np.uint32).tolist() == want, text


def test_packing_is_gapless_and_tight(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = saved(packing.document_pieces(docs, path, length=64), "test-pieces")
    packed = packing.pack(pieces, length=64).toPandas().sort_values(["sequence_id", "offset"])
    assert len(packed) == pieces.count() and packed["length"].max() <= 64
    assert (packed.groupby("sequence_id")["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert packed["sequence_id"].nunique() <= packed["length"].sum() / 64 * 1.02 + 1
    assert packing.pack(packing.document_pieces(empty, path)).count() == 0


@pytest.mark.parametrize("count", [planes.BYTES, planes.BITS])
def test_planes_round_trip(count):
    ids = [np.random.default_rng(k).integers(0, 1 << 20, n, dtype=np.uint32) for k, n in enumerate([1, 0, 700, 33, 5])]
    sink = io.BytesIO()
    writer = planes.PlaneWriter(sink, count, chunk=64)
    for i, part in enumerate(ids):
        writer.add(i, part.tobytes())
    writer.close()
    reader = planes.PlaneReader(pa.BufferReader(sink.getvalue()))
    whole = np.concatenate(ids)
    assert (reader.ids(0, len(whole)) == whole).all() and (reader.ids(60, 200) == whole[60:200]).all()


def test_id_files_hold_every_document(docs, empty, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    nameless = docs.where("doc_id = 3").limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.unionByName(nameless)
    got = planes.read_checksums(planes.write_ids(docs, f"file://{tmp_path}/ids", path)).orderBy("start").collect()
    encoder, start = Tokenizer.from_file(path), 0
    for row, want in zip(got, sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id), strict=True):
        ids = [*encoder.encode(want.text or "", add_special_tokens=False).ids, planes.END]
        size = len(ids)
        assert (row.doc_id, row.start, row.n_tokens) == (want.doc_id, start, size)
        assert row.ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
        start += size
    assert planes.read_checksums(planes.write_ids(empty, f"file://{tmp_path}/none", path)).count() == 0


@pytest.mark.parametrize("bucket, pivots", [(near.BUCKET, near.PIVOTS), (6, 2)])
def test_near_duplicates_equal_brute_force(spark, docs, empty, monkeypatch, bucket, pivots):
    monkeypatch.setattr(near, "BUCKET", bucket)
    monkeypatch.setattr(near, "PIVOTS", pivots)
    base = prose(9, 200).split()
    edited = [" ".join([*base[:k], "edit", *base[k + 1 :]]) for k in range(0, 200, 8)]
    rows = [(100 + i, t) for i, t in enumerate([*edited, edited[0], "a b", "a b c", prose(10, 150)])]
    df = docs.select("doc_id", "text").distinct().unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for r in df.collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    for r in near.near_duplicates(df).collect():
        seen, todo = set(), [r.doc_id]
        while todo:
            if (x := todo.pop()) not in seen:
                seen.add(x)
                todo += links[x]
        assert (r.class_id, r.n_links) == (min(seen), len(links[r.doc_id])), r.doc_id
    assert near.near_duplicates(empty).count() == 0


def test_dedup_keeps_rows_without_an_id_of_their_own(spark):
    a, b, c, d, e = (prose(20 + k, 200) for k in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (8, c), (None, c), (9, e), (10, e + " more"), (None, e + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.drop_copies(spark, docs, "")
    assert set(map(tuple, once.collect())) == {*rows} - {(7, c), (None, c)} and once.count() == 7
    kept = corpus_pipeline.drop_near_copies(spark, once, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (7, d), (8, c), (9, e)], key=str)


def test_quality_learns_and_takes_odd_rows(spark, docs, empty):
    good, bad = [prose(k, 150) for k in range(60)], [prose(k, 150).upper().replace(" ", "!! ") for k in range(60)]
    df = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = df.selectExpr("doc_id", "int(doc_id < 60) as quality")
    model = quality.learn(df, labels.where("doc_id % 3 <> 1"))
    held = quality.score_quality(df, model).join(labels, "doc_id").where("doc_id % 3 = 1").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality.learn(df, labels.limit(0)) is None and quality.score_quality(empty, None).count() == 0


def test_page_text(spark):
    menu = "<div><ul><li>Home<li>About us</ul></div>"
    page = "<html><body>{m}<article><h1>T {k}</h1><p>a &amp;\n b {k}<p><b>c</b>d<br>{k}</article><div class='comments'>no</div></body>"
    rows = [(k, "http://h.org/x", page.format(m=menu, k=k)) for k in range(8)] + [(8, None, None), (9, "x", ""), (10, "http://o.net", "<p>lone")]
    got = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k].text for k in (3, 8, 9, 10)] == ["T 3\na & b 3\ncd 3", "", "", "lone"]
    assert got[3].n_chars == len(got[3].text) and got[3].url == "http://h.org/x"


def page_texts(spark, pages):
    df = spark.createDataFrame([(k, *page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_text.extract_text(df).orderBy("page_id").collect()]


def test_copied_pages_keep_their_text(spark):
    page = "<body><div>Home</div><article><p>story {}</p></article><script>{}</script></body>"
    copies = [(f"http://h.org/a?from={k}", page.format("one", k)) for k in range(12)]
    others = [(f"http://h.org/{k}", page.format(k, 0)) for k in range(5)]
    assert page_texts(spark, copies + others) == ["story one"] * 12 + [f"story {k}" for k in range(5)]


def test_layout_classes_keep_the_article():
    text = "<p>A long story of many words.</p><div class='comments'>no</div><form>Your name</form>"
    pages = [
        f"<body class='single no-sidebar'>{text}</body>",
        f"<div class='has-sidebar'><ul class='menu'><li><a>{'Many links ' * 9}</a></ul>{text}</div>",
        f"<form action='/'><main id='search'><article class='comments-open'>{text}</article></main></form>",
        "<div class='has-sidebar'><a>A long story of many words.</a></div><div hidden>no</div>",
    ]
    assert [html_text.article_text(html_text.parse(page), set()) for page in pages] == ["A long story of many words."] * 4


def test_broken_markup_and_long_comments():
    comments = "<li><article class='comment-body'>I agree with every word of this.</article>" * 9
    pages = {
        "<p>a<![foo bar]>b<p>c<![": "ab\nc",
        "<p>one<!-- never closed <p>two": "one",
        "<p>one<!doctype html": "one",
        "<p>a<![if IE]>b<![endif]>c": "abc",
        f"<article><p>Short news.</p></article><section id='comments'><ol>{comments}</ol></section>": "Short news.",
        f"<div><p>Short news.</p><div class='comments'><ol>{comments}</ol></div></div>": "Short news.",
        "<div class='post comments-closed'><p>Long news of today.</p></div><p>x": "Long news of today.\nx",
        f"<div class='ads'><article><p>Inside.</p></article></div><div class='ad'>{'Buy now. ' * 30}</div>": "Inside.",
    }
    for page, want in pages.items():
        found = html_text.article_text(html_text.parse(page), set())
        assert found == want, page


def test_templates_of_a_section_are_cut(spark):
    page = "<body><div>All</div><div>Menu {}</div><p>story {}</p></body>"
    pages = [(f"http://h.org/{part}/{k}", page.format(part, f"{part} {k}")) for part in ("de", "en", "fr") for k in range(6)]
    pages.append(("http://h.org/new/1", page.format("new", "new 1")))
    want = [f"story {part} {k}" for part in ("de", "en", "fr") for k in range(6)]
    assert page_texts(spark, pages) == [*want, "Menu new\nstory new 1"]


def test_url_verdicts(spark):
    listed = {"http://A.Example.org/es/1": "example.org/es/", "https://x.com/de/": "com/de/", "http://b.org/x?a": "org/", "http://example.org/en/12": "example.org/en/1"}
    other = ["http://n.net/es/4", "http://n.net", None, "no url", "http://notorg/x"]
    urls_ = [*listed, *other] * 5
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls_)], "page_id long, url string, host string")
    got = urls.judge_urls(df).collect()
    assert len(got) == len(urls_) and all(r.rule == listed.get(r.url) and r.verdict in ("allow", "block") for r in got)
    assert {r.verdict for r in got if r.url == other[0]} == {"block"}
    assert {(r.host, r.path) for r in got if r.url in (None, "no url")} == {("", "")}
    assert urls.judge_urls(df.limit(0)).count() == 0


def test_corpus_tables(spark):
    """Held-out documents of the sample corpus score as their labels say."""
    base = os.path.join(os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), "sf0.01")
    found = quality.classify_documents(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    rows = found.where("quality is not null").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)
