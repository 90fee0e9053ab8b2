"""Token alignment, hard negatives and fingerprints on small made-up rows, against plain Python."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotlight.llm import alignment, fingerprints, negatives
from spotlight.llm.tokens import tokenizer_path


def plain_alignment(texts):
    """Per text its counts and digest, by comparing the byte ranges of whole encodings."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    level, entries = alignment.byte_level(), {i: t for t, i in first.get_vocab().items()}
    found, docs = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(level[c] for c in entries[i])) for i in first.encode(whole.decode(), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            found.append(None)
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(i, end - len(t), end) for (i, t), end in zip(side, ends)])
        links = [(i, j) for i, low, high in spans[0] for j, start, end in spans[1] if start < high and low < end]
        shared = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = [([], []) for _ in shared]
        for k, side in enumerate(spans):
            for i, _, end in side:
                groups[bisect_left(shared, end)][k].append(str(i))
        digest = sha256(";".join(",".join(x) + "|" + ",".join(y) for x, y in groups).encode()).hexdigest()
        found.append((len(a), len(b), len(shared), links, digest))
        docs.update(set(links))
    top = defaultdict(int)
    for (i, _), n in docs.items():
        top[i] = max(top[i], n)
    return [
        (*f[:3], len(f[3]), sum(docs[x] == top[x[0]] for x in f[3]), sum(docs[x] for x in f[3]), f[4]) if f else (0, 0, 0, 0, 0, 0, "")
        for f in found
    ]


@pytest.mark.parametrize("held", [alignment.HELD, 30])
def test_alignment_equals_plain_comparison(spark, held):
    odd = [None, "", " ", "a", "  two  spaces ", "line\nbreak\tand tab", "Ünï ß ½ x²", "▁ mark", "<|endoftext|> <s> it's", "zzqx" * 40]
    rng = np.random.default_rng(3)
    texts = odd + [" ".join(f"word{int(i)} the extraordinary" for i in rng.zipf(1.5, 30) % 50) for _ in range(20)] + ["a", "a"]
    rows = [(None if k == 4 else k, t, "x") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    got = sorted(map(tuple, alignment.align_tokenizers(df, *paths, held=held).collect()), key=str)
    assert got == sorted(((r[0], *w) for r, w in zip(rows, plain_alignment(texts))), key=str)
    assert alignment.align_tokenizers(df.limit(0), *paths).count() == 0


def plain_negatives(rows):
    floors = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows}
    want = set()
    for a in (i for i in floors if i % 10 == 0):
        scores = sorted((-sum(x * y for x, y in zip(floors[a][1], v)), i, label) for i, (label, v) in floors.items())
        for best, p, _ in [s for s in scores if s[2] == floors[a][0] and s[1] != a][:5]:
            fit = [s for s in scores if s[2] != floors[a][0] and -80 * best <= -100 * s[0] <= -100 * best][:5]
            want |= {(a, p, k + 1, i, -best, -score) for k, (score, i, _) in enumerate(fit)}
    return want


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    """Small parts and blocks, ties, copies, a common vector, and rows that take no part."""
    for name, value in (("PART", 60), ("BLOCK", 7)):
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(5)
    rows = [(k, [0.5, 0.25, 0.0] if k % 4 == 0 else (rng.integers(-3, 6, 3) / 4).tolist(), int(rng.integers(0, 3))) for k in range(300)]
    rows += [(300 + k, [float(k), 1.0], 1) for k in range(3)]
    odd = [(1000, None, 1), (1010, [0.5, None, 1.0], 1), (1020, [float("nan"), 1.0, 1.0], 2), (1030, [math.inf, 0.0, 0.0], 1), (1040, [0.5] * 3, None), (None, [0.5] * 3, 1), rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x"))
    got = negatives.hard_negatives(df, F.col("id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_negatives(rows)
    assert negatives.hard_negatives(df.limit(0), F.col("id") % 10 == 0).count() == 0
    assert negatives.hard_negatives(df, F.col("id") < 0).count() == 0


@pytest.mark.parametrize("size, leaf", [(1, 4), (3, 1), (2, 5)])
def test_tree_search_equals_sorting(size, leaf):
    rng = np.random.default_rng(size)
    ids, labels, vectors = rng.permutation(400), rng.integers(0, 4, 400), rng.integers(-4, 5, (400, size)).astype(float)
    tree = negatives.Tree(ids, labels, vectors, leaf)
    spans = [(-math.inf, math.inf), (0, 5), (3, 3), (-9, -2), (99, 100)]
    for k in range(0, 400, 9):
        scores = vectors @ vectors[k]
        for same in (True, False):
            fit = (labels == labels[k]) & (ids != ids[k]) if same else labels != labels[k]
            every = sorted(zip((-scores[fit]).tolist(), ids[fit].tolist()))
            want = [[r for r in every if low <= -r[0] <= high][:6] for low, high in spans]
            assert list(tree.search(ids[k], labels[k], vectors[k], same, 6, spans)) == want


def test_evenness_equals_entropy():
    data = np.frombuffer(b"aaaaaaaaaaaaaaaaaaaaabcabcabcdefghijklmnopqrstuvwxyz  the end of it", np.uint8)
    size, terms = fingerprints.WINDOW, fingerprints.TERMS
    want = [sum(terms[n] for n in Counter(data[k : k + size].tolist()).values()) * (fingerprints.CLASSES - 1) // terms[-1] for k in range(len(data) - size + 1)]
    assert fingerprints.evenness(data).tolist() == want


def test_fingerprints(spark, monkeypatch):
    rng = np.random.default_rng(8)
    prose = lambda n: " ".join("".join(map(chr, rng.integers(97, 123, rng.integers(2, 9)))) for _ in range(n))
    a, b, long = prose(400), prose(400), prose(9000)
    texts = [None, "", "ab", a, b, a[:1200] + b[1200:], long, a, "x" * 500, long[20_000:]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = df.select("doc_id", fingerprints.fingerprinter(df.select("text"))("text").alias("print"))
    prints = {r.doc_id: r.print for r in marked.collect()}
    assert prints[0] == prints[1] == "" and prints[2] and prints[8] and prints[3] == prints[7] != prints[4]
    near = {(x, y): fingerprints.overlap(prints[x], prints[y]) for x in prints for y in prints}
    assert near[3, 7] == near[0, 1] == 1 and near[3, 4] < 0.1 and 0.3 < near[3, 5] < 0.7 and near[9, 6] > 0.9 and near[0, 3] == 0
    pairs = marked.alias("a").join(marked.alias("b"), F.col("a.doc_id") + 1 == F.col("b.doc_id"))
    found = pairs.select("a.doc_id", fingerprints.likeness("a.print", "b.print").alias("near")).collect()
    assert all(r.near == near[r.doc_id, r.doc_id + 1] for r in found)
    compare = fingerprints.comparer(df.select("text"))
    for r in df.select("doc_id", compare("text", F.lit(a), "text").alias("c")).collect():
        assert r.c.fingerprint == prints[r.doc_id] == r.c.others[1].fingerprint and r.c.others[1].likeness == 1
        assert tuple(r.c.others[0]) == (prints[3], near[r.doc_id, 3])
    # A long text has the same fingerprint in segments as in one piece, alone or among others.
    ranks = fingerprints.rank_classes(fingerprints.count_classes(df.select("text")))
    encoded = [(t or "").encode() for t in texts]
    monkeypatch.setattr(fingerprints, "STEP", 1000)
    monkeypatch.setattr(fingerprints, "TOGETHER", 5000)
    assert fingerprints.fingerprints(encoded, ranks) == list(prints.values())
    assert (fingerprints.rank_classes(fingerprints.count_classes(df.select("text"))) == ranks).all()
    assert fingerprints.fingerprints([encoded[6]], ranks) == [prints[6]]
