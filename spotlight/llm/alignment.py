"""Alignment of the token ids that two tokenizers give the same texts.

Two tokens are linked if their bytes overlap. Both tokenizers see the whole text first. Where
tokens of both begin with a space at the same byte, the text can be cut: what lies between two
such anchors is a window whose alignment depends on its ids alone, so it is worked out once and
remembered by them. How many documents hold a linked pair is counted over the whole corpus; tasks
hold the frequent pairs, the rare ones reach their documents through a join.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.llm.hashing import mix
from spotlight.llm.tables import read_corpus, saved, text_or_empty
from spotlight.llm.tokens import tokenizer_path

#: How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts and rows of pairs handled at a time, windows after which a worker starts a new memory,
#: and the most pairs that every task holds, at 17 bytes each.
SLICE, COUNTED, REMEMBERED, HELD = 200, 2000, 300_000, 4_000_000

SPREAD = np.uint64(0x9E3779B97F4A7C15)

ALIGNED = "row long, doc_id long, n_a int, n_b int, n_groups int, n_links int, groups_sha256 string, pairs array<long>, times array<int>"


def byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters are themselves; the others follow in order from U+0100.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """The bytes of every id, their lengths, and whether they begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens])
        self.spaced = np.array([t[:1] == b" " for t in tokens])

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Aligner(dict):
    """Windows, as the ids of both sides in bytes, with their groups as text and linked pairs.

    A pair is its first id times the size of the second vocabulary, plus its second id.
    """

    def __init__(self, bpe_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        level = byte_level()
        with open(bpe_path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["content"] for token in stored["added_tokens"]}
        ranks = {bytes(level[c] for c in name): i for name, i in stored["model"]["vocab"].items() if name not in special}
        self.ranked = Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        entries = {i: token for token, i in ranks.items()}
        self.a = Vocabulary([entries.get(i, b"") for i in range(max(entries) + 1)])
        self.pieces = model = SentencePieceProcessor(model_file=piece_path)
        piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        self.b = Vocabulary([piece(i) for i in range(len(model))])
        self.sizes = self.a.lengths.tolist(), self.b.lengths.tolist()
        self.names = list(map(str, range(max(map(len, self.sizes)))))
        self._before: dict = {}

    def __missing__(self, window: tuple[bytes, bytes]) -> tuple[str, bytes]:
        if (known := self._before.get(window)) is None:
            known = self.align(*(array("i", ids) for ids in window))
        self[window] = known
        return known

    def align(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        """Walk over the ends of both sides: each stretch between two ends is a link."""
        sizes_a, sizes_b, names, size = self.sizes[0], self.sizes[1], self.names, len(self.sizes[1])
        i = j = 0
        end_a, end_b = sizes_a[a[0]], sizes_b[b[0]]
        side_a, side_b, groups, links = names[a[0]], names[b[0]], [], array("q")
        while True:
            links.append(a[i] * size + b[j])
            if end_a < end_b:
                i += 1
                end_a += sizes_a[a[i]]
                side_a += "," + names[a[i]]
            elif end_b < end_a:
                j += 1
                end_b += sizes_b[b[j]]
                side_b += "," + names[b[j]]
            else:
                groups.append(side_a + "|" + side_b)
                i, j = i + 1, j + 1
                if i == len(a):
                    return ";".join(groups), links.tobytes()
                end_a += sizes_a[a[i]]
                end_b += sizes_b[b[j]]
                side_a, side_b = names[a[i]], names[b[j]]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of a space and each text on both sides; none where their bytes aren't the text."""
        found, none = [], (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for text, pieces in zip(texts, self.pieces.encode(texts, num_threads=1)):
            ids, whole = self.ranked.encode_ordinary(" " + text), b" " + text.encode()
            same = text and self.a.text(ids) == whole == self.b.text(pieces)
            found.append((np.array(ids), np.array(pieces)) if same else none)
        return found

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[str, bytes]]]:
        """Cut ids of the same bytes at their anchors: where windows begin, and their alignments.

        The third part has each distinct window once, the second its place there for each window.
        """
        if len(self) > REMEMBERED:
            self._before = self.copy()
            self.clear()
        sides = [(ids, np.cumsum(v.lengths[ids]) - v.lengths[ids], v.spaced[ids]) for ids, v in ((a, self.a), (b, self.b))]
        shared = np.zeros(sides[0][1][-1] + sides[1][1][-1] + 1, np.uint8)
        for _, start, spaced in sides:
            shared[start[spaced]] += 1
        anchors = np.flatnonzero(shared == 2)
        digest, cuts = np.zeros(len(anchors), np.uint64), []
        for salt, (ids, start, _) in enumerate(sides):
            first = np.searchsorted(start, anchors)
            inside = start - np.repeat(anchors, np.diff(np.append(first, len(ids))))
            digest += np.add.reduceat(mix((ids + (inside << 24) + (salt << 60) + 1).astype(np.uint64) * SPREAD), first)
            cuts.append((ids.astype(np.int32).tobytes(), 4 * first, 4 * np.append(first[1:], len(ids))))
        _, once, place = np.unique(digest, return_index=True, return_inverse=True)
        keys = [[ids[i:j] for i, j in zip(low[once].tolist(), high[once].tolist())] for ids, low, high in cuts]
        return anchors, place, list(map(self.__getitem__, zip(*keys)))


@lru_cache(maxsize=1)
def aligner(bpe_path: str, piece_path: str) -> Aligner:
    """The window memory of this Python worker for two tokenizer files."""
    return Aligner(bpe_path, piece_path)


def align_slice(known: Aligner, texts: list[str]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """For each text its numbers and digest, its distinct pairs, and how often it has each."""
    ids = known.encode(texts)
    a, b = (np.concatenate(side) for side in zip(*ids))
    if len(a):
        anchors, place, windows = known.windows(a, b)
        groups, links = zip(*windows)
        ends = np.cumsum([known.a.lengths[side].sum() for side, _ in ids])
        cuts, place = [0, *np.searchsorted(anchors, ends).tolist()], place.tolist()
    for k, (a, b) in enumerate(ids):
        if not len(a):
            yield (0, 0, 0, 0, ""), a, a
            continue
        own = place[cuts[k] : cuts[k + 1]]
        text = ";".join(map(groups.__getitem__, own)).encode()
        linked = np.frombuffer(b"".join(map(links.__getitem__, own)), np.int64)
        yield (len(a), len(b), text.count(b";") + 1, len(linked), sha256(text).hexdigest()), *np.unique(linked, return_counts=True)


def align_texts(docs: DataFrame, bpe_path: str, piece_path: str) -> DataFrame:
    """Align every text of ``docs``; see ``ALIGNED`` for the rows, ``pairs`` are distinct."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(bpe_path, piece_path)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                rows, pairs, times = zip(*align_slice(known, part.column(2).to_pylist()))
                *numbers, digests = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(c, pa.int32()) for c in numbers), pa.array(digests)]
                    + [lists(pairs, pa.int64()), lists(times, pa.int32())],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )

    row = F.monotonically_increasing_id().alias("row")
    texts = docs.select(row, F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    return texts.mapInArrow(align, ALIGNED)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    starts = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(values)).cast(kind))


def count_documents(aligned: DataFrame) -> DataFrame:
    """How many documents hold each linked pair: pair, docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), COUNTED):
                pairs, n = np.unique(batch.column(0).slice(at, COUNTED).flatten().to_numpy(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], names=["pair", "docs"])

    return aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def sum_frequent(aligned: DataFrame, held: DataFrame) -> DataFrame:
    """Sums over each text's frequent pairs: row, count_sum, n_best, and its other pairs."""
    rows = held.toPandas().sort_values("pair")
    model = aligned.sparkSession.sparkContext.broadcast(tuple(rows[c].to_numpy() for c in ("pair", "docs", "best")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = model.value
        for batch in batches:
            for at in range(0, len(batch), COUNTED):
                part = batch.slice(at, COUNTED)
                pairs, times = (part.column(k).flatten().to_numpy() for k in (1, 2))
                ends = np.concatenate([[0], np.cumsum(part.column(1).value_lengths().to_numpy())])
                place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
                total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
                count = total(np.where(found, times * docs[place], 0) if len(known) else 0 * times)
                top = total(np.where(found, times * best[place], 0) if len(known) else 0 * times)
                rest = pa.array(np.concatenate([[0], np.cumsum(~found)])[ends].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(count, pa.int64()), pa.array(top, pa.int64())]
                    + [pa.ListArray.from_arrays(rest, pa.array(c[~found])) for c in (pairs, times)],
                    names=["row", "count_sum", "n_best", "pairs", "times"],
                )

    schema = "row long, count_sum long, n_best long, pairs array<long>, times array<int>"
    return aligned.select("row", "pairs", "times").mapInArrow(add, schema)


def align_tokenizers(docs: DataFrame, bpe_path: str, piece_path: str, held: int = HELD) -> DataFrame:
    """How the ids of two tokenizers line up in every text of ``docs``, and how usual that is.

    The tokenizers are a byte-level one whose ids follow its merges (ids a) and a sentence-piece
    model (ids b); both encode a space and the text, strings of special tokens as any other text. Returns doc_id, n_a, n_b, n_groups (stretches between the bytes where
    tokens of both end), n_links (overlapping tokens), count_sum (for each link, how many
    documents hold its pair), n_best (links whose pair is the most usual one of its id a, ties
    included) and groups_sha256. Null and empty texts, and those that a tokenizer changes, have
    no tokens. Rows may repeat. ``held`` is the most pairs that every task holds.
    """
    aligned = saved(align_texts(docs, bpe_path, piece_path), "aligned-texts")
    counted = saved(count_documents(aligned), "pair-counts")
    size = len(aligner(bpe_path, piece_path).b.tokens)
    first = F.floor(F.col("pair") / size).cast("long").alias("first")
    top = counted.groupBy(first).agg(F.max("docs").alias("top"))
    values = saved(
        counted.withColumn("first", first).join(F.broadcast(top), "first").select("pair", "docs", (F.col("docs") == F.col("top")).cast("int").alias("best")),
        "pair-values",
    )
    # At most ``held`` pairs can be in this many documents each.
    least = (values.agg(F.sum("docs")).first()[0] or 0) / held
    summed = saved(sum_frequent(aligned, values.where(F.col("docs") >= least)), "frequent-pairs")
    rare = (
        summed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
        .select("row", "p.pairs", "p.times")
        .join(values.where(F.col("docs") < least).withColumnRenamed("pair", "pairs"), "pairs")
        .groupBy("row")
        .agg(F.sum(F.col("docs") * F.col("times")).alias("more"), F.sum(F.col("best") * F.col("times")).alias("more_best"))
    )
    sums = summed.select("row", "count_sum", "n_best").join(rare, "row", "left")
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    numbers = [F.col(c).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")]
    return aligned.join(sums, "row").select("doc_id", *numbers, plus("n_best", "more_best"), plus("count_sum", "more"), "groups_sha256")


def align_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment of byte-level and sentence-piece ids in every document."""
    paths = map(tokenizer_path, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_corpus(spark, base_dir, "documents"), *paths)
