"""Document fingerprints from statistically improbable features.

A feature is a window of bytes. How rare its entropy is in the corpus gives each window a rank;
the windows that rank lowest within many runs of neighbouring windows are selected. They go into
a chain of Bloom filters, which is the fingerprint: texts that share parts share bits, wherever
the parts stand.
"""

from __future__ import annotations

import math
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from spotlight.llm.hashing import mix
from spotlight.llm.tables import text_or_empty

#: Bytes of a feature, neighbouring features of a run, and runs that a feature must win.
WINDOW, RUN, WINS = 16, 64, 8

#: Bits and features of a filter, and bits set by a feature.
BITS, CAPACITY, HASHES = 2048, 160, 5

#: Bytes of a long text, and of several texts, that are handled at a time.
STEP, TOGETHER = 1 << 18, 1 << 18

#: Texts whose fingerprints are made together.
ROWS = 200

#: What ``comparer`` returns for each row.
COMPARED = StructType().add("fingerprint", StringType()).add(
    "others", ArrayType(StructType().add("fingerprint", StringType()).add("likeness", DoubleType()))
)

#: n * log2(n) for n equal bytes of a window in whole numbers, so sums are exact, and the
#: number of classes that the sums fall into.
TERMS = np.array([round(n * math.log2(n) * 2**16) if n else 0 for n in range(WINDOW + 1)], np.int64)
CLASSES = 1024


def evenness(data: np.ndarray) -> np.ndarray:
    """The class of every window of ``data`` by entropy, from 0 (all bytes differ) upwards."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same
    # The window moves on by a byte: one leaves it, then one enters.
    leaves = TERMS[after] - TERMS[after + 1]
    enters = TERMS[before + 1] - TERMS[before]
    first = TERMS[np.bincount(data[:WINDOW], minlength=1)].sum()
    sums = first + np.concatenate([[0], np.cumsum(leaves[: -WINDOW] + enters[WINDOW:])])
    return sums * (CLASSES - 1) // TERMS[-1]


def segments(texts: list[bytes]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Texts in portions to handle together: text number, first own byte, own bytes, bytes.

    Long texts come in overlapping segments, so that each feature sees all its neighbours.
    """
    part, size, margin = [], 0, RUN + WINDOW
    for number, text in enumerate(texts):
        for at in range(0, len(text), STEP):
            low = max(0, at - margin)
            part.append((number, at - low, min(STEP, len(text) - at), text[low : at + STEP + margin]))
            size += len(part[-1][3])
            if size > TOGETHER:
                yield part
                part, size = [], 0
    if part:
        yield part


def lay_out(part: list[tuple[int, int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a portion in a row, with gaps; where segments start; which windows are whole."""
    gap = b"\0" * (RUN + WINDOW)
    data = np.frombuffer(gap + b"".join(text + gap for *_, text in part), np.uint8)
    lengths = np.array([len(text) for *_, text in part])
    starts = np.cumsum(lengths + len(gap)) - lengths
    edges = np.zeros(len(data) + 1, np.int32)
    whole = lengths >= WINDOW
    edges[starts[whole]] += 1
    edges[(starts + lengths - WINDOW + 1)[whole]] -= 1
    return data, starts, np.cumsum(edges)[: len(data) - WINDOW + 1] > 0


def count_classes(texts: DataFrame) -> np.ndarray:
    """How many windows of a column of texts fall into each class of entropy."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for part in segments([t.as_buffer().to_pybytes() for t in batch.column(0)]):
                data, starts, whole = lay_out(part)
                for (_, first, own, _), start in zip(part, starts.tolist()):
                    whole[start : start + first] = False
                    whole[start + first + own : start + first + own + RUN + WINDOW] = False
                total += np.bincount(evenness(data)[whole], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["class", "n"])

    counted = texts.select(text_or_empty(texts.columns[0]).alias("text")).mapInArrow(count, "class long, n long")
    total = np.zeros(CLASSES, np.int64)
    for row in counted.groupBy("class").agg(F.sum("n").alias("n")).collect():
        total[row["class"]] = row.n
    return total


def rank_classes(counts: np.ndarray) -> np.ndarray:
    """The rank of each class, the rarest first; windows of few different bytes come last."""
    order = np.lexsort((np.arange(CLASSES), counts, np.arange(CLASSES) > CLASSES // 2))
    return np.argsort(order)


def select_features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features that are selected, in order, and the text that each is in."""
    owners, hashes = [], []
    for part in segments(texts):
        data, starts, whole = lay_out(part)
        keys = np.where(whole, ranks[evenness(data)], CLASSES) << 32 | np.arange(len(whole))
        best, span = keys, 1
        while span < RUN:
            best, span = np.minimum(best[:-span], best[span:]), 2 * span
        won = np.bincount(best & 0xFFFFFFFF, minlength=len(keys)) * whole
        chosen = np.flatnonzero(won >= WINS)
        segment = np.searchsorted(starts, chosen, side="right") - 1
        first, own = (np.array([s[k] for s in part])[segment] for k in (1, 2))
        place = chosen - starts[segment] - first
        chosen, segment = chosen[(place >= 0) & (place < own)], segment[(place >= 0) & (place < own)]
        lanes = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].copy().view(np.uint64)
        digest = np.zeros(len(chosen), np.uint64)
        for lane in lanes.T:
            digest = mix(digest * np.uint64(31) + lane + np.uint64(1))
        owners.append(np.array([s[0] for s in part])[segment])
        hashes.append(digest)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *hashes]), np.concatenate([none, *owners]).astype(np.int64)


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[str]:
    """The filters of each text in base 64, one after the other."""
    hashes, owners = select_features(texts, ranks)
    bare = np.setdiff1d([i for i, t in enumerate(texts) if t], owners).astype(np.int64)
    if len(bare):
        # Texts without a window of their own are one feature.
        whole = np.array([mix(np.frombuffer(texts[i].ljust(-(-len(texts[i]) // 8) * 8, b"\0"), np.uint64) + np.uint64(1)).sum() for i in bare], np.uint64)
        hashes, owners = np.concatenate([hashes, mix(whole)]), np.concatenate([owners, bare])
    order = np.lexsort((np.arange(len(owners)), hashes, owners))
    again = (hashes[order][1:] == hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    once = np.sort(order[np.concatenate([[True], ~again])]) if len(order) else order
    once = once[np.argsort(owners[once], kind="stable")]
    hashes, owners = hashes[once], owners[once]
    counts = np.bincount(owners, minlength=len(texts))
    filters = -(-counts // CAPACITY)
    first = np.cumsum(filters) - filters
    place = first[owners] + (np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]) // CAPACITY
    bits = np.zeros((filters.sum(), BITS), bool)
    for k in range(HASHES):
        bits[place, (hashes >> np.uint64(11 * k)).astype(np.int64) % BITS] = True
    packed = np.packbits(bits, axis=1)
    return [b64encode(packed[a : a + n]).decode() for a, n in zip(first.tolist(), filters.tolist())]


def overlap(a: str | None, b: str | None) -> float:
    """How much of the smaller fingerprint is in the other, from 0 to 1.

    Each filter counts with its most similar one: the bits they share, less those that two
    unrelated filters would, over the most that they could share, less the same.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    small, large = sorted((np.frombuffer(b64decode(x), np.uint64).reshape(-1, BITS // 64) for x in (a, b)), key=lambda x: (len(x), np.bitwise_count(x).sum()))
    sizes, total, shared = np.bitwise_count(large).sum(axis=1).astype(float), 0.0, 0.0
    for one in small:
        size = float(np.bitwise_count(one).sum())
        common, chance = np.bitwise_count(large & one).sum(axis=1), sizes * size / BITS
        total += size
        shared += size * float(np.max((common - chance) / np.maximum(np.minimum(sizes, size) - chance, 1)))
    return min(1.0, max(0.0, shared / total))


def prints_of(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    """The fingerprints of a column of texts, a few at a time."""
    found: list[str] = []
    for at in range(0, len(texts), ROWS):
        found += fingerprints([t.as_buffer().to_pybytes() for t in texts.slice(at, ROWS)], ranks)
    return found


def fingerprinter(corpus: DataFrame) -> Callable[[str | Column], Column]:
    """A function from a column of texts to their fingerprints.

    ``corpus`` has one column of texts, whose windows tell what is rare. Fingerprints compare
    only if they come from the same function or corpus. Equal texts have equal ones; those of null
    and empty texts are empty. Texts shorter than a window are one feature.
    """
    ranks = rank_classes(count_classes(corpus))

    @F.arrow_udf(StringType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(prints_of(texts, ranks), pa.string())

    return lambda text: fingerprint(text_or_empty(text))


def comparer(corpus: DataFrame) -> Callable[..., Column]:
    """A function that compares a column of texts with others: ``compare(text, other, ...)``.

    It returns the text's ``fingerprint``, and ``others`` with the fingerprint and the likeness
    of each other text. See ``fingerprinter``; this needs one pass over the texts for all.
    """
    ranks = rank_classes(count_classes(corpus))

    @F.arrow_udf(COMPARED)
    def compare(*columns: pa.Array) -> pa.Array:
        first, *others = (prints_of(texts, ranks) for texts in columns)
        rows = [{"fingerprint": p, "others": [{"fingerprint": o, "likeness": overlap(p, o)} for o in row]} for p, *row in zip(first, *others)]
        return pa.array(rows, to_arrow_type(COMPARED))

    return lambda *texts: compare(*map(text_or_empty, texts))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1; 1 if they are equal."""
    return pa.array(map(overlap, a.to_pylist(), b.to_pylist()), pa.float64())
