"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every passage is encoded
as a vector of measures; a gated attention layer weighs the passages of a document, and a
logistic layer scores their weighted mean. Weights and scores are learned together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.llm.hashing import IS_SPACE, find_words, word_hashes
from spotlight.llm.tables import held_out, read_corpus, text_or_empty

#: Words of a passage, most labelled documents that the model is fitted on, attention units,
#: buckets for words, documents encoded at a time.
PASSAGE, FIT_DOCUMENTS, UNITS, BUCKETS, SLICE = 64, 4_000, 16, 24, 500

#: Kinds of bytes whose share of a word is a measure.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", bytes(range(128, 256)))

WIDTH = len(KINDS) + 5 + BUCKETS

_KIND = np.full(256, len(KINDS), np.uint8)
for _k, _members in enumerate(KINDS):
    _KIND[list(_members)] = _k


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all passages of ``texts`` and how many each text has, one at least.

    Measures per passage: share of each kind of byte, mean word length, words that repeat
    the word before, words seen earlier in the text, line breaks, whether it has words, and
    the spread of its words over hash buckets.
    """
    data, first, owner = find_words(texts)
    counts = np.bincount(owner, minlength=len(texts))
    bags = np.maximum(-(-counts // PASSAGE), 1)
    out = np.zeros((bags.sum(), WIDTH), np.float32)
    if not len(first):
        return out, bags
    words = np.add.reduceat((~IS_SPACE[data]).astype(np.int64), first)
    hashes = word_hashes(data, first)
    begin = np.cumsum(counts) - counts
    passage = (np.cumsum(bags) - bags)[owner] + (np.arange(len(first)) - begin[owner]) // PASSAGE
    size = np.maximum(np.bincount(passage, minlength=len(out)), 1)
    mean = lambda values: np.bincount(passage, values, len(out)) / size
    for k in range(len(KINDS)):
        out[:, k] = mean(np.add.reduceat((_KIND[data] == k).astype(np.int64), first) / words)
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])])
    _, earliest = np.unique(hashes ^ (owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)), return_index=True)
    again = np.ones(len(first))
    again[earliest] = 0
    lines = np.add.reduceat((data == 10).astype(np.int64), first)
    k = len(KINDS)
    out[:, k : k + 5] = np.stack([mean(np.log1p(words)), mean(same), mean(again), mean(np.minimum(lines, 1)), mean(np.ones(len(first)))], axis=1)
    bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
    out[:, k + 5 :] = np.bincount(passage * BUCKETS + bucket, minlength=len(out) * BUCKETS).reshape(-1, BUCKETS) / size[:, None]
    return out, bags


class Model(NamedTuple):
    """Scaling of the passage vectors, attention (``tanh`` and gate) and scoring weights."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        w, at = self.weights, np.cumsum(bags) - bags
        h = np.clip((passages - self.center) / self.scale, -8, 8)
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = (t * g) @ w["attend"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, at), bags))
        a /= np.repeat(np.add.reduceat(a, at), bags)
        z = np.add.reduceat(a[:, None] * h, at)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": 1 / (1 + np.exp(-(z @ w["out"] + w["bias"])))}

    def gradients(self, passages: np.ndarray, bags: np.ndarray, labels: np.ndarray, decay: float = 1e-3) -> dict:
        w, f, at = self.weights, self.forward(passages, bags), np.cumsum(bags) - bags
        share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
        error = (f["score"] - labels) * share
        pull = (f["h"] @ w["out"]) * np.repeat(error, bags)
        e = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, at), bags))
        both = e[:, None] * w["attend"]
        grads = {
            "tanh": f["h"].T @ (both * f["g"] * (1 - f["t"] ** 2)),
            "gate": f["h"].T @ (both * f["t"] * f["g"] * (1 - f["g"])),
            "attend": (f["t"] * f["g"]).T @ e,
            "out": f["z"].T @ error,
            "bias": np.array(error.sum()),
        }
        return {k: g + decay * w[k] * (k != "bias") for k, g in grads.items()}


def fit(passages: np.ndarray, bags: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.03) -> Model:
    """Fit the model by Adam on all bags at once; both labels weigh the same."""
    rng, d = np.random.default_rng(7), passages.shape[1]
    weights = {
        "tanh": rng.normal(0, d**-0.5, (d, UNITS)),
        "gate": rng.normal(0, d**-0.5, (d, UNITS)),
        "attend": rng.normal(0, 0.1, UNITS),
        "out": np.zeros(d),
        "bias": np.array(0.0),
    }
    model = Model(passages.mean(axis=0), passages.std(axis=0) + 1e-3, weights)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradients(passages, bags, labels).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def learn(docs: DataFrame, labels: DataFrame, rows: int = FIT_DOCUMENTS) -> Model | None:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (0 or 1; null rows are left out). None without
    documents of both labels.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                vectors, bags = encode_passages([t.as_buffer().to_pybytes() for t in part.column(1)])
                ends = np.cumsum(bags)
                blobs = [vectors[e - n : e].astype(np.float16).tobytes() for n, e in zip(bags, ends)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(blobs, pa.binary())], names=["quality", "passages"])

    chosen = labels.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")
    columns = F.col("quality").cast("long").alias("quality"), text_or_empty("text").alias("text")
    sample = texts.select(*columns).mapInArrow(encode, "quality long, passages binary").toPandas()
    if sample["quality"].nunique() < 2:
        return None
    sample = sample.sort_values(["quality", "passages"])
    vectors = np.frombuffer(b"".join(sample["passages"]), np.float16).reshape(-1, WIDTH).astype(np.float32)
    return fit(vectors, sample["passages"].str.len().to_numpy() // (2 * WIDTH), sample["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (0 or 1) for every row.

    Whole texts are scored; null and empty ones have one passage without words. Without a
    model every score is 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                texts = [t.as_buffer().to_pybytes() for t in part.column(1)]
                scores = model.forward(*encode_passages(texts))["score"] if model else np.full(len(texts), 0.5)
                columns = [part.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")


def classify_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model fitted on labels outside the held-out third."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    unseen = held_out("doc_id", 3, 1)
    model = learn(docs, read_corpus(spark, base_dir, "labels").where(~unseen))
    return score_quality(docs, model).select("doc_id", unseen.alias("held_out"), "score", "predicted")
