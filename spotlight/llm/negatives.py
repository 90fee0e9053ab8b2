"""Hard negatives for contrastive training, found in R-trees packed by sort-tile-recursive.

For an anchor and each of its positives (the most similar rows of its label), the hard
negatives are the most similar rows of other labels that are still no more similar than the
positive. Rows are dealt by range into parts; every part packs its rows into a tree of minimum
bounding boxes. A box gives each inner product an upper and a lower bound, coordinate by
coordinate, so a best-first search skips the boxes outside the score window and those that
can't reach the rows found so far.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotlight.llm.tables import saved

#: Rows of a leaf, children of a box, rows of a part, and anchors that meet a part at a time.
LEAF, CHILDREN, PART, BLOCK = 256, 8, 50_000, 10_000


def tiles(order: np.ndarray, keys: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Sort-tile-recursive: cut ``order`` into leaves, by one column of ``keys`` after the other."""
    leaves, columns = math.ceil(len(order) / leaf), keys.shape[1]
    if leaves <= 1 or not columns:
        return [order[k : k + leaf] for k in range(0, len(order), leaf)]
    order = order[np.argsort(keys[order, 0], kind="stable")]
    rows = math.ceil(leaves / math.ceil(leaves ** (1 / columns))) * leaf
    return [t for k in range(0, len(order), rows) for t in tiles(order[k : k + rows], keys[:, 1:], leaf)]


class Tree:
    """Boxes around rows of ``ids``, ``labels`` and ``vectors``; the label is one more side.

    Boxes are numbered from the leaves up; the last one is the root.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        widest = np.argsort(-vectors.var(axis=0), kind="stable")
        keys = np.column_stack([labels, vectors[:, widest]])
        cut = tiles(np.argsort(ids, kind="stable"), keys, leaf)
        self.leaves = [(ids[rows], labels[rows], vectors[rows]) for rows in cut]
        sides = np.column_stack([labels, vectors])
        low, high = [sides[rows].min(axis=0) for rows in cut], [sides[rows].max(axis=0) for rows in cut]
        first, self.children = [ids[rows].min() for rows in cut], [range(0)] * len(cut)
        level = range(len(cut))
        while len(level) > 1:
            for k in range(level.start, level.stop, CHILDREN):
                inside = slice(k, min(k + CHILDREN, level.stop))
                self.children.append(range(inside.start, inside.stop))
                low.append(np.min(low[inside], axis=0))
                high.append(np.max(high[inside], axis=0))
                first.append(min(first[inside]))
            level = range(level.stop, len(low))
        self.low, self.high, self.first = np.array(low), np.array(high), first

    def bounds(self, vector: np.ndarray) -> tuple[list[float], list[float]]:
        """The least and greatest inner product with ``vector`` that each box allows."""
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        low, high = self.low[:, 1:], self.high[:, 1:]
        return (low @ up + high @ down).tolist(), (high @ up + low @ down).tolist()

    def search(self, anchor: int, label: int, vector: np.ndarray, same: bool, k: int, spans: list[tuple[float, float]]):
        """For each span of scores, the ``k`` best rows in it as (-score, id), ties by id.

        With ``same`` only other rows of the anchor's label count, else only other labels.
        """
        least, most = self.bounds(vector)
        one_label = (self.low[:, 0] == self.high[:, 0]).tolist()
        inside = ((self.low[:, 0] <= label) & (self.high[:, 0] >= label)).tolist()
        scores: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def rows(leaf: int) -> tuple[np.ndarray, np.ndarray]:
            if leaf not in scores:
                ids, labels, vectors = self.leaves[leaf]
                fit = ((labels == label) & (ids != anchor)) if same else labels != label
                scores[leaf] = ids[fit], vectors[fit] @ vector
            return scores[leaf]

        for low, high in spans:
            found: list[tuple[float, int]] = []
            queue = [(-min(most[-1], high), self.first[-1], len(most) - 1)]
            while queue:
                bound, first, box = heappop(queue)
                if len(found) == k and (bound, first) > found[-1]:
                    break
                for child in self.children[box]:
                    fits = inside[child] if same else not (inside[child] and one_label[child])
                    if fits and least[child] <= high and most[child] >= low:
                        heappush(queue, (-min(most[child], high), self.first[child], child))
                if not self.children[box]:
                    ids, score = rows(box)
                    fit = (score >= low) & (score <= high)
                    if len(found) == k:
                        fit &= score >= -found[-1][0]
                    found = sorted([*found, *zip((-score[fit]).tolist(), ids[fit].tolist())])[:k]
            yield found


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """id, label and scaled vector of the rows that have all of them, one row for each id."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    values = whole.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("v"))
    return values.groupBy("id").agg(F.min("v").alias("v")).select("id", "v.*")


def matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """Lists of numbers as rows of ``size`` columns, the missing ones zero."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return lists.flatten().to_numpy().reshape(-1, size)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def best_matches(parts: DataFrame, anchors: DataFrame, size: int, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each span of each anchor: anchor, span, id, score, rank.

    ``anchors`` has id, label, vector and spans, an array of (id, low, high). A task searches one
    part for one block of anchors and returns ``k`` rows for each span at most.
    """
    names, types = ("anchor", "span", "id", "score"), (pa.int64(), pa.int64(), pa.int64(), pa.float64())

    def search(_: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(anchors):
            tree = Tree(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], size))
            columns = anchors["id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["vector"], size)
            for anchor, label, vector, spans in zip(*columns, anchors["spans"].to_pylist()):
                limits = [(s["low"], s["high"]) for s in spans]
                for span, best in zip(spans, tree.search(anchor, label, vector, same, k, limits)):
                    found += [(anchor, span["id"], other, -score) for score, other in best]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 4, types)], names=names)

    blocks, count = math.ceil(anchors.count() / BLOCK) or 1, parts.agg(F.max("part")).first()[0] or 0
    every = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)))
    rows = parts.withColumn("block", every(blocks - 1))
    asked = anchors.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "part": every(count)})
    found = rows.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(
        search, "anchor long, span long, id long, score double"
    )
    place = F.row_number().over(Window.partitionBy("anchor", "span").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives for the rows of ``rows`` (vec_id, embedding, label) where ``is_anchor``,
    a condition on their ``id``, ``label`` and ``vector``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product with
    the anchor, ties go to the smaller vec_id. Positives are the best other rows of the anchor's
    label. Negatives have another label and between ``share`` percent and all of the positive's
    score. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. Of
    rows with the same id one does, that of the least label, then vector. Shorter vectors count
    as filled with zeros. Scores are exact below 2**53.
    """
    points = saved(usable(rows, scale), "vectors")
    count, size = points.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    dealt = points.repartitionByRange(max(1, math.ceil(count / PART)), "label", F.get("vector", F.lit(0)), "id")
    parts = saved(dealt.withColumn("part", F.spark_partition_id()), "vector-parts")
    anchors = saved(points.where(F.coalesce(is_anchor, F.lit(False))), "anchors")
    span = lambda id, low, high: F.struct(id.alias("id"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    anywhere = F.array(span(F.lit(0).cast("long"), F.lit(-math.inf), F.lit(math.inf)))
    near = saved(best_matches(parts, anchors.withColumn("spans", anywhere), size, True, positives), "positives")
    window = span(F.col("id"), F.ceil(F.col("score").cast("long") * share / 100), F.col("score"))
    windows = near.groupBy("anchor").agg(F.collect_list(window).alias("spans")).withColumnRenamed("anchor", "id")
    far = best_matches(parts, anchors.join(windows, "id"), size, False, negatives)
    scores = near.select("anchor", F.col("id").alias("span"), F.col("score").alias("positive_score"))
    return far.join(scores, ["anchor", "span"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("span").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )
