"""Near duplicates by a set-similarity join over chosen paths.

Documents are sets of word n-grams. All sets start in one bucket; a bucket splits by the
n-gram that each set shows at a sampled place of its min-hash signature, so similar sets
tend to take the same path. Small buckets are compared member by member, larger ones split
again. Each run takes other paths; enough runs are made to reach the recall wanted. What
looks similar is then compared on the full sets, which decides every link.
"""

from __future__ import annotations

import math
from hashlib import blake2b
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.llm.components import connected_components
from spotlight.llm.hashing import find_words, mix, word_hashes
from spotlight.llm.tables import read_corpus, saved, text_or_empty

#: Words of an n-gram, least Jaccard similarity of a link, and share of links to find.
NGRAM, SIMILARITY, RECALL = 5, 0.8, 0.9999

#: Places of a signature, and the estimated similarity from which sets are compared in full;
#: five standard errors below the threshold.
PLACES, LOOSE = 64, 0.55

#: Sets of a bucket that is compared at once, n-grams of a path before buckets are first counted
#: and before larger ones are cut into blocks, and rows that one task compares. One n-gram alone
#: would put every document that quotes a common passage into one bucket.
BUCKET, START, DEPTH, TASK_ROWS = 256, 2, 4, 50_000

#: Sets of a crowded bucket that meet all others, and the share of equal places from which a set
#: is so close to one of them that whatever is similar to the set is alike to that one too.
PIVOTS, CLOSE = 16, 0.85

_rng = np.random.default_rng(11)
_FLIPS = _rng.integers(0, 1 << 63, PLACES, dtype=np.uint64)
_FACTORS = _rng.integers(0, 1 << 62, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngrams(texts: list[bytes], n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of all texts, and how many each text has.

    Texts with fewer words have one n-gram of all their words; texts without words none.
    """
    data, first, owner = find_words(texts)
    counts = np.bincount(owner, minlength=len(texts))
    if not len(first):
        return np.zeros(0, np.uint64), counts
    hashes = np.concatenate([word_hashes(data, first), np.zeros(n, np.uint64)])
    owners = np.concatenate([owner, np.full(n, -1)])
    grams = np.zeros(len(first), np.uint64)
    for k in range(n):
        inside = owners[k : k + len(first)] == owner
        grams = mix(grams + np.where(inside, hashes[k : k + len(first)], 0).astype(np.uint64) + np.uint64(k))
    sizes = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    place = np.arange(len(first)) - (np.cumsum(counts) - counts)[owner]
    return grams[place < sizes[owner]], sizes


def sign(docs: DataFrame) -> DataFrame:
    """Signature of every text with words: doc_id, words_key (equal for equal words), places."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t.as_buffer().to_pybytes().lower() for t in part.column(1)]
                grams, sizes = ngrams(texts)
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                starts = (np.cumsum(sizes) - sizes)[full]
                places = np.empty((len(full), PLACES), np.uint32)
                for k in range(PLACES):
                    places[:, k] = np.minimum.reduceat(((grams ^ _FLIPS[k]) * _FACTORS[k]) >> np.uint64(32), starts)
                keys = [blake2b(b" ".join(texts[i].split()), digest_size=16).digest() for i in full]
                lists = pa.ListArray.from_arrays(
                    np.arange(0, PLACES * len(full) + 1, PLACES, dtype=np.int32), places.view(np.int32).ravel()
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(full)), pa.array(keys, pa.binary()), lists],
                    names=["doc_id", "words_key", "places"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    return rows.mapInArrow(signatures, "doc_id long, words_key binary, places array<int>")


def split(path: Column, places: Column) -> Column:
    """The paths on which a set leaves the bucket ``path``: 1 / SIMILARITY of them on average."""
    take = lambda salt: F.pmod(F.xxhash64(path, F.lit(salt)), F.lit(PLACES)).cast("int")
    child = lambda salt: F.xxhash64(path, take(salt), F.get(places, take(salt)))
    second = F.pmod(F.xxhash64(path, F.lit(2)), F.lit(1000)) < 1000 * (1 / SIMILARITY - 1)
    return F.when(second, F.array_distinct(F.array(child(0), child(1)))).otherwise(F.array(child(0)))


def runs_for(recall: float) -> int:
    """Runs after which two sets of similarity SIMILARITY have met in a bucket with ``recall``.

    ``apart`` is the chance that they share no path of DEPTH n-grams in one run.
    """
    apart, two = 0.0, 1 / SIMILARITY - 1
    for _ in range(DEPTH):
        lost = 1 - SIMILARITY + SIMILARITY * apart
        apart = (1 - two) * lost + two * lost**2
    return math.ceil(math.log(1 - recall) / math.log(apart))


def chosen_paths(sets: DataFrame, runs: int) -> tuple[list[DataFrame], DataFrame | None]:
    """Buckets of two sets or more, as rows of path and id, that are ready to be compared.

    The second part has path, id and size of those that are still large at the end.
    """
    paths = F.transform(F.sequence(F.lit(1), F.lit(runs)), lambda run: F.xxhash64(run))
    for _ in range(START):
        paths = F.flatten(F.transform(paths, lambda p: split(p, F.col("places"))))
    rows = sets.select("id", F.explode(paths).alias("path"))
    ready, crowded = [], None
    for depth in range(START, DEPTH + 1):
        sizes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = saved(rows.join(sizes, "path"), "paths")
        ready.append(shared.where(F.col("size") <= BUCKET).select("path", "id"))
        large = shared.where(F.col("size") > BUCKET)
        if large.isEmpty():
            break
        if depth == DEPTH:
            crowded = large
        else:
            rows = large.join(sets, "id").select("id", F.explode(split(F.col("path"), F.col("places"))).alias("path"))
    return ready, crowded


def similar_in_crowds(crowded: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges as ``similar_in_buckets`` has them, for buckets of many sets: path, id and size.

    A few pivots of each bucket are copied to all its blocks, and each block is compared within
    itself. A set close to a pivot is done: whatever is similar to it is alike to that pivot.
    Only sets that are close to none meet each other block by block.
    """
    blocks, place = F.ceil(F.col("size") / BUCKET), F.xxhash64("id", "path")
    is_pivot = F.pmod(place, F.col("size")) < PIVOTS
    every = F.sequence(F.lit(0), (blocks - 1).cast("int"))
    own = F.array(F.pmod(F.xxhash64("path", "id"), blocks).cast("int"))
    dealt = crowded.select("path", "id", is_pivot.alias("pivot"), F.explode(F.when(is_pivot, every).otherwise(own)).alias("block"))
    met = saved(compare_signatures(dealt, sets), "crowds")
    far = met.where("b is null").select("path", F.col("a").alias("id"))
    sizes = far.groupBy("path").agg(F.count(F.lit(1)).alias("size"))
    rest = in_blocks(far.join(sizes, "path"), F.col("path")).select(F.xxhash64("path", "i", "j").alias("path"), "id")
    return met.where("b is not null").select("a", "b").unionByName(similar_in_buckets(rest, sets)).distinct()


def in_blocks(rows: DataFrame, group: Column) -> DataFrame:
    """Deal each group of ``size`` rows into blocks and repeat them for every pair of blocks.

    Adds ``block`` and the pair ``i <= j``; every two rows of a group meet in some pair.
    """
    blocks = F.ceil(F.col("size") / BUCKET)
    block = F.pmod(F.xxhash64("id", group), blocks).cast("int")
    others = F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))
    return rows.withColumn("block", block).withColumn("other", others).withColumns(
        {"i": F.least("block", "other"), "j": F.greatest("block", "other")}
    )


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row that it reaches over links."""
    label = np.arange(len(linked))
    while True:
        low = np.where(linked, label, len(label)).min(axis=1, initial=len(label))
        low = np.minimum(label, low)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def similar_in_buckets(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the sets of each bucket whose signatures are alike."""
    whole = buckets.select("path", "id", F.lit(False).alias("pivot"), F.lit(-1).alias("block"))
    return compare_signatures(whole, sets).select("a", "b").distinct()


def compare_signatures(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges (path, a, b) that connect alike sets of each path and block.

    A set of a block that is close to none of its pivots also comes as ``a`` without ``b``;
    blocks below zero have no pivots.
    """

    def compare(table: pa.Table) -> pa.Table:
        path, block, ids = (table[c].to_numpy() for c in ("path", "block", "id"))
        pivot = table["pivot"].to_numpy()
        places = table["places"].combine_chunks().flatten().to_numpy().reshape(-1, PLACES)
        order = np.lexsort((ids, block, path))
        path, block, ids, pivot, places = path[order], block[order], ids[order], pivot[order], places[order]
        starts = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (block[1:] != block[:-1])]))
        heads, tails, alone = [], [], []
        for a, b in zip(starts, [*starts[1:], len(path)]):
            members = places[a:b]
            equal = np.stack([(members == row).sum(axis=1) for row in members])
            root = smallest_linked(equal >= LOOSE * PLACES)
            far = np.flatnonzero(root != np.arange(b - a))
            heads.append(a + root[far])
            tails.append(a + far)
            if block[a] >= 0:
                alone.append(a + np.flatnonzero(equal[:, pivot[a:b]].max(axis=1, initial=0) < CLOSE * PLACES))
        heads, tails, alone = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (heads, tails, alone))
        first = np.concatenate([heads, alone])
        others = pa.concat_arrays([pa.array(ids[tails]), pa.nulls(len(alone), pa.int64())])
        return pa.table({"path": path[first], "a": ids[first], "b": others})

    tasks = max(1, math.ceil(buckets.count() / TASK_ROWS))
    rows = buckets.join(sets, "id").withColumn("task", F.pmod(F.xxhash64("path", "block"), F.lit(tasks)))
    return rows.groupBy("task").applyInArrow(compare, "path long, a long, b long")


def compare_in_full(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links within groups on their full n-gram sets: id, links (documents), root.

    ``groups`` has id, copies, component and size. An id has one row for each pair of
    blocks it is in; ``root`` is an id that it is linked to, over links, in that pair.
    """

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                grams, _ = ngrams([text.as_buffer().to_pybytes().lower()])
                found.append(np.unique(grams).tobytes())
            columns = {name: batch.column(name) for name in ("id", "copies", "component", "size")}
            yield pa.RecordBatch.from_pydict(columns | {"grams": pa.array(found, pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        sets = [np.frombuffer(g.as_buffer(), np.uint64) for g in table["grams"]]
        sizes = np.array([len(s) for s in sets])
        grams, column = np.unique(np.concatenate(sets), return_inverse=True)
        row, common = np.repeat(np.arange(len(sets)), sizes), np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        for low in range(0, len(grams), 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[row[a:b], column[a:b] - low] = 1
            common += part @ part.T
        linked = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        if table["i"][0].as_py() != table["j"][0].as_py():
            block = table["block"].to_numpy()
            linked &= block[:, None] != block
        return pa.table({"id": ids, "links": (linked @ copies).astype(np.int64), "root": ids[smallest_linked(linked)]})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text_or_empty("text").alias("text"))
    members = texts.join(groups, "id").dropDuplicates(["id"])
    sets = members.mapInArrow(sets_of, "id long, copies long, component long, size long, grams binary")
    return in_blocks(sets, F.col("component")).groupBy("component", "i", "j").applyInArrow(
        compare, "id long, links long, root long"
    )


def near_duplicates(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every row of ``docs``: doc_id, class_id, n_links.

    Two texts are linked if their sets of five-word n-grams, A-Z lower-cased, have a Jaccard
    similarity of 0.8 or more; linked texts are in one class, named by its smallest doc_id.
    ``n_links`` counts the other rows linked to a row, copies included. Texts without words
    (null and empty ones too) have no links and a class of their own. Texts of equal words
    are compared once, so copies never form pairs.
    """
    signed = saved(sign(docs), "signatures")
    sets = saved(
        signed.groupBy("words_key").agg(
            F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("places").alias("places")
        ),
        "word-sets",
    )
    places = sets.select("id", "places")
    ready, crowded = chosen_paths(places, runs_for(recall))
    alike = [similar_in_buckets(buckets, places) for buckets in ready]
    if crowded is not None:
        alike.append(similar_in_crowds(crowded, places))
    edges = alike[0]
    for more in alike[1:]:
        edges = edges.unionByName(more)
    groups = saved(connected_components(edges).withColumnRenamed("node", "id"), "alike")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = groups.join(sizes, "component").join(sets.select("id", "copies"), "id")
    links = saved(compare_in_full(members, docs), "links")
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = saved(
        sets.select("words_key", "id", "copies")
        .join(counts, "id", "left")
        .join(classes.select(F.col("node").alias("id"), "component"), "id", "left")
        .where("copies > 1 or links > 0")
        .select(
            "words_key",
            F.coalesce("component", "id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "classes",
    )
    found = signed.select("doc_id", "words_key").join(named, "words_key").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    return rows.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def link_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and links of every document."""
    return near_duplicates(read_corpus(spark, base_dir, "documents"))
