"""Best-fit packing of documents into training sequences of a fixed length.

Documents become pieces of at most one sequence's length. Every partition packs its pieces
by best fit; bins that are nearly full are done, the others travel on as items into fewer,
larger partitions, where best fit runs again, until merging stops paying.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.llm.tables import read_corpus, saved, text_or_empty
from spotlight.llm.tokens import tokenizer_path, word_ids

LENGTH, END = 2048, 0

#: Free tokens that a finished sequence may have before the last round.
SLACK = 8

#: Bins that one task packs in a merging round.
BINS_PER_TASK = 200_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"
BINS = "free int, pieces array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>>"


def cut(ids: bytes, length: int) -> list[tuple[int, bytes]]:
    """Start and ids of each piece; the first one takes what doesn't fill a whole piece."""
    total = len(ids) // 4
    first = total % length or length
    edges = [0, *range(first, total + 1, length)]
    return [(a, ids[4 * a : 4 * b]) for a, b in zip(edges, edges[1:])]


def document_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Tokenise ``docs`` and cut each into pieces of at most ``length`` ids.

    A null text is empty and gives one piece with the end id alone. Rows that repeat a
    doc_id give their own pieces.
    """
    tail = end.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            rows = [
                (doc_id, k, start, len(ids) // 4, crc32(ids))
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for k, (start, ids) in enumerate(cut(encoder.text(text.as_py()) + tail, length))
            ]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(pieces, PIECES)


def best_fit(free: list[int], length: int) -> list[list[int]]:
    """Put items, given by what each leaves free of a bin, into bins; returns their indexes.

    The largest items go first, each into the open bin with the least room that holds it.
    ``rooms`` has one bit for each amount of room that some open bin has.
    """
    open_bins: list[list[list[int]]] = [[] for _ in range(length + 1)]
    rooms, bins = 0, []
    for i in sorted(range(len(free)), key=free.__getitem__):
        need = length - free[i]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen = length, []
            bins.append(chosen)
        chosen.append(i)
        left = room - need
        if left:
            open_bins[left].append(chosen)
            rooms |= 1 << left
    return bins


def pack_partitions(bins: DataFrame, length: int) -> DataFrame:
    """Merge the bins of each partition by best fit."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        free, pieces = table["free"].to_pylist(), table["pieces"].combine_chunks()
        packed = best_fit(free, length)
        order = pa.array([i for group in packed for i in group], pa.int64())
        taken = pieces.take(order)
        counts, at, offsets = taken.value_lengths().to_pylist(), 0, [0]
        for group in packed:
            offsets.append(offsets[-1] + sum(counts[at : at + len(group)]))
            at += len(group)
        room = [length - sum(length - free[i] for i in group) for group in packed]
        merged = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), taken.flatten())
        yield from pa.table({"free": pa.array(room, pa.int32()), "pieces": merged}).to_batches(max_chunksize=10_000)

    return bins.mapInArrow(merge, BINS)


def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece, with its place in its sequence."""
    for batch in batches:
        lists = batch.column(1)
        counts, pieces = lists.value_lengths().to_numpy(), lists.flatten()
        columns = dict(zip((field.name for field in pieces.type), pieces.flatten()))
        lengths = columns["length"].to_numpy()
        before = np.cumsum(lengths) - lengths
        first = np.cumsum(counts) - counts
        columns["sequence_id"] = np.repeat(batch.column(0).to_numpy(), counts)
        columns["offset"] = before - np.repeat(before[first], counts)
        yield pa.RecordBatch.from_pydict(columns)


def pack(pieces: DataFrame, length: int = LENGTH, bins_per_task: int = BINS_PER_TASK) -> DataFrame:
    """Assign every piece a sequence_id and an offset; no sequence is over ``length``.

    Each task holds at most its share of the pieces' ids and lengths, never texts. Merging
    ends when a single task has seen all open bins, or when a round saves under one in a
    hundred of them.
    """
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    items = pieces.select((length - F.col("length")).cast("int").alias("free"), F.array(item).alias("pieces"))
    done = [saved(items.where("free = 0"), "full-pieces")]
    packed = saved(pack_partitions(items.where("free > 0"), length), "bins")
    while True:
        done.append(packed.where(F.col("free") <= SLACK))
        rest = packed.where(F.col("free") > SLACK)
        before = rest.count()
        tasks = max(1, math.ceil(before / bins_per_task))
        if not before:
            break
        packed = saved(pack_partitions(rest.repartition(tasks), length), "bins")
        if tasks == 1 or packed.count() > 0.99 * before:
            done.append(packed)
            break
    sequences = done[0]
    for part in done[1:]:
        sequences = sequences.unionByName(part)
    numbered = saved(sequences.withColumn("sequence_id", F.monotonically_increasing_id()), "sequences")
    return numbered.select("sequence_id", "pieces").mapInArrow(place, PLACED)


def pack_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    docs = read_corpus(spark, base_dir, "documents")
    return pack(saved(document_pieces(docs, tokenizer or tokenizer_path("byte_bpe_50k.json")), "pieces"))
