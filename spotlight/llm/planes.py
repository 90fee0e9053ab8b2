"""Token ids in binary files of compressed planes.

A file holds the ids of consecutive documents in chunks. A chunk's ids, unsigned 32-bit
integers, are transposed into planes: plane k has byte k (or bit k) of every id. The high
planes are almost constant, so each plane is compressed alone with zstandard. Behind the
chunks lie the documents' ids and lengths and an index with the place of every plane, which
lets a reader fetch any range of ids by decompressing only the chunks it touches.

Layout: MAGIC, planes, compressed document table (doc_id, n_ids: int64 pairs), chunk index
(one int64 row per chunk: ids, offset, bytes of each plane), tail of six int64 (offset and
bytes of the document table, offset of the index, chunks, planes, ids of the file).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotlight.llm.tables import ensure_checkpoint_dir, read_corpus, saved, text_or_empty
from spotlight.llm.tokens import tokenizer_path, word_ids

MAGIC, END, CHUNK, BYTES, BITS = b"IDPLANES", 1, 1 << 17, 4, 32

#: Words that a task remembers; fewer than elsewhere, as sorting the texts takes memory too.
REMEMBERED = 400_000

SHARDS = "path string, first_doc long, n_docs long, n_ids long"


def to_planes(ids: np.ndarray, planes: int) -> list[bytes]:
    """Plane k of an id block: byte k of every id, or bit k if there are 32 planes."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == BITS:
        bits = np.unpackbits(rows, axis=1, bitorder="little")
        return [p.tobytes() for p in np.packbits(bits.T, axis=1, bitorder="little")]
    return [p.tobytes() for p in np.ascontiguousarray(rows.T)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == BITS:
        bits = np.unpackbits(rows, axis=1, count=n, bitorder="little")
        rows = np.packbits(bits.T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it of a URI as Hadoop writes them."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


class PlaneWriter:
    """Writes documents, one after the other, holding one chunk in memory."""

    def __init__(self, sink, planes: int = BYTES, chunk: int = CHUNK):
        import zstandard

        self.sink, self.planes, self.chunk = sink, planes, chunk
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.open, self.waiting, self.at, self.ids = [], 0, len(MAGIC), 0
        self.documents: list[tuple[int, int]] = []
        self.index: list[list[int]] = []
        sink.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        # A document without an id has the complement of its size.
        self.documents.append((0, ~(len(ids) // 4)) if doc_id is None else (doc_id, len(ids) // 4))
        self.open.append(ids)
        self.waiting += len(ids) // 4
        if self.waiting >= self.chunk:
            self._flush(self.waiting - self.waiting % self.chunk)

    def _flush(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.open), "<u4")
        for start in range(0, n, self.chunk):
            block = ids[start : min(start + self.chunk, n)]
            packed = [self.compress(p) for p in to_planes(block, self.planes)]
            self.index.append([len(block), self.at, *map(len, packed)])
            self._write(*packed)
        self.ids += n
        self.open, self.waiting = [ids[n:].tobytes()], len(ids) - n

    def _write(self, *parts: bytes) -> None:
        for part in parts:
            self.sink.write(part)
            self.at += len(part)

    def close(self) -> None:
        self._flush(self.waiting)
        table, at = self.compress(np.array(self.documents, "<i8").tobytes()), self.at
        index = np.array(self.index, "<i8").tobytes()
        self._write(table, index)
        tail = [at, len(table), at + len(table), len(self.index), self.planes, self.ids]
        self._write(np.array(tail, "<i8").tobytes())


class PlaneReader:
    """Reads documents and ranges of ids from a file of planes."""

    def __init__(self, source):
        import zstandard

        self.source, self.decompress = source, zstandard.ZstdDecompressor().decompress
        source.seek(source.size() - 48)
        at, size, index_at, chunks, planes, self.n_ids = np.frombuffer(source.read(48), "<i8").tolist()
        self.doc_ids, sizes = np.frombuffer(self.decompress(self._bytes(at, size)), "<i8").reshape(-1, 2).T
        self.nameless, self.sizes = sizes < 0, np.where(sizes < 0, ~sizes, sizes)
        self.index = np.frombuffer(self._bytes(index_at, chunks * (planes + 2) * 8), "<i8").reshape(chunks, planes + 2)
        self.ends = np.cumsum(self.index[:, 0])

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def chunk(self, k: int) -> np.ndarray:
        n, at, *sizes = self.index[k].tolist()
        edges = np.cumsum([0, *sizes])
        packed = self._bytes(at, int(edges[-1]))
        return from_planes([self.decompress(packed[a:b]) for a, b in zip(edges, edges[1:])], n)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop`` of the file."""
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        if stop <= start:
            return np.zeros(0, "<u4")
        before = int(self.ends[first] - self.index[first, 0])
        return np.concatenate([self.chunk(k) for k in range(first, last + 1)])[start - before : stop - before]


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end: int = END, planes: int = BYTES) -> DataFrame:
    """Tokenise ``docs`` and write their ids to files below ``folder`` in doc_id order.

    Returns one row per file. Each task writes one file under a name of its own and renames
    it when complete, so a repeated task leaves no half file. A null text is empty and has
    the end id alone; rows that repeat a doc_id follow each other, those without one come first.
    """
    tail = end.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first = word_ids(tokenizer, REMEMBERED), None, None
        store, root = file_system(folder)
        name = f"{root}/{uuid4().hex}"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    sink, first = store.open_output_stream(f"{name}.part"), doc_id
                    writer = PlaneWriter(sink, planes)
                writer.add(doc_id, encoder.text(text.as_py()) + tail)
        if writer is not None:
            writer.close()
            sink.close()
            store.move(f"{name}.part", f"{name}.ids")
            row = {"path": [f"{folder}/{name.rsplit('/', 1)[1]}.ids"], "first_doc": [first]}
            yield pa.RecordBatch.from_pydict(row | {"n_docs": [len(writer.documents)], "n_ids": [writer.ids]})

    ordered = docs.select("doc_id", text_or_empty("text").alias("text")).repartitionByRange("doc_id")
    return saved(ordered.sortWithinPartitions("doc_id").mapInArrow(write, SHARDS), "id-files")


def read_checksums(files: DataFrame) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` counts the ids of all documents before it, over all files in doc_id order.
    Chunks are read one at a time.
    """
    before = F.sum("n_ids").over(Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1))
    placed = saved(files.select("path", F.coalesce(before, F.lit(0)).alias("base")), "id-file-starts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*(column.to_pylist() for column in batch.columns)):
                store, name = file_system(path)
                with store.open_input_file(name) as source:
                    reader = PlaneReader(source)
                    sums = checksums(reader)
                    starts = base + np.cumsum(reader.sizes) - reader.sizes
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(reader.doc_ids, mask=reader.nameless), pa.array(starts),
                            pa.array(reader.sizes), pa.array(sums, pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    spread = placed.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def checksums(reader: PlaneReader) -> list[int]:
    """The crc32 of each document's ids, which may lie across chunks."""
    sums, k, ids = [], 0, memoryview(b"")
    for size in (4 * reader.sizes).tolist():
        total = 0
        while size:
            if not len(ids):
                ids, k = memoryview(reader.chunk(k).tobytes()), k + 1
            part, ids = ids[:size], ids[size:]
            total, size = crc32(part, total), size - len(part)
        sums.append(total)
    return sums


def binary_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids to files of byte planes and return what the files hold."""
    folder = f"{ensure_checkpoint_dir(spark)}/token-ids-{uuid4().hex}"
    docs = read_corpus(spark, base_dir, "documents")
    return read_checksums(write_ids(docs, folder, tokenizer or tokenizer_path("word_bpe_49k.json")))
