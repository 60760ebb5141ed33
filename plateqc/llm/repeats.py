"""Removal of passages that repeat across documents, with a count-min prefilter.

A window is a run of words. First every task counts its windows in a count-min sketch; the merged sketches can only
overestimate. A second pass hands on just the windows estimated to occur twice or more and groups those exactly, so
unique windows, nearly all of a corpus, are never shuffled and no repeated one is lost.

What is counted for a window is its sample: the 12-word run in it with the smallest hash. Equal windows have equal
samples at the same place, so a sample occurs at least as often as its window; there is one for about five
windows, which keeps the sketch small and sparse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateqc.llm.text import pack, stored, unpack

SAMPLE = 12
#: Characters of text for each bucket of windows, at most; a bucket's windows are compared in memory.
BUCKET = 64_000_000
#: The sketch has two rows of 2**CELL_BITS cells, shuffled in blocks of 2**BLOCK_BITS; the 2**(CELL_BITS - 2) bytes
#: that tell which cells counted two or more are what is broadcast, whatever the size of the corpus.
CELL_BITS, BLOCK_BITS = 27, 20
#: Powers of an odd number, for hashes of word runs.
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Likely repeats that a task compares among themselves at once.
HELD_WINDOWS = 4_000_000
#: Words whose hashes are remembered in a task.
KNOWN_WORDS = 1 << 20


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads each bit of a 64-bit hash over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of `length` word hashes."""
    out = words[: len(words) - length + 1].copy()
    for i in range(1, length):
        out *= _BASE
        out += words[i : len(words) - length + 1 + i]
    return _mix(out)


def samples(words: np.ndarray, window: int) -> np.ndarray:
    """For each window of word hashes, the start of its sample: of equal smallest hashes, the first."""
    runs = run_hashes(words, SAMPLE)
    span = window - SAMPLE + 1
    views = np.lib.stride_tricks.sliding_window_view(runs, span)
    return np.arange(len(views)) + views.argmin(axis=1)


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each hash in either row of the sketch; those of the second row follow those of the first."""
    low, high = np.uint64(64 - CELL_BITS), np.uint64((1 << CELL_BITS) - 1)
    return (hashes >> low).astype(np.int64), ((hashes & high) + np.uint64(1 << CELL_BITS)).astype(np.int64)


def repeated_cells(docs: DataFrame, window: int) -> np.ndarray:
    """The merged sketch as bits: whether a cell counted two samples or more."""
    width = 1 << BLOCK_BITS

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = _WordHashes(), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            cells, counts = np.unique(np.concatenate(held), return_counts=True)
            edges = np.flatnonzero(np.diff(cells >> BLOCK_BITS, prepend=-1))
            parts = [np.concatenate([c[n == 1], c[n > 1] + width]).astype(np.uint32).tobytes() for c, n in zip(np.split(cells & (width - 1), edges[1:]), np.split(counts, edges[1:]), strict=True)]
            yield pa.RecordBatch.from_pydict({"block": (cells[edges] >> BLOCK_BITS).astype(np.int32), "cells": parts})

        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = (text or "").encode("utf-8", "replace").split()
                if len(words) >= window:
                    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                    held += _cells(run_hashes(hashes, SAMPLE)[np.unique(samples(hashes, window))])
                    size += len(words)
                if size > 8_000_000:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, current = np.zeros(width, np.uint8), None  # 0, 1, or 2 for more
        result = lambda: pa.RecordBatch.from_pydict({"block": pa.array([current], pa.int32()), "bits": [np.packbits(counts > 1).tobytes()]})
        for batch in batches:
            for block, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != current:
                    if current is not None:
                        yield result()
                    counts[:], current = 0, block
                cells = np.frombuffer(cells, np.uint32)
                once, often = cells[cells < width], cells[cells >= width] - width
                counts[once] = np.minimum(counts[once] + 1, 2)
                counts[often] = 2
        if current is not None:
            yield result()

    blocks = docs.select("text").mapInArrow(sketch, "block int, cells binary").repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, bits binary")
    bits = np.zeros((2 << CELL_BITS >> BLOCK_BITS, width >> 3), np.uint8)
    for block, row in blocks.toLocalIterator():
        bits[block] = np.frombuffer(row, np.uint8)
    return bits.reshape(-1)


def _split(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Windows (run, named, doc_id, text_hash, start) as their runs in order, the first window of each run, and all
    that start later. Documents without a doc_id (named is false) come first; windows that stand in the same place of
    repeated rows count once."""
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    head = np.concatenate(([True], columns[0][1:] != columns[0][:-1]))
    first = np.flatnonzero(head)[np.cumsum(head) - 1]
    later = np.any([c != c[first] for c in columns[1:]], axis=0)
    return columns[0][head], [c[head] for c in columns[1:]], [c[later] for c in columns[1:]]


def _by_document(places: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The documents of windows (named, doc_id, text_hash, start), the order that groups the windows by document, and
    where each group begins."""
    order = np.lexsort(places[::-1])
    keys = [c[order] for c in places[:3]]
    heads = np.flatnonzero(np.concatenate(([True], np.any([c[1:] != c[:-1] for c in keys], axis=0)))) if len(order) else np.zeros(0, int)
    return [c[heads] for c in keys], order, heads


def _starts(places: list[np.ndarray]) -> dict[str, pa.Array]:
    """A row of a document for the windows in it."""
    (named, doc_id, text_hash), order, heads = _by_document(places)
    starts = pa.ListArray.from_arrays(pa.array(np.append(heads, len(order)).astype(np.int32)), pa.array(places[3][order].astype(np.int32)))
    return {"doc_id": pa.array(doc_id, mask=~named), "text_hash": pa.array(text_hash), "starts": starts}


def likely_repeats(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Windows that the sketch estimates to occur twice or more, sorted out within tasks.

    Among the windows that a task holds at once, all but the first of a kind are known to start later than another;
    these come as rows with doc_id, text_hash and starts. Of each kind only the first is left to be compared with
    other tasks', so even the most common window is passed on once by each. Those are packed by range of their hash,
    the bucket.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window))

    def sort_out(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        runs, first, later = _split(found)
        if len(later[0]):
            rows = _starts(later)
            missing = {name: pa.nulls(len(rows["doc_id"]), schema.field(name).type) for name in ("bucket", "packed")}
            yield pa.RecordBatch.from_arrays([(missing | rows)[name] for name in schema.names], schema=schema)
        edges = np.searchsorted((runs >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
        for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a < b:
                places = [c[a:b] for c in first]
                (named, doc_id, text_hash), order, heads = _by_document(places)
                owner = np.empty(b - a, np.uint32)
                owner[order] = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, b - a)))
                columns = (runs[a:b], owner, places[3], named.astype(np.uint32), doc_id.view(np.uint64), text_hash.view(np.uint64))
                yield pa.RecordBatch.from_pylist([{"bucket": bucket, "packed": [pack(c) for c in columns]}], schema=schema)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, known, found, size = sketch.value, _WordHashes(), [], 0
        seen = lambda cells: (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1
        for batch in batches:
            for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = (text or "").encode("utf-8", "replace").split()
                if len(words) >= window:
                    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                    first, second = _cells(run_hashes(hashes, SAMPLE))
                    starts = np.flatnonzero((seen(first) & seen(second)).astype(bool)[samples(hashes, window)])
                    if len(starts):
                        same = lambda value, kind: np.full(len(starts), value, kind)
                        found.append((run_hashes(hashes, window)[starts], same(doc_id is not None, bool), same(doc_id or 0, np.int64), same(text_hash, np.int64), starts))
                        size += len(starts)
                if size > HELD_WINDOWS:
                    yield from sort_out(found)
                    found, size = [], 0
        if found:
            yield from sort_out(found)

    schema = pa.schema([("bucket", pa.int32()), ("packed", pa.list_(pa.binary())), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("starts", pa.list_(pa.int32()))])
    return docs.select("doc_id", "text_hash", "text").mapInArrow(find, "bucket int, packed array<binary>, doc_id long, text_hash long, starts array<int>")


def _compare(rows: pa.Table) -> pa.Table:
    """The windows of one bucket that start later than an equal one of any task, a row for each."""
    found = []
    for packed in rows["packed"].to_pylist():
        runs, owner, starts, named, doc_id, text_hash = map(unpack, packed)
        signed = lambda c: c.astype(np.uint64).view(np.int64)[owner]
        found.append((runs.astype(np.uint64), named.astype(bool)[owner], signed(doc_id), signed(text_hash), starts.astype(np.int64)))
    named, doc_id, text_hash, start = _split(found)[2]
    return pa.table({"doc_id": pa.array(doc_id, mask=~named), "text_hash": text_hash, "start": start.astype(np.int32)})


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Per row of docs: doc_id, n_words, n_removed and the text left, as words joined by single spaces.

    A word goes if it lies in a window that also starts earlier: in a document with a smaller doc_id, or earlier in
    the same one. Windows are judged on the texts as they came. Documents without a doc_id come first, those with the
    same one in order of their text's hash; repeated rows count as one document and are treated alike. A null text
    has no words.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-characters // BUCKET))
    found = stored(likely_repeats(rows, window, buckets))
    later = found.where("bucket is not null").select("bucket", "packed").repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_compare, "doc_id long, text_hash long, start int")
    known = found.where("bucket is null").select("doc_id", "text_hash", "starts").union(later.select("doc_id", "text_hash", F.array("start")))
    starts = known.groupBy(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text")).agg(F.flatten(F.collect_list("starts")).alias("starts"))
    joined = rows.join(starts, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text")), "left").select("doc_id", "text", "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                words = (text or "").encode("utf-8", "replace").split()
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int32)
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    left = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
                else:
                    left = words
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode("utf-8"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
