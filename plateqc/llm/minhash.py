"""Near duplicates by b-bit MinHash: bands of minima propose candidates, packed low bits estimate their similarity,
and full shingle sets confirm each link.

Texts with equal shingle sets are reduced to one set first. A set's minima under many hash functions are kept twice:
whole, joined into bands, and as packed signatures of their lowest bits. Sets that share a band meet, and those whose
signatures agree often enough form a group. The share of equal bits is corrected for bits that agree by chance, and
the limit is so low that hardly any pair above the wanted similarity misses it. Groups only say which sets may be
linked: within each group, the full sets are compared until its members hang together or have all been compared.

Groups of any size are split into blocks. A few members go to all blocks and tie them together; afterwards only
members outside the largest component of their group meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateqc.llm.simhash import connect
from plateqc.llm.text import map_columns, stored

#: Minima of a set, the low bits kept of each, and the minima in a band.
MINIMA, BITS, ROWS, BANDS = 128, 2, 4, 24
#: The chance that a pair of exactly the wanted similarity looks too different by its signatures.
RISK = 1e-6
#: Members of a bucket compared at once, and the sets and hashes in a block of a group.
BUCKET, BLOCK_SETS, BLOCK_HASHES = 8192, 4096, 1 << 22
#: Members of a large group, on average, that go to all of its blocks.
SHARED = 16

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, MINIMA, np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int = 4) -> np.ndarray:
    """Sorted distinct XXH64 hashes of all runs of `width` words of the text in lower case (A-Z only).

    A text with fewer words is one run; one without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined, width, digest = b" ".join(words), min(width, len(words)), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in spans), np.uint64, len(words) - width + 1))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1 << 13):
        np.minimum(least, (hashes[at : at + (1 << 13), None] * _FACTORS).min(axis=0), out=least)
    return least


def signature(least: np.ndarray) -> bytes:
    """The packed low bits of the minima, mixed so that each hash function gives bits of its own."""
    low = ((least ^ (least >> np.uint64(29))) * _MIX) >> np.uint64(64 - BITS)
    planes = (low[None] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8), axis=1).tobytes()


def equal_minima(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """At how many minima all kept bits agree. Signatures are rows of 64-bit words, one bit plane after the other."""
    differ = (one ^ others).reshape(len(others), BITS, -1)
    return MINIMA - np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(axis=1, dtype=np.int64)


def estimated_similarity(equal: np.ndarray) -> np.ndarray:
    """Similarity estimated from the number of equal minima, less those that agree by chance."""
    chance = 2.0**-BITS
    return (equal / MINIMA - chance) / (1 - chance)


def least_estimate(similarity: float) -> float:
    """The estimate that a pair of this similarity misses with a chance of at most RISK."""
    agree, missed = similarity + (1 - similarity) * 2.0**-BITS, 0.0
    for equal in range(MINIMA + 1):
        missed += comb(MINIMA, equal) * agree**equal * (1 - agree) ** (MINIMA - equal)
        if missed > RISK:
            return float(estimated_similarity(np.array(equal)))
    return 1.0


def spanning_links(label: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join all members which near(i, others) connects. Members of equal label hang together from the start.

    A member is compared only with those that no link has reached yet, so a group of copies costs few comparisons.
    """
    left = np.arange(len(label))
    while len(left):
        mates = label[left] == label[left[0]]
        reached, left = left[mates].tolist(), left[~mates]
        while reached and len(left):
            member = reached.pop()
            found = left[near(member, left)]
            yield from ((member, other) for other in found.tolist())
            joined = np.isin(label[left], label[found])
            reached += left[joined].tolist()
            left = left[~joined]


def _runs(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[tuple[pa.Table, bool]]:
    """The rows of each run of equal values in the first column, without runs of one row, and whether it is a part.

    Runs of more than `most` rows come in parts, each of which repeats the first row of the run.
    """
    rest, part = None, False
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        values = table[0].to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if end - start > 1:
                yield table.slice(start, end - start), part
            part = False
        rest = table.slice(edges[-1])
        if most and len(rest) > most:
            yield rest, True
            rest, part = rest.slice(0, 1), True
    if rest is not None and len(rest) > 1:
        yield rest, part


def _words(column: pa.ChunkedArray) -> np.ndarray:
    """Signatures as rows of 64-bit words."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint64).reshape(len(values), -1)


def _links(nodes: list[bytes], pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = [(nodes[i], nodes[j]) for i, j in pairs if nodes[i] != nodes[j]]
    return pa.RecordBatch.from_pydict({"a": [max(e) for e in ends], "b": [min(e) for e in ends]}, pa.schema([("a", pa.binary()), ("b", pa.binary())]))


def sketches(docs: DataFrame, width: int = 4) -> DataFrame:
    """doc_id, n_shingles, node (a digest of the set, null if it is empty), signature and bands of each row of docs."""

    def compute(ids: list, texts: list) -> dict[str, list]:
        out = {"doc_id": ids, "n_shingles": [], "node": [], "signature": [], "bands": []}
        for text in texts:
            hashes = shingles(text, width)
            least = minima(hashes)
            bands = [xxhash.xxh64_intdigest(part.tobytes(), i) for i, part in enumerate(least[: ROWS * BANDS].reshape(BANDS, ROWS))]
            for name, value in (("n_shingles", len(hashes)), ("node", xxhash.xxh3_128_digest(hashes.tobytes())), ("signature", signature(least)), ("bands", np.array(bands, np.uint64).view(np.int64))):
                out[name].append(value if len(hashes) or name == "n_shingles" else None)
        return out

    return map_columns(docs.select("doc_id", "text"), "doc_id long, n_shingles long, node binary, signature binary, bands array<long>", compute)


def candidate_links(sets: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links (a, b), a > b, that put all sets which may have the similarity into the same groups."""
    least = least_estimate(similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, part in _runs(batches, BUCKET):
            bits = _words(bucket["signature"])
            near = lambda i, others: estimated_similarity(equal_minima(bits[i], bits[others])) >= least
            # Members in different parts of a large bucket are not compared, so all of them join its first row.
            pairs = [(0, i) for i in range(1, len(bits))] if part else list(spanning_links(np.arange(len(bits)), near))
            if pairs:
                yield _links(bucket["node"].to_pylist(), pairs)

    dealt = sets.select(F.explode("bands").alias("band"), "node", "signature").repartition("band").sortWithinPartitions("band")
    return dealt.mapInArrow(compare, "a binary, b binary").distinct()


def confirmed_links(members: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links between sets that have the similarity. members: part, node, label (sets of equal label are linked already),
    signature and hashes; sets of the same part are compared."""
    least, percent = least_estimate(similarity), round(100 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in _runs(batches):
            bits = _words(part["signature"])
            sets = [np.frombuffer(h, np.uint64) for h in part["hashes"].to_pylist()]
            sizes = np.array([len(s) for s in sets])

            def near(i: int, others: np.ndarray) -> np.ndarray:
                likely = estimated_similarity(equal_minima(bits[i], bits[others])) >= least
                likely &= 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
                for at in np.flatnonzero(likely).tolist():
                    other = sets[others[at]]
                    places = np.minimum(np.searchsorted(sets[i], other), sizes[i] - 1)
                    common = int(np.count_nonzero(sets[i][places] == other))
                    likely[at] = 100 * common >= percent * (sizes[i] + len(other) - common)
                return likely

            index: dict[bytes, int] = {}
            label = np.array([index.setdefault(x, len(index)) for x in part["label"].to_pylist()])
            pairs = list(spanning_links(label, near))
            if pairs:
                yield _links(part["node"].to_pylist(), pairs)

    dealt = members.select("part", "node", "label", "signature", "hashes").repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(compare, "a binary, b binary").distinct()


def _blocks(sets: Column, hashes: Column) -> Column:
    """How many blocks so many sets with so many hashes in all need."""
    return F.greatest(F.ceil(sets / BLOCK_SETS), F.ceil(hashes / BLOCK_HASHES))


def _own(blocks: Column) -> Column:
    """The block that a set is in."""
    return F.pmod(F.xxhash64("node"), blocks)


def _all(blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), blocks - 1)


def _whole(groups: DataFrame) -> DataFrame:
    """node and root of each node of a component, its root included."""
    return groups.union(groups.select("root", "root")).distinct()


def set_links(docs: DataFrame, sets: DataFrame, similarity: float = 0.8, width: int = 4) -> DataFrame:
    """Confirmed links (a, b), a > b, that join the same sets as all pairs of at least the similarity would.

    sets: the distinct node, n_shingles, signature and bands of docs, and a doc_id that has the set."""
    groups = _whole(connect(candidate_links(sets, similarity)))
    chosen = stored(groups.join(sets.select("node", "doc_id", "n_shingles", "signature"), "node"))
    total = chosen.groupBy("root").agg(F.count("*").alias("count"), F.sum("n_shingles").alias("size"))
    total = total.select("root", "count", _blocks(F.col("count"), F.col("size")).alias("blocks"))

    def compute(texts: list) -> dict[str, list]:
        hashes = [shingles(text, width).tobytes() for text in texts]
        return {"node": [xxhash.xxh3_128_digest(h) for h in hashes], "hashes": hashes}

    asked = chosen.select(F.col("doc_id").alias("chosen_id")).distinct()
    texts = docs.join(asked, docs["doc_id"].eqNullSafe(asked["chosen_id"]), "left_semi").select(docs["text"])
    hashes = map_columns(texts, "node binary, hashes binary", compute).dropDuplicates(["node"])
    members = stored(hashes.join(chosen, "node").join(total, "root"))

    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit("shared")), F.col("count")) < SHARED)
    places = F.when(shared, _all(F.col("blocks"))).otherwise(F.array(_own(F.col("blocks"))))
    within = members.select(F.explode(places).alias("block"), "*")
    links = stored(confirmed_links(within.withColumns({"part": F.xxhash64("root", "block"), "label": F.col("node")}), similarity))
    split = members.where("blocks > 1")
    if split.isEmpty():
        return links

    found = _whole(connect(links)).select("node", F.col("root").alias("found"))
    split = split.join(found, "node", "left").withColumn("label", F.coalesce("found", "node"))
    largest = split.groupBy("root", "label").count().groupBy("root").agg(F.max_by("label", "count").alias("main"))
    split = stored(split.join(largest, "root").withColumn("apart", F.col("label") != F.col("main")))
    apart = split.where("apart").groupBy("root").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("others"))
    split = split.join(apart, "root")
    rows, others = F.col("blocks"), F.col("others")
    tiles = split.select("*", F.explode(_all(others)).alias("other"), _own(rows).alias("block")).unionByName(
        split.where("apart").select("*", F.explode(_all(rows)).alias("block"), _own(others).alias("other")))
    return links.union(confirmed_links(tiles.withColumn("part", F.xxhash64("root", "block", "other")), similarity))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 4) -> DataFrame:
    """Per row of docs: doc_id, n_shingles, component_id (the smallest doc_id that links reach) and kept.

    Documents link if their sets of distinct `width`-word shingles have at least the similarity (common shingles over
    all shingles); each link is confirmed on the full sets. A text with fewer words is one shingle. Null texts and
    texts without words have none and link with nothing. Repeated rows get equal results. A row without a doc_id
    takes part, but names its component only where no member has an id; kept is false for it.
    """
    prints = stored(sketches(docs, width))
    full = prints.where(F.col("node").isNotNull())
    sets = stored(full.groupBy("node", "n_shingles", "signature", "bands").agg(F.min("doc_id").alias("doc_id")))
    linked = _whole(connect(set_links(docs, sets, similarity, width)))
    smallest = linked.join(sets, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = sets.join(linked.join(smallest, "root"), "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("named"))
    component = F.coalesce("named", "doc_id")
    return prints.join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )
