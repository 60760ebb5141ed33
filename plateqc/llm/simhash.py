"""Near duplicates by SimHash fingerprints, found with a self-join of binary tries.

Documents with equal fingerprints are reduced to one fingerprint first. Two fingerprints that differ in at most
`distance` bits agree fully on at least one of distance + 1 blocks of bits, so each fingerprint goes once to the
partition of each of its blocks. There, fingerprints with that block in front form a trie. Pairs of its nodes are
followed downwards together, adding up differing bits, and dropped once these exceed the distance. A pair is also
dropped when everything below it is known to hang together already, so that a large group of near copies costs
about as many steps as it has members. Only one link to the group's first member leaves the task for each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateqc.llm.text import map_columns, stored

#: Node pairs followed at once, and the pairs of single fingerprints under a node pair that are compared directly.
FRONTIER, DIRECT = 1 << 17, 32


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash over the XXH64 (seed 42) of all runs of `shingle` words of the text in lower case (A-Z only).

    A bit is set if more than half of the hashes set it. A text with fewer words is one run; one without words,
    or null, gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs, total, digest = len(words) - width + 1, np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, runs, 1 << 16):
        until = min(runs, at + (1 << 16))
        spans = zip(starts[at:until].tolist(), ends[at + width - 1 : until + width - 1].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, until - at)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > runs, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and its fingerprint as a signed long, a row for each row of docs."""

    def compute(ids: list, texts: list) -> dict[str, list]:
        values = np.array([fingerprint(text, shingle) for text in texts], np.uint64)
        return {"doc_id": ids, "fingerprint": values.view(np.int64)}

    return map_columns(docs.select("doc_id", "text"), "doc_id long, fingerprint long", compute)


def _unite(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """label after joining the groups of left[i] and right[i]; each group's label is its smallest member."""
    while True:
        a, b = label[left], label[right]
        if np.array_equal(a, b):
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := label[label], label):
            label = further


def trie_groups(values: np.ndarray, front: int, distance: int) -> np.ndarray:
    """For sorted distinct 64-bit values: the index of the smallest member of each one's group, where values link
    that agree on the first `front` bits and differ in at most `distance` bits of the rest."""
    count = len(values)
    label = np.arange(count)
    heads = np.flatnonzero(np.concatenate(([True], np.diff(values >> np.uint64(64 - front)) != 0)))
    tails = np.append(heads[1:], count)
    nodes = np.stack([heads, tails, heads, tails, np.zeros_like(heads)])[:, tails - heads > 1]
    stack = [(front, nodes[:, i : i + FRONTIER]) for i in range(0, nodes.shape[1], FRONTIER)]
    while stack:
        depth, nodes = stack.pop()
        change = np.concatenate(([0], np.cumsum(label[1:] != label[:-1])))
        a, a_end, b, b_end, _ = nodes
        joined = (change[a_end - 1] == change[a]) & (change[b_end - 1] == change[b]) & (label[a] == label[b])
        nodes = nodes[:, ~joined]
        a, a_end, b, b_end, errors = nodes
        few = ((a_end - a) * (b_end - b) <= DIRECT) | (depth == 64)
        if few.any():
            x, x_end, y, y_end = a[few], a_end[few], b[few], b_end[few]
            wide = y_end - y
            sizes = (x_end - x) * wide
            offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            i, j = np.repeat(x, sizes) + offset // np.repeat(wide, sizes), np.repeat(y, sizes) + offset % np.repeat(wide, sizes)
            near = np.bitwise_count(values[i] ^ values[j]) <= distance
            label = _unite(label, i[near], j[near])
        a, a_end, b, b_end, errors = nodes[:, ~few]
        if not len(a):
            continue
        bit = np.uint64(63 - depth)
        split = lambda at, end: np.clip(np.searchsorted(values, ((values[at] >> bit) | np.uint64(1)) << bit), at, end)
        a_mid, b_mid = split(a, a_end), split(b, b_end)
        twin = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b_mid, b_end, errors + 1]),
            np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, ~twin],
            np.stack([a, a_mid, b, b_mid, errors]),
            np.stack([a_mid, a_end, b_mid, b_end, errors]),
        ], axis=1)
        start, end, other, other_end, errors = children
        children = children[:, (start < end) & (other < other_end) & (errors <= distance)]
        stack += [(depth + 1, children[:, i : i + FRONTIER]) for i in range(0, children.shape[1], FRONTIER)]
    return label


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b), a > b, that join all distinct fingerprints within the distance into the same groups as all
    near pairs would. prints: the column fingerprint."""
    edges = np.linspace(0, 64, distance + 2).astype(int).tolist()
    blocks = list(zip(edges[:-1], edges[1:], strict=True))
    value = F.col("fingerprint")
    routes = F.array(*(F.struct(F.lit(i).alias("block"), F.call_function("shiftrightunsigned", F.call_function("shiftleft", value, F.lit(start)), F.lit(64 - end + start)).alias("bits")) for i, (start, end) in enumerate(blocks)))
    routed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(routes).alias("route")).select("fingerprint", "route.block", "route.bits")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        prints, which = (np.concatenate(x) for x in zip(*parts, strict=True))
        prints = prints.view(np.uint64)
        for i, (start, end) in enumerate(blocks):
            mine = prints[which == i]
            if len(mine) > 1:
                turned = np.sort((mine << np.uint64(start)) | (mine >> np.uint64(64 - start))) if start else np.sort(mine)
                label = trie_groups(turned, end - start, distance)
                back = (turned >> np.uint64(start)) | (turned << np.uint64(64 - start)) if start else turned
                moved = np.flatnonzero(label != np.arange(len(label)))
                x, y = back[moved].view(np.int64), back[label[moved]].view(np.int64)
                yield pa.RecordBatch.from_pydict({"a": np.maximum(x, y), "b": np.minimum(x, y)})

    return routed.repartition("block", "bits").select("fingerprint", "block").mapInArrow(join, "a long, b long").distinct()


def connect(links: DataFrame) -> DataFrame:
    """node and root (smallest node of its component) for every node of the links (a, b), a > b, but the roots.

    Each round ties all neighbours of a node to its smallest neighbour, first the larger ones, then the smaller
    ones, until nothing changes; the rounds grow with the logarithm of the longest path. Each round is stored.
    """
    state = lambda rows: tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links = stored(links)
    before = state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(least.select("a", F.col("least").alias("b"))).distinct())
        after = state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Per row of docs: doc_id, fingerprint (signed long) and component_id, the smallest doc_id that links of at
    most `distance` differing bits reach.

    Texts without words have fingerprint 0 and link like any other. A null doc_id is never a component_id unless
    the component has no other; repeated rows get equal results.
    """
    prints = stored(fingerprints(docs, shingle))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connect(near_links(first, distance))
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """docs without near duplicates: of each component, the document with the smallest doc_id stays, once.

    Rows without a doc_id stay only where no document of their component has one, once for each text.
    """
    found = near_duplicates(docs, shingle, distance)
    chosen = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("chosen_id")).distinct()
    unnamed = F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"]))
    rows = docs.select(docs["doc_id"].alias("row_id"), unnamed.alias("row_text"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    kept = rows.join(chosen, rows["row_id"].eqNullSafe(chosen["chosen_id"]), "left_semi")
    return kept.dropDuplicates(["row_id", "row_text"]).select("row.*")
