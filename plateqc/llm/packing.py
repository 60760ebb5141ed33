"""Packing documents into training sequences of fixed length, by best fit with conflicts.

Documents longer than a sequence fill whole ones first; what is left of them, and all shorter documents, are packed
longest first. Bins are ordered by the room they have left. From the tightest bin that has room, the search goes on
to roomier ones until one has no conflict: a bin never holds two members of a duplicate cluster, nor more than a set
number of documents of one source. Each bin carries both as bitmaps.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateqc.llm.text import word_list

#: Documents packed together in one task. Bins don't cross such groups, which costs less than one open bin in a hundred.
GROUP = 8192


def best_fit(lengths: list[int], clusters: list[int], sources: list[int], capacity: int) -> list[int]:
    """The bin of each item, for items in order; clusters and sources are bitmaps that must not meet in a bin."""
    rooms: list[tuple[int, int]] = []  # (room left, bin), in order
    taken: list[tuple[int, int]] = []  # a bin's bitmaps
    bins = []
    for length, cluster, source in zip(lengths, clusters, sources, strict=True):
        for at in range(bisect_left(rooms, (length, 0)), len(rooms)):
            room, chosen = rooms[at]
            if not (taken[chosen][0] & cluster or taken[chosen][1] & source):
                del rooms[at]
                break
        else:
            room, chosen = capacity, len(taken)
            taken.append((0, 0))
        taken[chosen] = (taken[chosen][0] | cluster, taken[chosen][1] | source)
        if room > length:
            insort(rooms, (room - length, chosen))
        bins.append(chosen)
    return bins


def pack(docs: DataFrame, cluster: Column, capacity: int = 2048, per_source: int = 8) -> DataFrame:
    """One row per sequence: bin_id, n_words, and its pieces (doc_id, first_word, n_words) in reading order.

    Every word of docs is in exactly one piece. cluster: equal for duplicates; null conflicts with nothing. Sources
    take per_source bits in turn, so a bin holds at most that many documents of one. Documents without words are in
    no sequence; repeated rows are packed as rows of their own.
    """
    items = docs.select("doc_id", F.size(word_list(F.col("text"))).cast("long").alias("n_words"), cluster.cast("string").alias("cluster"), F.coalesce("source", F.lit("")).alias("source"))
    groups = max(1, -(-docs.count() // GROUP))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["n_words"] > 0]
        rest = rows["n_words"] % capacity
        rows = rows.assign(rest=rest, whole=rows["n_words"] // capacity).sort_values(["rest", "doc_id", "n_words"], ascending=[False, True, True])
        short = rows[rows["rest"] > 0]
        code, names = pd.factorize(short["cluster"])
        turn = short.groupby("source").cumcount() % per_source
        spot = pd.factorize(short["source"])[0] * per_source + turn
        bins = best_fit(short["rest"].tolist(), [1 << c if c >= 0 else 0 for c in code.tolist()], [1 << s for s in spot.tolist()], capacity)
        ids = lambda column: [None if pd.isna(x) else int(x) for x in column]
        pieces: dict[int, list[dict]] = {}
        for chosen, doc, whole, left in zip(bins, ids(short["doc_id"]), short["whole"].tolist(), short["rest"].tolist(), strict=True):
            pieces.setdefault(chosen, []).append({"doc_id": doc, "first_word": whole * capacity, "n_words": left})
        full = [[{"doc_id": doc, "first_word": i * capacity, "n_words": capacity}] for doc, whole in zip(ids(rows["doc_id"]), rows["whole"].tolist(), strict=True) for i in range(whole)]
        packed = [*full, *pieces.values()]
        return pd.DataFrame({"bin_id": [f"{key[0]}-{i}" for i in range(len(packed))], "n_words": [sum(p["n_words"] for p in x) for x in packed], "pieces": packed}, columns=["bin_id", "n_words", "pieces"])

    group = F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(groups))
    return items.groupBy(group.alias("part")).applyInPandas(run, "bin_id string, n_words long, pieces array<struct<doc_id:long,first_word:long,n_words:long>>")
