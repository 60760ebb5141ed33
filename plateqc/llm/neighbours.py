"""Nearest neighbours by multiprobe hashing with p-stable projections.

Each table hashes a vector by the slots that a few Gaussian projections fall in. A query visits its own bucket and
perturbed ones, in the order in which they are likely to hold a neighbour, until that likelihood adds up to a set
share and as many vectors are found as are wanted. Directions are hashed; vectors of different lengths are searched
apart, so that neither very long nor very short ones hide the others. Vectors and queries are dealt into blocks of bounded size by their ids, so a bucket of any size is spread over
blocks. Each block of queries meets each block of vectors once; there a query looks only at vectors in a bucket that
it visits, of any table, and passes on its best few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tables, projections in each, and slots of a projection; the outer slots are open.
TABLES, PROJECTIONS, SLOTS = 4, 5, 4
#: Vectors and queries in a block.
VECTORS, QUERIES = 4096, 1024
#: The likelihood, in each table, at which a query that has found enough vectors stops visiting buckets.
VISITED = 0.62
#: Cosine of the neighbours that likelihoods are estimated for.
SIMILARITY = 0.35
#: Ranges of length that are searched apart, for each doubling of the length.
RANGES = 4


def _projections(dimensions: int) -> np.ndarray:
    return np.random.default_rng(7).normal(size=(TABLES, dimensions, PROJECTIONS))


#: Slot limits of a projection of a unit vector: slots are equally likely.
_EDGES = np.array([-0.6745, 0.0, 0.6745])
_BUCKETS = np.array(list(product(range(SLOTS), repeat=PROJECTIONS)))


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table. Vectors have length 1."""
    slots = np.searchsorted(_EDGES, np.einsum("nd,tdp->tnp", vectors, _projections(vectors.shape[1])))
    return slots @ SLOTS ** np.arange(PROJECTIONS)[::-1]


def probes(queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each table, the turn at which each query visits each bucket, likeliest first, and the turns it takes at least."""
    near = np.einsum("nd,tdp->tnp", queries, _projections(queries.shape[1])) * SIMILARITY
    spread = np.sqrt(1 - SIMILARITY**2)
    below = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2**0.5)))((_EDGES - near[..., None]) / spread)
    chance = np.diff(below, axis=-1, prepend=0, append=1)
    out = []
    for table in chance:
        likely = np.ones((len(queries), len(_BUCKETS)))
        for p in range(PROJECTIONS):
            likely *= table[:, p, _BUCKETS[:, p]]
        order = np.argsort(-likely, axis=1)
        turns = np.empty_like(order)
        np.put_along_axis(turns, order, np.arange(len(_BUCKETS))[None], 1)
        out.append((turns, (np.cumsum(np.take_along_axis(likely, order, 1), axis=1) < VISITED).sum(axis=1) + 1))
    return out


def candidates(queries: np.ndarray, data: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """Which vectors of data each query looks at: of each range of length at least `count`, or all if there are fewer.

    others: for each query, the vectors that are not its own.
    """
    lengths = np.linalg.norm(data, axis=1)
    ranges = np.rint(RANGES * np.log2(lengths))
    found = np.zeros(others.shape, bool)
    for of_vectors, (turns, least) in zip(buckets(data / lengths[:, None]), probes(queries / np.linalg.norm(queries, axis=1, keepdims=True)), strict=True):
        turn = np.where(others, turns[:, of_vectors], len(_BUCKETS))
        for size in np.unique(ranges):
            here = np.flatnonzero(ranges == size)
            enough = np.partition(turn[:, here], count - 1, axis=1)[:, count - 1] if len(here) > count else len(_BUCKETS)
            found[:, here] |= turn[:, here] <= np.broadcast_to(np.maximum(least - 1, enough), len(queries))[:, None]
    return found & others


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` largest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, vector_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the `count` rows with the largest inner product found for each query.

    All rows but the query's own are candidates. Vectors that are null, zero or hold a null or non-finite component
    take no part, nor do rows without an id. With up to `count` candidates, a query gets all of them. Repeated rows are candidates once. Scores are exact, in double precision.
    """
    x = F.col(embedding).cast("array<double>")
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    length = F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v))
    rows = vectors.select(F.col(vector_id).cast("long").alias("vec_id"), x.alias("x"), is_query.alias("is_query"), length.alias("length")).where(F.col("vec_id").isNotNull() & finite & (length > 0))
    rows = rows.dropDuplicates(["vec_id", "x"])
    all_rows, all_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    groups, query_groups = max(1, -(-all_rows // VECTORS)), max(1, -(-all_queries // QUERIES))

    def block(part: pa.Table) -> pa.Table:
        ids, data = part["vec_id"].to_numpy(), np.array(part["x"].to_pylist())
        return pa.table({"part": part["part"][:1], "ids": [ids.astype(np.int64).tobytes()], "data": [data.tobytes()]})

    def blocks(of: DataFrame, count: int) -> DataFrame:
        dealt = of.select(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("part"), "vec_id", "x")
        return dealt.groupBy("part").applyInArrow(block, "part long, ids binary, data binary")

    asked = blocks(rows.where("is_query"), query_groups).select(F.col("ids").alias("query_ids"), F.col("data").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"))
    pairs = asked.join(blocks(rows, groups), "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                queries, data = (np.frombuffer(row[c]).reshape(len(i), -1) for c, i in (("queries", query_ids), ("data", ids)))
                looked_at = candidates(queries, data, query_ids[:, None] != ids, count)
                scores = np.where(looked_at, queries @ data.T, -np.inf)
                found = []
                for query_id, query, line in zip(query_ids.tolist(), queries, scores, strict=True):
                    least = np.partition(line, -count)[-count] if len(line) > count else -np.inf
                    near = np.flatnonzero((line >= least - 1e-9) & (line > -np.inf))
                    exact = (data[near] * query).sum(axis=1)
                    top = best(ids[near], exact, count)
                    found.append((np.full(len(top), query_id), ids[near][top], exact[top]))
                yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(c) for c in zip(*found, strict=True)), strict=True)))

    found = pairs.select("query_ids", "queries", "ids", "data").mapInArrow(compare, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
