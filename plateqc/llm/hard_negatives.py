"""Hard negatives: for an anchor and each of its nearest rows of the same label, the nearest rows of other labels
whose score lies in a window below the positive's.

Each vector keeps its angle to the closest of a few reference directions, and vectors of a block are ordered by
reference and angle. For an anchor at angle s to a reference and a vector at angle t, the angle between the two lies
between |s - t| and s + t (or what is left of a full turn). Its cosine times both lengths bounds the score, widened by
more than rounding can take. Only the stretches of a block whose bounds meet the wanted window are scored, in whole
numbers.

Anchors are a stated share of the rows, so they meet all rows in blocks of bounded size: first those of their own
label, then all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateqc.llm.text import stored

#: Vectors and anchors in a block.
VECTORS, ANCHORS = 8192, 1024
#: Reference directions, and the angles by which the windows are widened against rounding.
REFERENCES, SLACK = 16, 1e-6
#: Sums below this are exact in double precision.
EXACT = 2.0**53

#: Limits of a window that takes every score.
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def references(dimensions: int) -> np.ndarray:
    """Unit vectors, the same in every task."""
    drawn = np.random.default_rng(dimensions).normal(size=(REFERENCES, dimensions))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


class Block:
    """Whole-number vectors in order of their closest reference and their angle to it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.references = references(vectors.shape[1])
        cosines = vectors @ self.references.T / np.where(lengths, lengths, 1)[:, None]
        closest = cosines.argmax(axis=1)
        angles = np.arccos(np.clip(cosines[np.arange(len(ids)), closest], -1, 1))
        order = np.lexsort((ids, angles, closest))
        self.ids, self.labels, self.vectors, self.lengths, self.angles = (x[order] for x in (ids, labels, vectors, lengths, angles))
        self.edges = np.searchsorted(closest[order], np.arange(REFERENCES + 1))

    def stretches(self, vectors: np.ndarray, least: np.ndarray, most: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
        """Anchors and the stretches of the block that may score between least and most with them.

        least may rise while the stretches are read; each is bounded anew."""
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        angles = np.arccos(np.clip(vectors @ self.references.T / np.where(lengths, lengths, 1)[:, None], -1, 1))
        for reference in np.argsort(angles.mean(axis=0)).tolist():
            start, end = self.edges[reference : reference + 2]
            if start == end:
                continue
            longest, shortest = lengths * self.lengths[start:end].max(), lengths * self.lengths[start:end].min()
            with np.errstate(divide="ignore", invalid="ignore"):
                # The largest angle at which a vector of the stretch can reach `least`, and the smallest one at which it may stay below `most`.
                reach = np.arccos(np.clip(np.nan_to_num(least / np.where(least > 0, longest, shortest), nan=-1.0), -1, 1)) + SLACK
                clear = np.arccos(np.clip(np.nan_to_num(most / np.where(most > 0, shortest, longest), nan=1.0), -1, 1)) - SLACK
            here, own = self.angles[start:end], angles[:, reference]
            first, last = np.searchsorted(here, own - reach), np.searchsorted(here, own + reach, side="right")
            first = np.maximum(first, np.searchsorted(here, np.minimum(clear - own, np.pi)))  # s + t is too small before
            asked = np.flatnonzero((first < last) & (least <= longest * (1 + SLACK)))
            if len(asked):
                yield asked, slice(start + first[asked].min(), start + last[asked].max())


def scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    return (anchors.astype(float) @ vectors.T.astype(float)).astype(np.int64) if largest < EXACT else anchors @ vectors.T


def best(found: np.ndarray, count: int) -> np.ndarray:
    """Of the columns (owner, score, id) of found: the `count` of each owner with the largest scores, ties by smaller id."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    return found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < count]


def search(block: Block, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, count: int) -> np.ndarray:
    """Columns (owner, score, id): the `count` best vectors of the block in each window of each anchor.

    low and high have a row for each anchor and a column for each window; owner numbers these in reading order.
    Vectors have the anchor's label, or another one, and never its id."""
    low, windows = low.copy(), low.shape[1]
    found = np.empty((3, 0), np.int64)
    least, most = low.min(axis=1).astype(float), high.max(axis=1).astype(float)
    for asked, part in block.stretches(vectors, least, most):
        score = scores(vectors[asked], block.vectors[part])
        fits = ((labels[asked, None] == block.labels[part]) == same_label) & (ids[asked, None] != block.ids[part])
        new = [found]
        for window in range(windows):
            inside = fits & (score >= low[asked, window, None]) & (score <= high[asked, window, None])
            if inside.shape[1] > count:
                inside &= score >= np.partition(np.where(inside, score, LOWEST), -count, axis=1)[:, -count, None]
            row, column = np.nonzero(inside)
            new.append(np.stack([asked[row] * windows + window, score[row, column], block.ids[part][column]]))
        found = best(np.concatenate(new, axis=1), count)
        last = np.flatnonzero(np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) == count - 1)
        low.flat[found[0, last]] = found[1, last]  # whoever has enough only looks for better ones
        least[:] = low.min(axis=1)
    return found


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal size as rows."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _dealt(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """rows in blocks of about `most`: their part among the parts of their key."""
    parts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / most).alias("parts"))
    return rows.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))


def _packed(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row for each part of each key: its columns as bytes."""

    def pack(part: pa.Table) -> pa.Table:
        values = {c: [(_numbers(part[c]) if pa.types.is_list(part[c].type) else part[c].to_numpy()).astype(np.int64).tobytes()] for c in columns}
        return pa.table({k: part[k][:1] for k in (*keys, "part")} | values)

    types = dict(rows.dtypes)
    schema = ", ".join([*(f"{k} {types[k]}" for k in (*keys, "part")), *(f"{c} binary" for c in columns)])
    return rows.groupBy(*keys, "part").applyInArrow(pack, schema)


def nearest_in_windows(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """anchor_id, window, rank, vec_id and score of the `count` best rows in each window of each anchor.

    rows: vec_id, label, size and vector. anchors: the same, with the window limits low and high as lists of equal size.
    """
    keys = ["size", "label"] if same_label else ["size"]
    dealt = stored(_dealt(rows, keys, VECTORS))
    parts = dealt.groupBy(*keys).agg(F.first("parts").alias("parts"))
    data = _packed(dealt, keys, ["vec_id", "label_code", "vector"])
    asked = _packed(_dealt(anchors, keys, ANCHORS), keys, ["vec_id", "label_code", "vector", "low", "high"])
    names = {c: f"asked_{c}" for c in ("vec_id", "label_code", "vector")}
    asked = asked.drop("part").withColumnsRenamed(names).join(parts, keys).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = {c: np.frombuffer(v, np.int64) for c, v in row.items()}
                ids, shape = values["asked_vec_id"], (len(values["asked_vec_id"]), -1)
                block = Block(values["vec_id"], values["label_code"], values["vector"].reshape(len(values["vec_id"]), -1))
                low, high = values["low"].reshape(shape), values["high"].reshape(shape)
                owner, score, found = search(block, ids, values["asked_label_code"], values["asked_vector"].reshape(shape), low, high, same_label, count)
                yield pa.RecordBatch.from_pydict({"anchor_id": ids[owner // low.shape[1]], "window": owner % low.shape[1], "vec_id": found, "score": score})

    pairs = asked.join(data, [*keys, "part"]).select(*names.values(), "low", "high", "vec_id", "label_code", "vector")
    found = pairs.mapInArrow(compare, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
    scale: int = 256, vector_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components are multiplied by `scale` and rounded down; scores are inner products of the results, which must fit in
    a long. An anchor's positives are its `positives` best other rows of the same label; for each, the `negatives` best
    rows of other labels are returned whose score is within `percent` of the positive's, limits included. Ties go to
    the smaller id. Rows without an id or label take no part, nor do those whose vector is null, empty or holds a null or
    non-finite component. Vectors of different sizes never meet. Repeated rows count once.
    """
    x = F.col(embedding).cast("array<double>")
    usable = (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    named = rows.select(F.col(vector_id).cast("long").alias("vec_id"), F.col(label).alias("label"), x.alias("x"), is_anchor.alias("is_anchor"))
    named = named.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    vector = F.transform("x", lambda v: F.floor(v * scale)).alias("vector")
    data = stored(named.select("vec_id", "label", F.xxhash64("label").alias("label_code"), F.size("x").alias("size"), vector, "is_anchor").distinct())
    anchors, data = data.where("is_anchor").drop("is_anchor"), data.drop("is_anchor")

    everything = anchors.withColumns({"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))})
    near = stored(nearest_in_windows(data, everything, True, positives).select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # A list of windows has one for each possible positive; those that are missing or negative take no score.
    wanted = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
    limit = lambda share, up, none: F.array(*(F.expr(f"if(scores[{p}] >= 0, ({share} * scores[{p}] + {up}) div 100, {none})") for p in range(1, positives + 1)))
    wanted = wanted.select(F.col("anchor_id").alias("vec_id"), limit(percent[0], 99, HIGHEST).alias("low"), limit(percent[1], 0, LOWEST).alias("high"))
    found = nearest_in_windows(data, anchors.join(wanted, "vec_id"), False, negatives).withColumn("place", F.col("window") + 1)
    return found.join(near, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
