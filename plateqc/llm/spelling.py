"""Spelling variants: words that differ by one letter, found by composing finite-state machines.

The vocabulary is an acceptor with as few states as possible. Composed with a transducer that makes one edit, and
with the acceptor again, it accepts exactly the pairs of words that differ by one inserted, deleted or replaced code
point. The pairs are listed for one initial state at a time: the state that half of a word leads to. One edit leaves
either the first or the second half of the shorter word as it is, so words that share a half meet in one partition,
and those that share the second half are read backwards. No task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateqc.llm.text import stored

#: Everything that separates words: all but letters of the Latin alphabet and its first supplement.
NO_LETTERS = "[^A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

PAIR = "word string, n long, near string, near_n long"


class Acceptor:
    """The smallest acyclic acceptor of some words.

    arcs[state] maps a letter to the next state and to the number of words that come before those behind the arc,
    so the numbers along a path add up to the place of its word.
    """

    def __init__(self, words: list[str]):
        """words: sorted and distinct."""
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self._size: list[int] = []
        self._known: dict[tuple, int] = {}
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        last = ""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._close(path, last, shared)
            path += [(False, {}) for _ in word[shared:]]
            path[-1] = (True, path[-1][1])
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list, last: str, depth: int) -> None:
        """The states of the last word below depth are complete: each becomes one that is equal to it, if there is one."""
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][1][last[len(path) - 1]] = state

    def _state(self, final: bool, next_states: dict[str, int]) -> int:
        key = (final, *next_states.items())
        if key not in self._known:
            before, arcs = int(final), {}
            for letter, state in next_states.items():
                arcs[letter] = (state, before)
                before += self._size[state]
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
            self._size.append(before)
        return self._known[key]


def one_edit_pairs(left: Acceptor, right: Acceptor) -> set[tuple[int, int]]:
    """Places (i, j) of all pairs where replacing one letter of left's word i, or inserting one, gives right's word j.

    A state of the composition is a state of each acceptor and whether the edit was made."""
    found = set()
    todo = [(left.start, right.start, False, 0, 0)]
    while todo:
        a, b, edited, i, j = todo.pop()
        from_a, from_b = left.arcs[a], right.arcs[b]
        if edited:
            if left.final[a] and right.final[b]:
                found.add((i, j))
            if len(from_b) < len(from_a):
                todo += [(from_a[x][0], to, True, i + from_a[x][1], j + k) for x, (to, k) in from_b.items() if x in from_a]
            else:
                todo += [(to, from_b[x][0], True, i + k, j + from_b[x][1]) for x, (to, k) in from_a.items() if x in from_b]
            continue
        for y, (b_next, k) in from_b.items():
            todo.append((a, b_next, True, i, j + k))
            todo += [(a_next, b_next, x != y, i + m, j + k) for x, (a_next, m) in from_a.items()]
    return found


def word_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word: each run of letters in each whole text, with A-Z in lower case. Null texts have none."""
    runs = F.explode(F.split("text", NO_LETTERS)).alias("word")
    return docs.select("doc_id", runs).where("word != ''").withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def _halves(word: Column) -> Column:
    """The partitions of a word: as the shorter word of a pair, or one of equal words, and as the longer one.

    half is the part that an edit elsewhere leaves as it is; backwards tells that it is the second one."""
    size = F.length(word)
    first = lambda shorter: F.substring(word, F.lit(1), F.floor(shorter / 2).cast("int"))
    second = lambda shorter: F.substring(word, (size - F.ceil(shorter / 2) + 1).cast("int"), size)
    return F.array(*(
        F.struct(shorter.alias("shorter"), F.lit(backwards).alias("backwards"), half(shorter).alias("half"))
        for shorter in (size, size - 1) for backwards, half in ((False, first), (True, second))
    ))


def _partition_pairs(shorter: int, backwards: bool, rows: Iterable[tuple[str, int]]) -> Iterator[tuple[str, int, str, int]]:
    """All pairs of one partition; those that share both halves come from the first halves alone."""
    counts = dict(rows)
    if len(counts) < 2 or not any(len(word) == shorter for word in counts):
        return
    kept = shorter - shorter // 2 if backwards else shorter // 2
    rest = {(word[: len(word) - kept][::-1] if backwards else word[kept:]): word for word in counts}
    right = sorted(rest)
    left = [r for r in right if len(rest[r]) == shorter]
    for i, j in one_edit_pairs(Acceptor(left), Acceptor(right)):
        word, near = rest[left[i]], rest[right[j]]
        if (len(near) > shorter or word < near) and not (backwards and word[: shorter // 2] == near[: shorter // 2]):
            yield word, counts[word], near, counts[near]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n, near, near_n: each pair of words that differ by one code point, once in each direction.

    vocabulary: distinct words and their counts n."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        found = []
        for (shorter, backwards, _), group in groupby(rows, lambda row: row[:3]):
            found += _partition_pairs(shorter, backwards, ((word, n) for *_, word, n in group))
            if len(found) > 10000:
                yield _batch(found)
                found = []
        yield _batch(found)

    keys = ["shorter", "backwards", "half"]
    dealt = vocabulary.select(F.explode(_halves(F.col("word"))).alias("key"), "word", "n").select("key.*", "word", "n")
    one_way = stored(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(pairs, PAIR))
    return one_way.union(one_way.select("near", "near_n", "word", "n"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()) * 2, strict=True)], ["word", "n", "near", "near_n"])


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root of each word that has a form: the last of the forms that follow each other.

    Each step doubles the distance; counts grow along a chain, so it never turns back and the steps stay few."""
    found = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not found.where("moved").isEmpty():
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return found.drop("moved")


def variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of each word of at least least_length code points and least_count uses.

    words: the column word, a row for each use. A word's form is the most frequent word at one edit from it (of equal
    ones the first in code-point order), if it is at least `ratio` times as frequent; else null, with form_n. root
    follows the forms to the last one and is the word itself if it has none. n_near counts the words at one edit.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    near = stored(near.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    found = vocabulary.join(near, "word", "left").join(last_forms(near.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
