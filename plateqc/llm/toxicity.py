"""Toxicity by a small convolutional text classifier, trained in numpy.

A word's embedding is the mean of several rows of a table: one for the whole word, and one for each run of a few
letters in it. Inflected forms thus share much, and different words stay distinct. Filters over one, two and three
neighbouring words look for toxic wording; the strongest answer of each filter anywhere in the text decides, so one insult in a long text counts.
Training takes a bounded sample of labelled documents. Thresholds are calibrated on other labelled documents, all of
them, separately for each language as recognized from the text itself.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateqc.llm.text import map_columns, stored

#: Words: letters, digits and everything beyond ASCII, in lower case.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Rows of the embedding table, its width, filters of each span, and the words that these cover.
ROWS, WIDTH, FILTERS, SPANS = 1 << 17, 16, 8, (1, 2, 3)
#: Training documents of each label at most, and the longest of them in characters.
SAMPLE, LONGEST = 2000, 50_000
#: Letters in a run; the ends of a word count as one each.
RUN = 4
#: Training documents that a word or run must be in to be learned.
FAMILIAR = 3
#: Pull of embeddings towards 0, shared among the documents that a row is in: the rarer, the more evidence it needs.
PULL = 3.0
#: Scores from this one on are predicted toxic; calibration moves each language's threshold to it.
CUTOFF = 0.7
#: Languages with fewer calibration documents of either label share one threshold.
LEAST = 30
#: Frequent short words that tell languages apart.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "is", "that", "with", "was"),
    "de": ("der", "die", "und", "den", "ist", "nicht", "das", "mit"),
    "fr": ("le", "les", "des", "et", "une", "que", "dans", "est"),
    "es": ("el", "los", "las", "y", "del", "una", "por", "con"),
}
_LANGUAGE = {word.encode(): language for language, words in COMMON_WORDS.items() for word in words}


class Words(dict):
    """Numbers words as they are looked up, and keeps the embedding rows of each. Number 0 stands beyond the ends of a text."""

    def __init__(self) -> None:
        super().__init__({b"": 0})
        self.rows, self.starts = array("i", [ROWS - 1]), array("q", [0, 1])

    def __missing__(self, word: bytes) -> int:
        letters = f"<{word.decode('utf-8', 'replace')}>"
        self.rows.append(xxhash.xxh32_intdigest(letters) % (ROWS - 1))
        self.rows.extend(xxhash.xxh32_intdigest(letters[i : i + RUN], 1) % (ROWS - 1) for i in range(len(letters) - RUN + 1))
        self.starts.append(len(self.rows))
        number = self[word] = len(self)
        return number

    def parts(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of some words, one word after the other, and how many each has."""
        starts = np.frombuffer(self.starts, np.int64)
        sizes = (starts[1:] - starts[:-1])[numbers]
        skipped = starts[numbers] - np.cumsum(sizes) + sizes
        return np.frombuffer(self.rows, np.int32)[np.repeat(skipped, sizes) + np.arange(sizes.sum())], sizes


def embed(embedding: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The embedding of each word, from what Words.parts() returns."""
    return np.add.reduceat(embedding[rows], np.cumsum(sizes) - sizes) / sizes[:, None].astype(embedding.dtype)


def tokens(text: str | None, known: Words) -> tuple[np.ndarray, str]:
    """The numbers of all words, and the language whose common words are most frequent, "" without any."""
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())
    counts: dict[str, int] = {}
    for word in words:
        if word in _LANGUAGE:
            counts[_LANGUAGE[word]] = counts.get(_LANGUAGE[word], 0) + 1
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words)), max(sorted(counts), key=counts.get, default="")


@dataclass
class Classifier:
    """filters: one block of FILTERS columns for each word that a span covers, spans in order."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def answers(self, projected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter, and the word where it begins. projected: words times filters."""
        best, where, block = [], [], 0
        for span in SPANS:
            height = len(projected) - max(SPANS) + 1
            total = projected[:height, block * FILTERS : (block + 1) * FILTERS].copy()
            for i in range(1, span):
                total += projected[i : i + height, (block + i) * FILTERS : (block + i + 1) * FILTERS]
            at = total.argmax(axis=0)
            best.append(total[at, range(FILTERS)])
            where.append(at)
            block += span
        return np.concatenate(best) + self.bias, np.concatenate(where)

    def table(self, words: Words) -> np.ndarray:
        """The embedding of each word times the filters."""
        step = 1 << 14
        return np.concatenate([embed(self.embedding, *words.parts(np.arange(i, min(i + step, len(words))))) @ self.filters for i in range(0, len(words), step)])

    def logit(self, numbers: np.ndarray, table: np.ndarray) -> float:
        """Long texts go block by block."""
        padded = np.append(numbers, [0] * max(SPANS))
        step = 1 << 16
        parts = [self.answers(table[padded[i : i + step + max(SPANS) - 1]])[0] for i in range(0, len(numbers) + 1, step)]
        return float(np.maximum(np.max(parts, axis=0), 0) @ self.weights + self.offset)


def train(texts: list[str], toxic: list[int], epochs: int = 5, seed: int = 0) -> Classifier:
    """Stochastic gradient descent with steps scaled to each parameter's past gradients. Both labels weigh the same."""
    random, known = np.random.default_rng(seed), Words()
    encoded = [np.unique(np.append(tokens(text, known)[0], [0] * max(SPANS)), return_inverse=True) for text in texts]
    frequency = np.zeros(ROWS, np.int64)
    for numbers, _ in encoded:
        frequency[np.unique(known.parts(numbers)[0])] += 1
    familiar = frequency >= FAMILIAR
    familiar[-1] = False  # what is not learned stays 0, like the ends of a text
    count = len(SPANS) * FILTERS
    model = Classifier(np.zeros((ROWS, WIDTH)), random.normal(0, 0.3, (WIDTH, sum(SPANS) * FILTERS)), np.full(count, 0.1), random.normal(0, 0.3, count), 0.0)
    past = [np.full_like(x, 1e-3) for x in (model.embedding, model.filters, model.bias, model.weights)]
    balance = {1: 0.5 / max(np.mean(toxic), 1e-9), 0: 0.5 / max(1 - np.mean(toxic), 1e-9)}
    # The column blocks of each filter, and the word offsets that they look at.
    looks = [(f + n * FILTERS, (sum(SPANS[:n]) + i) * FILTERS + f, i) for n, span in enumerate(SPANS) for i in range(span) for f in range(FILTERS)]
    unit, column, ahead = (np.array(x) for x in zip(*looks, strict=True))
    for epoch in range(epochs):
        rate = 0.1 / (1 + epoch)
        for i in random.permutation(len(encoded)):
            numbers, order = encoded[i]
            words = embed(model.embedding, *known.parts(numbers))
            best, where = model.answers((words @ model.filters)[order])
            active = np.maximum(best, 0)
            error = balance[toxic[i]] * (1 / (1 + np.exp(-np.clip(active @ model.weights + model.offset, -30, 30))) - toxic[i])
            back = error * model.weights * (best > 0)
            seen, steps = order[where[unit] + ahead], back[unit]
            to_filters = (words[seen] * steps[:, None]).T
            rows, sizes = known.parts(numbers[seen])
            to_words = model.filters[:, column].T * (steps / sizes)[:, None]
            learned = familiar[rows]
            touched, place = np.unique(rows[learned], return_inverse=True)
            to_rows = np.zeros((len(touched), WIDTH))
            np.add.at(to_rows, place, np.repeat(to_words, sizes, axis=0)[learned])
            to_rows += PULL / frequency[touched, None] * model.embedding[touched]
            past[0][touched] += to_rows**2
            model.embedding[touched] -= rate * to_rows / np.sqrt(past[0][touched])
            past[1][:, column] += to_filters**2
            model.filters[:, column] -= rate * to_filters / np.sqrt(past[1][:, column])
            for values, gradient, sums in ((model.bias, back, past[2]), (model.weights, error * active, past[3])):
                sums += gradient**2
                values -= rate * gradient / np.sqrt(sums)
            model.offset -= 0.1 * rate * error
    model.embedding, model.filters = model.embedding.astype(np.float32), model.filters.astype(np.float32)
    return model


def thresholds(logits: pd.DataFrame) -> dict[str, float]:
    """By language, the logit that best parts the labels: the mean of both labels' hit rates is largest, and of
    equal ones the middle is taken. "" holds for languages with few labels. logits: language, logit, toxic, count."""

    def best(rows: pd.DataFrame) -> float:
        rows = rows.groupby("logit")[["clean", "toxic"]].sum().sort_index()
        above = rows["toxic"][::-1].cumsum()[::-1] / max(rows["toxic"].sum(), 1)
        below = (rows["clean"].cumsum() - rows["clean"]) / max(rows["clean"].sum(), 1)
        gain = (above + below).to_numpy()
        at = int(np.argmax(gain))
        values = rows.index.to_numpy()
        return float((values[at] + values[at - 1]) / 2) if at else float(values[0])

    rows = logits.assign(clean=logits["count"] * (logits["toxic"] == 0), toxic=logits["count"] * (logits["toxic"] == 1))
    if not len(rows):
        return {"": 0.0}
    enough = rows.groupby("language")[["clean", "toxic"]].sum().min(axis=1) >= LEAST
    return {"": best(rows)} | {language: best(rows[rows["language"] == language]) for language in enough.index[enough]}


def score(docs: DataFrame, labels: DataFrame, training: Column, calibration: Column) -> DataFrame:
    """Per row of docs: doc_id, score (0 to 1) and predicted (1 from CUTOFF on).

    labels: doc_id and toxic; training and calibration: conditions on their doc_id that say what a label is used for.
    Nothing but the text enters a score; an empty or null text is scored like one of no known word. A document with
    both labels counts as toxic. Without documents of both labels to learn from, every score is 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = known.where(training).withColumn("draw", F.xxhash64("doc_id"))
    chosen = [drawn.where(F.col("toxic") == toxic).orderBy("draw").limit(SAMPLE) for toxic in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]).select("doc_id", "toxic"))  # at most 2 * SAMPLE rows
    rows = docs.select("doc_id", "text").join(sample, "doc_id").where(F.length("text") <= LONGEST).orderBy("doc_id").collect()
    if len({row["toxic"] for row in rows}) < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model = train([row["text"] for row in rows], [row["toxic"] for row in rows])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(ids: list, texts: list) -> dict[str, list]:
        model, words = shared.value, Words()
        found = [tokens(text, words) for text in texts]
        table = model.table(words)
        return {"doc_id": ids, "logit": [model.logit(numbers, table) for numbers, _ in found], "language": [language for _, language in found]}

    logits = stored(map_columns(docs.select("doc_id", "text"), "doc_id long, logit double, language string", compute))
    labelled = logits.join(known.where(calibration), "doc_id")
    binned = labelled.groupBy("language", F.round(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), "logit")), 2).alias("logit"), "toxic").agg(F.count("*").alias("count"))
    cuts = thresholds(binned.toPandas())  # at most 10,001 values for each of a few languages
    cut = F.lit(cuts[""])
    for language in sorted(cuts.keys() - {""}):
        cut = F.when(F.col("language") == language, cuts[language]).otherwise(cut)
    value = 1 / (1 + F.exp(cut - F.col("logit") - float(np.log(CUTOFF / (1 - CUTOFF)))))
    return logits.select("doc_id", value.alias("score")).withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))
