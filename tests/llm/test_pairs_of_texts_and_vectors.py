"""Spelling variants, hard negatives and MinHash near duplicates against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plateqc.llm import hard_negatives, minhash, spelling

DOCS = "doc_id long, text string, component_id string, node string, part string, label string"


# spelling variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_acceptor_shares_endings_and_numbers_words():
    words = sorted(["", "a", "baking", "caking", "making", "makings", "éking"])
    acceptor = spelling.Acceptor(words)
    assert len(acceptor.arcs) < sum(map(len, words))
    for place, word in enumerate(words):
        state, number = acceptor.start, 0
        for letter in word:
            state, before = acceptor.arcs[state][letter]
            number += before
        assert acceptor.final[state] and number == place


def test_composition_accepts_exactly_the_pairs_at_one_edit():
    draw = random.Random(4)
    words = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(0, 5))) for _ in range(120)})
    acceptor = spelling.Acceptor(words)
    found = {(words[i], words[j]) for i, j in spelling.one_edit_pairs(acceptor, acceptor)}
    assert found == {(a, b) for a in words for b in words if len(a) <= len(b) and one_edit(a, b)}


def test_variants_equal_brute_force(spark):
    draw = random.Random(7)
    counts = Counter({"receive": 700, "recieve": 30, "receeve": 130, "aaaaaaa": 9, "aaaaaa": 60, "aaaaaaaa": 60, "x" * 3000: 6, "x" * 2999: 31, "short": 900, "seldom": 4})
    for _ in range(250):
        counts["".join(draw.choice("abü") for _ in range(draw.randint(6, 8)))] += draw.choice((5, 6, 30, 200))
    rows = spark.createDataFrame(list(counts.items()), "word string, times int")
    uses = rows.select(F.explode(F.array_repeat("word", F.col("times"))).alias("word"))
    got = spelling.variants(uses)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    wanted = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert {tuple(r) for r in got.collect()} == expected_variants(wanted)
    assert spelling.variants(uses.where("word is null")).count() == 0


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "Élan-ÉLAN x×y 9a\n", "c"), (2, None, "c"), (3, "", "c"), (4, " .", None)], "doc_id long, text string, word string")
    assert sorted(r.word for r in spelling.word_runs(docs).collect()) == sorted(["Élan", "Élan", "x×y", "a"])


# hard negatives


def expected_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    vectors = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows}
    out = set()
    for a in anchors & set(vectors):
        score = {i: sum(x * y for x, y in zip(v, vectors[a][1])) for i, (_, v) in vectors.items() if i != a and len(v) == len(vectors[a][1])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if vectors[i][0] == vectors[a][0]][:5]:
            window = [i for i in order if vectors[i][0] != vectors[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(window[:3], 1)}
    return out


@pytest.mark.parametrize("blocks", [(8192, 1024), (16, 5)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "VECTORS", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + 0.4 * draw.normal(size=6)).tolist(), int(i // 3 % 3)) for i in range(160)]
    rows += [(200 + i, rows[8][1], i % 3) for i in range(12)]  # copies: ties
    rows += [(300, [0.0] * 6, 1), (301, [900.5] * 6, 1), (302, [-3.0] * 6, 2), (303, [1.0, 2.0], 1), (304, [1.0, 1.5], 2), (305, [1.5, 2.0], 1)]
    unusable = [(400, None, 1), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (402, [float("nan")] * 6, 1), (403, rows[0][1], None), (None, rows[0][1], 1), (404, [], 1)]
    df = spark.createDataFrame([*rows, *rows[:9], *unusable], "vec_id long, embedding array<double>, label int")
    got = hard_negatives.mine(df.withColumns({"size": F.lit("x"), "part": F.lit("x"), "score": F.lit("x")}), F.col("vec_id") % 4 == 0)
    wanted = expected_negatives(rows, {i for i, *_ in rows if i % 4 == 0})
    assert len(wanted) > 100 and sorted(map(tuple, got.collect())) == sorted(wanted)
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 4 == 0).count() == 0


def test_windows_leave_out_no_vector_and_skip_some():
    draw = np.random.default_rng(5)
    vectors = np.floor(256 * hard_negatives.references(8)[:4].repeat(60, axis=0) + draw.normal(size=(240, 8)) * 12).astype(np.int64)
    block = hard_negatives.Block(np.arange(240), np.zeros(240), vectors)
    asked = vectors[::20]
    low, high = np.full(len(asked), 45000.0), np.full(len(asked), 60000.0)
    looked_at = np.zeros((len(asked), 240), bool)
    for anchors, part in block.stretches(asked, low, high):
        looked_at[anchors[:, None], np.arange(part.start, part.stop)] = True
    score = asked @ block.vectors.T
    assert looked_at[(score >= low[:, None]) & (score <= high[:, None])].all()
    assert looked_at.mean() < 0.5


# MinHash near duplicates


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    width = min(4, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def expected_components(docs: dict[int, str | None]) -> set[tuple]:
    sets = {i: shingle_set(t) for i, t in docs.items()}
    root = {i: i for i in docs}
    for a, b in combinations(sorted(docs), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {(i, len(sets[i]), root[i], root[i] == i) for i in docs}


def family(seed: int, size: int, words: int, changes: int) -> list[str]:
    """Texts that each differ from a common one in a few words."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(5000)}" for _ in range(words)]
    out = []
    for _ in range(size):
        text = list(base)
        for _ in range(draw.randint(0, changes)):
            text[draw.randrange(words)] = f"v{draw.randrange(10**6)}"
        out.append(" ".join(text))
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rows = [*family(1, 60, 80, 4), *family(2, 50, 120, 9), *family(3, 12, 9, 1), None, "", " \t", "one", "One", "one two", "a b c d", "a b c D", *family(4, 3, 30000, 900)]
    random.Random(1).shuffle(rows)
    return dict(enumerate(rows))


@pytest.mark.parametrize("sizes", [(8192, 4096), (7, 10)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, texts, sizes):
    """Small limits split buckets and groups, which changes no result."""
    monkeypatch.setattr(minhash, "BUCKET", sizes[0])
    monkeypatch.setattr(minhash, "BLOCK_SETS", sizes[1])
    monkeypatch.setattr(minhash, "SHARED", 2)
    rows = [(i, t, "x", "x", "x", "x") for i, t in texts.items()]
    got = minhash.near_duplicates(spark.createDataFrame([*rows, rows[3]], DOCS).repartition(5))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"] and got.count() == len(rows) + 1
    assert {tuple(r) for r in got.collect()} == expected_components(texts)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c d e", *"xxxx"), (5, "A b c d e", *"xxxx"), (None, "other words", *"xxxx"), (None, None, *"xxxx")]
    got = {tuple(r) for r in minhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(None, 2, 5, False), (5, 2, 5, True), (None, 1, None, False), (None, 0, None, False)}
    assert minhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_estimate_corrects_chance_and_rarely_misses():
    draw = np.random.default_rng(2)
    estimates = []
    for _ in range(60):
        common, left, right = (draw.integers(1, 1 << 63, n, np.uint64) for n in (800, 100, 100))
        one, other = (np.frombuffer(minhash.signature(minhash.minima(np.concatenate((common, own)))), np.uint64) for own in (left, right))
        estimates.append(float(minhash.estimated_similarity(minhash.equal_minima(one, other[None]))[0]))
    assert abs(np.mean(estimates) - 0.8) < 0.03 and min(estimates) > minhash.least_estimate(0.8) > 0.5
