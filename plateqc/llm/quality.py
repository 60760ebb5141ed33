"""Quality rules whose cutoffs come with a statistical guarantee.

Every document gets a few measures that grow with junk (symbols, capitals, repeated lines and phrases, odd word
lengths). Cutoffs on the measures are only used in a language if labelled good documents prove, by an exact binomial
bound, that together they reject at most a small share of good documents there. Everything is built-in Spark SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateqc.llm.text import let, stored, word_list

#: Cutoffs tried for each measure, from the loosest to the tightest; a document above the cutoff is rejected.
CUTOFFS = {
    "symbol_share": (1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.06),
    "capital_share": (0.8, 0.6, 0.45, 0.3, 0.2, 0.12),
    "duplicate_line_share": (0.8, 0.6, 0.45, 0.3, 0.2, 0.12),
    "repeat_share": (0.45, 0.35, 0.25, 0.18, 0.12),
    "word_length": (25.0, 18.0, 14.0, 11.0, 9.0),
}


#: Up to so many words, a window's hash gives its low bits to the position; 51 bits still tell windows apart.
SHORT = 1 << 12


def _repeated_words(words: Column, short: int = SHORT) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Sorted by 64-bit hash, equal windows stand together. In all but very long texts, hash and position share one
    number, which sorts faster; there, `short` limits the number of words.
    """
    none, greatest, low = F.lit(0).cast("long"), (1 << 63) - 1, short - 1

    def covered(windows: Column, same: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
        like = lambda windows, step: F.transform(F.filter(windows, lambda x, i: same(x, F.get(windows, i + step))), place)
        steps = lambda p: F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        total = lambda places: F.aggregate(let(F.sort_array(places), steps), none, lambda total, step: total + step)
        both = lambda s: let(like(s, 1), lambda first: F.when(F.size(first) > 0, total(F.array_union(first, like(s, -1)))).otherwise(none))
        return let(F.sort_array(windows), both)

    def count(words: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        windows = lambda form: F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: form(window(i), i.cast("long")))
        one = covered(windows(lambda x, i: x.bitwiseAND(greatest - low).bitwiseOR(i)), lambda x, y: x.bitwiseXOR(y) <= low, lambda x: x.bitwiseAND(low))
        two = covered(windows(lambda x, i: F.struct(x.alias("hash"), i.alias("at"))), lambda x, y: x["hash"] == y["hash"], lambda x: x["at"])
        return F.when(F.size(words) <= 3, none).when(F.size(words) <= short, one).otherwise(two)

    return let(words, count)


def measure(docs: DataFrame) -> dict[str, Column]:
    """Counts over the whole text, by name. A null text counts as one without words."""
    whole = F.coalesce(docs["text"], F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(whole, f"[^{kept}]+", "")).cast("long")
    worded = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lines = let(worded, lambda x: F.struct(F.size(x).cast("long").alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again")))
    words = let(word_list(docs["text"]), lambda x: F.struct(F.size(x).cast("long").alias("all"), _repeated_words(x).alias("again")))
    return {
        "words": words,
        "lines": lines,
        "word_chars": F.length(F.regexp_replace(whole, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": only("#*$%&|<>"),
        "capitals": only("A-Z"),
    }


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, stratum (language) and, in the struct measures, the counts and the shares that cutoffs
    apply to. Stored once, as both the cutoffs and the verdicts need it."""
    # As a generated row, the counts are computed once, however many columns use them.
    once = F.explode(F.array(F.struct(*(c.alias(n) for n, c in measure(docs).items()))))
    keep = ["doc_id", "text_hash", "stratum"]
    counts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(docs["lang"], F.lit("")).alias("stratum"), once.alias("counts"))
    m = counts["counts"]
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    n = m["words"]["all"]
    return stored(counts.select(*keep, F.struct(
        n.alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["again"].alias("n_dup_lines"), m["words"]["again"].alias("n_repeat_words"),
        share(m["n_symbols"], n).alias("symbol_share"), share(m["capitals"], m["word_chars"]).alias("capital_share"),
        share(m["lines"]["again"], m["lines"]["all"]).alias("duplicate_line_share"),
        share(m["words"]["again"], n).alias("repeat_share"), share(m["word_chars"], n).alias("word_length"),
    ).alias("measures")))


def _log_factorial(x: Column) -> Column:
    """ln x!, by Stirling's series ten steps further on; right to about 13 digits."""
    z = x + 11.0
    steps = x + 1.0
    for i in range(2, 11):
        steps = steps * (x + float(i))
    return (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * F.pow(z, F.lit(3.0))) + 1 / (1260 * F.pow(z, F.lit(5.0))) - F.ln(steps)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), for k below the mean; 1 from the mean on.

    Terms shrink from k downwards and are summed until what remains is below 1e-20 of the first.
    """
    k, n = k.cast("double"), n.cast("double")
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.least(k, F.ceil(10 * F.sqrt(n * p)) + 60).cast("long")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(s: Column, j: Column) -> Column:
        term = s["term"] * (k - j + 1) / (n - k + j) * ((1 - p) / p)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"))

    ratio = F.when(terms > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(terms, F.lit(1).cast("long"))), start, add)["total"]).otherwise(1.0)
    return F.when(k >= n * p, 1.0).otherwise(F.least(F.lit(1.0), first * ratio))


def _path() -> list[dict[str, float]]:
    """Sets of cutoffs, each a little tighter than the one before: one measure after the other, in the order of CUTOFFS."""
    at = {name: tried[0] for name, tried in CUTOFFS.items()}
    return [dict(at)] + [dict(at := at | {name: cutoff}) for name, tried in CUTOFFS.items() for cutoff in tried[1:]]


def _base_failed(m: Column) -> Column:
    """Fewer than 50 words, or over half of the words in repeated three-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def fit_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = 0.015, confidence: float = 0.95) -> DataFrame:
    """Per stratum (language), the cutoff of each measure; only strata with proven cutoffs are returned.

    With the given confidence over all strata together, the cutoffs reject at most the share `risk` of a stratum's good
    documents that pass the base rules. Whole sets of cutoffs are tested, from the loosest on; each rejects all that the
    one before does, so testing stops at the first that isn't proven and needs no correction for the number of sets. The
    strata share the error by Bonferroni. About 300 good labels prove a set that rejects none of them. Of the proven
    sets, the one that best tells bad documents from good ones is taken. labels: doc_id, quality (1 good); a document
    with both labels counts as bad.
    """
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    m, good, bad = F.col("measures"), F.col("quality") == 1, F.col("quality") == 0
    path = _path()
    over = [reduce(or_, (m[name] > cutoff for name, cutoff in cutoffs.items())) for cutoffs in path]
    rejected = [F.count_if(kind & o).alias(f"{name}_{i}") for i, o in enumerate(over) for name, kind in (("good", good), ("bad", bad))]
    counts = measures.where(~_base_failed(m)).join(quality, "doc_id").groupBy("stratum").agg(F.count_if(good).alias("n"), F.count_if(bad).alias("n_bad"), *rejected)
    tested = F.array(*(
        F.struct(F.lit(i).alias("step"), F.col(f"good_{i}").alias("good"), F.col(f"bad_{i}").alias("bad"), F.struct(*(F.lit(c).alias(name) for name, c in cutoffs.items())).alias("cutoffs"))
        for i, cutoffs in enumerate(path)
    ))
    level = (1 - confidence) / F.count("*").over(Window.partitionBy(F.lit(0)))
    proven = counts.where("n > 0").withColumn("level", level).select("stratum", "n", "n_bad", "level", F.inline(tested)).where(binomial_tail(F.col("good"), F.col("n"), risk) <= F.col("level"))
    told_apart = F.coalesce(F.try_divide("bad", "n_bad"), F.lit(0.0)) - F.col("good") / F.col("n")
    return proven.groupBy("stratum").agg(F.max_by("cutoffs", F.struct(told_apart, -F.col("step"))).alias("chosen")).select("stratum", "chosen.*")


def judge(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """doc_id, text_hash, the counts, base_failed and kept, for each row of measures.

    kept: not base_failed, and no measure above its stratum's cutoff. Null texts have no words and fail; documents in a
    stratum without cutoffs are held to the base rules alone. Repeated rows are judged alike.
    """
    joined = measures.join(cutoffs, "stratum", "left")
    m = joined["measures"]
    failed = _base_failed(m)
    over = F.lit(False)
    for name in CUTOFFS:
        over = over | F.coalesce(m[name] > joined[name], F.lit(False))
    counts = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return joined.select("doc_id", "text_hash", *counts, failed.alias("base_failed"), (~failed & ~over).alias("kept"))


def screen(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that the rules keep, with their columns as they are."""
    measures = measured(docs)
    kept = judge(measures, fit_cutoffs(measures, labels)).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    rows = docs.select(docs["doc_id"].alias("row_id"), F.xxhash64(docs["text"]).alias("row_hash"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    same = F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").select("row.*")
