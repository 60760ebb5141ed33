"""Mixing sources to target weights, by budgets passed down a tree of domain, language and source.

The token budget is split among domains by weight, then among each domain's languages, then among each language's
sources. A branch that has too few tokens is filled up, and what it leaves goes to its siblings by their weights;
only a branch that is full as a whole passes a shortage on to its parent's siblings. A source with a budget of more
than all its tokens is repeated: whole epochs first, then the first words of a seeded order of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateqc.llm.text import WHITE_SPACE, stored, word_list

TREE = ("domain", "lang", "source")

#: Up to so many sources their plan is broadcast; more are joined by shuffle.
BROADCAST_LEAVES = 50_000

#: Documents of a source are counted in 2**SLICE_BITS slices of the seeded order before one slice is sorted.
SLICE_BITS = 14


def share_out(nodes: DataFrame, parents: list[str], budget: Column) -> DataFrame:
    """nodes (capacity, weight) with `share`: their parent's budget split by weight, none above its capacity.

    Nodes fill up in order of capacity for weight. The first one that does not fill up sets the level for all that
    follow. Without any that doesn't, each node gets its capacity.
    """
    siblings = Window.partitionBy(*(parents or [F.lit(0)]))
    filled = siblings.orderBy(F.col("capacity") / F.col("weight"), *TREE[: len(parents) + 1])
    before = F.coalesce(F.sum("capacity").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = nodes.withColumn("budget", budget).withColumn("level", (F.col("budget") - before) / weight_left)
    full = F.col("capacity") <= F.col("weight") * F.col("level")
    common = F.max(F.when(~full, F.col("level"))).over(siblings)
    return levels.withColumn("common", common).withColumn("share", F.when(full, F.col("capacity")).otherwise(F.col("weight") * F.col("common"))).drop("budget", "level", "common")


def plan(leaves: DataFrame, weights: dict[str, dict[str, float]], budget_share: float, max_epochs: int) -> DataFrame:
    """leaves (domain, lang, source, tokens) with `target`, the tokens to take from each.

    weights: for each level of the tree, the weight of a name, 1 if not listed. budget_share: tokens to take in all,
    as a share of those there are. No source gives more than max_epochs times its tokens.
    """

    def weigh(level: str) -> Column:
        out = F.lit(1.0)
        for name, weight in weights.get(level, {}).items():
            out = F.when(F.col(level) == name, float(weight)).otherwise(out)
        return out

    out = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    total = leaves.agg((F.sum("tokens") * budget_share).alias("budget"))
    budgets = out.groupBy("domain").agg(F.sum("capacity").alias("capacity")).join(F.broadcast(total), F.lit(True))
    above = share_out(budgets.withColumn("weight", weigh("domain")), [], F.col("budget"))
    for depth in (2, 3):
        parents, keys = list(TREE[: depth - 1]), list(TREE[:depth])
        nodes = out.groupBy(*keys).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
        nodes = nodes.join(above.select(*parents, F.col("share").alias("given")), parents).withColumn("weight", weigh(keys[-1]))
        above = share_out(nodes, parents, F.col("given"))
    return above.select(*TREE, "tokens", F.col("share").alias("target"))


def mix(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]], budget_share: float = 1.0, max_epochs: int = 2, seed: int = 42) -> DataFrame:
    """doc_id, domain, lang, source, n_tokens (words), copies: how often each document is taken whole, and part_words: how
    many of its first words are taken once more.

    What whole epochs leave of a source's target is taken from the start of the seeded order, up to the very word, so
    the last document there is cut. Rows with the same id are cut in proportion. Null names form a group of
    their own; a null text has no words and is taken as often as whole epochs are; repeated rows are taken alike.
    """
    name = lambda c: F.coalesce(c, F.lit("")).alias
    sized = stored(docs.select("doc_id", name(domain)("domain"), name(F.col("lang"))("lang"), name(F.col("source"))("source"), F.size(word_list(F.col("text"))).cast("long").alias("n_tokens")))
    leaves = sized.groupBy(*TREE).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    words = F.round("target").cast("long")
    planned = stored(plan(leaves, weights, budget_share, max_epochs).select(*TREE, F.floor(words / F.col("tokens")).alias("epochs"), (words % F.col("tokens")).alias("rest")))
    few = planned.count() <= BROADCAST_LEAVES
    small = F.broadcast if few else lambda rows: rows

    order = F.call_function("shiftrightunsigned", F.xxhash64("doc_id", F.lit(seed), "epochs"), F.lit(1))
    ordered = sized.join(small(planned), list(TREE), "left").withColumn("place", order).withColumn("slice", F.call_function("shiftright", "place", F.lit(63 - SLICE_BITS)))
    running = Window.partitionBy(*TREE).orderBy("slice")
    slices = ordered.groupBy(*TREE, "slice", "rest").agg(F.sum("n_tokens").alias("tokens")).withColumn("until", F.sum("tokens").over(running))
    # The slice in which the target is passed; those before it are taken whole.
    passed = slices.where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("tokens") <= F.col("rest"))).groupBy(*TREE).agg(F.min("slice").alias("slice"), F.min(F.col("rest") - F.col("until") + F.col("tokens")).alias("room"))
    passed = stored(passed)
    inside = ordered.join(small(passed), [*TREE, "slice"])
    source = Window.partitionBy(*TREE)
    inside = inside.withColumn("within", F.sum("n_tokens").over(source.orderBy("place"))).withColumn("same_place", F.sum("n_tokens").over(Window.partitionBy(*TREE, "place")))
    last = F.struct(F.col("place").alias("last_place"), (F.col("room") - F.col("within") + F.col("same_place")).alias("last_words"), "same_place")
    ends = inside.where("within > room").groupBy(*TREE).agg(F.min(last).alias("last")).select(*TREE, "last.*")
    copies = F.coalesce("epochs", F.lit(0)) + F.when(F.col("place") < F.col("last_place"), 1).otherwise(0)
    part = F.when(F.col("place") == F.col("last_place"), F.expr("n_tokens * last_words div same_place")).otherwise(0)
    return ordered.join(small(ends), list(TREE), "left").select("doc_id", *TREE, "n_tokens", copies.cast("int").alias("copies"), part.alias("part_words"))


def mixed(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]], budget_share: float = 1.0, max_epochs: int = 2, seed: int = 42) -> DataFrame:
    """docs with each row repeated as often as mix() takes it, left out where it doesn't, and cut where it takes a part."""
    keys = ["doc_id", *TREE, "n_tokens"]  # rows that agree in these are taken alike
    taken = mix(docs, domain, weights, budget_share, max_epochs, seed).where("copies > 0 or part_words > 0").groupBy(*keys).agg(F.max("copies").alias("copies"), F.max("part_words").alias("part_words"))
    taken = taken.select(*(F.col(k).alias(f"taken_{k}") for k in keys), "copies", "part_words")
    name = lambda c: F.coalesce(c, F.lit(""))
    values = (docs["doc_id"], name(domain), name(docs["lang"]), name(docs["source"]), F.size(word_list(docs["text"])).cast("long"))
    rows = docs.select(*(v.alias(f"row_{k}") for k, v in zip(keys, values, strict=True)), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    same = F.lit(True)
    for k in keys:
        same &= F.col(f"row_{k}").eqNullSafe(F.col(f"taken_{k}"))
    times = F.col("copies") + F.when(F.col("part_words") > 0, 1).otherwise(0)
    repeated = rows.join(taken, same).select("row", "copies", "part_words", F.explode(F.sequence(F.lit(1), times)).alias("time"))
    # Each piece is a word with the white space before it.
    pieces = F.split("row.text", f"(?<={WHITE_SPACE[:-1].replace('[', '[^')})(?={WHITE_SPACE[:-1]})")
    start = F.array_join(F.slice(pieces, F.lit(1), F.col("part_words").cast("int")), "")
    text = F.when(F.col("time") > F.col("copies"), start).otherwise(F.col("row.text"))
    return repeated.select(F.col("row").withField("text", text).alias("row")).select("row.*")
