"""Mixing a corpus to target weights over a tree of levels such as domain, language, source.

The token budget is handed down the tree by weight.  A child that has fewer tokens than its
share gives the rest to its siblings, and only what a whole branch can't supply goes back up,
because a branch never gets more than all its leaves hold.  Each leaf then supplies its
documents in a seeded random order until its budget is met, in as many epochs as needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.components import stored
from cadence.operators.joins import bounded_broadcast

SLICES = 1024  # of each leaf's random order; only the slice in which a budget ends is sorted
MADE = ("epoch", "tokens")


def _share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Divide ``budget`` among siblings by ``weight``, none above ``supply``.

    Siblings in order of supply per weight: those before the turning point give all they have,
    the others share the rest by weight.
    """
    need = F.col("supply") / F.col("weight")
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    before = siblings.orderBy("ratio", "node").rowsBetween(Window.unboundedPreceding, -1)
    after = siblings.orderBy("ratio", "node").rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (nodes.withColumn("ratio", need).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level"))).over(siblings))
            .withColumn("budget", F.when(F.col("level").isNull(), F.col("supply"))
                        .otherwise(F.least("supply", F.col("weight") * F.col("level"))))
            .drop("ratio", "level"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float,
                 weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Budgets for the leaves of a tree: ``levels`` and ``supply`` in, the same and ``budget`` out.

    ``weights[level][value]`` is a node's weight among its siblings, 1 if not named.
    """
    out = None
    for depth, level in enumerate(levels, 1):
        above, path = list(levels[:depth - 1]), list(levels[:depth])
        given = weights.get(level, {})
        if any(w <= 0 for w in given.values()):
            raise ValueError("weights must be above 0")
        weight = F.lit(1.0)
        for value, w in given.items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = leaves.groupBy(*path).agg(F.sum("supply").cast("double").alias("supply"))
        nodes = nodes.withColumn("weight", weight).withColumn("node", F.col(level))
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if out is None else nodes.join(out, above)
        out = _share_out(nodes, above).select(*path, "budget")
    return out


def mix_to_weights(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
                   tokens: Column, share: float = 0.5, epochs: int = 1, seed: int = 5) -> DataFrame:
    """Select documents so that tokens follow target weights over a tree of levels.

    ``levels`` maps level names to expressions, outermost first; ``tokens`` is a document's length.
    The budget is ``share`` of all tokens, and no document is used more than ``epochs`` times.
    Returns the selected rows of ``docs`` with ``epoch`` (from 0) and ``tokens`` (columns of these
    names are replaced); the document in which a leaf's budget ends is included
    if more than half of it fits.  Null levels
    form a branch named ''.  Documents without tokens are never needed, so they are left out.
    """
    spark = docs.sparkSession
    names = [f"_level{i}" for i in range(len(levels))]
    kept = docs.drop(*MADE)
    marked = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"), tokens.cast("long").alias("tokens"),
        *[F.coalesce(e.cast("string"), F.lit("")).alias(n) for n, e in zip(names, levels.values())],
        F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in kept.columns]).alias("key")).where("tokens > 0")
    marked = marked.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))) if epochs > 1 else marked.withColumn("epoch", F.lit(0))
    marked = marked.withColumn("key", F.xxhash64("key", "epoch"))
    marked = marked.withColumn("slice", F.col("epoch") * SLICES + F.pmod(F.col("key"), F.lit(SLICES)))
    slices = stored(marked.groupBy(*names, "slice").agg(F.sum("tokens").alias("held")), spark, "slices")
    supply = slices.groupBy(*names).agg(F.sum("held").alias("supply"))
    total = (slices.agg(F.sum("held")).first()[0] or 0) / epochs
    budgets = leaf_budgets(supply, names, total * share,
                           {n: weights.get(level, {}) for n, level in zip(names, levels)})
    order = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = (slices.withColumn("before", F.coalesce(F.sum("held").over(order), F.lit(0))).join(budgets, names)
            .withColumn("room", F.col("budget") - F.col("before")).where("room > 0.5")
            .select(*names, "slice", F.when(F.col("held") > F.col("room"), F.col("room")).alias("room")))
    plan = stored(plan, spark, "mix-plan")
    chosen = marked.join(bounded_broadcast(plan), [*names, "slice"])
    whole = chosen.where("room is null").select("row.*", "epoch", "tokens")
    inside = Window.partitionBy(*names, "slice").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    last = (chosen.where("room is not null").withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .where(F.col("before") + F.col("tokens") / 2 <= F.col("room")).select("row.*", "epoch", "tokens"))
    return whole.unionByName(last)
