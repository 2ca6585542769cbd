"""Mixing sources to target weights by budgets in a tree.

Sources stand in a tree, such as domain, language and source.  The token budget
flows from the root down: the children of a node share its budget by weight, and
none gets more than it has.  What one cannot use goes to its siblings; only what
they cannot use either is left for their parent's siblings.  This follows from
filling each family up to what each subtree holds.

A leaf then takes tokens from a sequence of epochs, each of them all its
documents in a seeded order of its own: whole epochs first, then the beginning
of the next.  Where that beginning ends is found from sums over slices of the
hash range, so no leaf is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reglens.llm.lineage import materialise

SLICES = 4_096
MOST_LEAVES_SENT = 50_000


def fill(budget: float, weights: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Divide ``budget`` by ``weights`` with at most ``most`` for each; what one cannot take the others share."""
    shares, free = np.zeros(len(weights)), most > 0
    left = min(budget, float(most.sum()))
    while left > 1e-9 * max(1.0, budget) and free.any():
        weight = np.where(free, weights, 0.0)
        weight = weight if weight.sum() > 0 else free.astype(float)
        offered = shares + left * weight / weight.sum()
        shares = np.minimum(offered, most)
        left = float((offered - shares).sum())
        free &= shares < most
    return shares


def _filler(weights: dict[tuple, float], path: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that divides the budget of a family, the nodes at the end of ``path``, among its members."""
    def fill_family(family: pd.DataFrame) -> pd.DataFrame:
        keys = [tuple(None if pd.isna(v) else v for v in row) for row in family[path].itertuples(index=False, name=None)]
        given = np.array([weights.get(key, 1.0) for key in keys])
        return family.assign(budget=fill(float(family["budget"].iloc[0]), given, family["most"].to_numpy(float)))

    return fill_family


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], total: Column) -> DataFrame:
    """Add ``budget`` to each leaf of the tree; ``leaves`` has the ``levels`` and ``most``, the tokens it can give.

    ``weights`` has a weight among its siblings for the path of a node, else 1.
    """
    budgets = leaves.agg(total.cast("double").alias("budget"))
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("most").cast("double").alias("most"))
        if depth == 1:
            nodes = nodes.crossJoin(F.broadcast(budgets))
        else:
            up = budgets.select(*(F.col(c).alias(f"_{c}") for c in path[:-1]), "budget")
            same = [nodes[c].eqNullSafe(up[f"_{c}"]) for c in path[:-1]]
            nodes = nodes.join(up, same).drop(*(f"_{c}" for c in path[:-1]))
        budgets = nodes.groupBy(*path[:-1]).applyInPandas(_filler(weights, path), nodes.schema)
    return budgets


def mix(docs: DataFrame, levels: list[str], weights: dict[tuple, float], share: float = 1.0, epochs: int = 1,
        seed: int = 0, doc_id: str = "doc_id", text: str = "text", tokens: str | None = None) -> DataFrame:
    """Add ``copies``: how often each document is taken, 0 for those left out.

    The budget is ``share`` of all tokens.  The column ``tokens`` has their number in
    each document, null counting as none; without it, words count.  No document is taken more than ``epochs`` times.  A leaf
    gives its budget to within one document.  Null levels are a branch of their
    own; null texts and texts without words have no tokens and are taken with the
    beginning that they fall in; repeated rows are taken alike.
    """
    leaf = F.struct(*(F.col(c) for c in levels))
    draw = F.xxhash64(F.col(doc_id), F.xxhash64(text))
    rows = docs.withColumns({"_leaf": leaf, "_draw": draw})
    size = F.col(tokens) if tokens else F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    counted = materialise(rows.select("_leaf", "_draw", F.coalesce(size.cast("long"), F.lit(0)).alias("n")))
    held = counted.groupBy("_leaf").agg(F.sum("n").alias("held"))
    leaves = held.select("_leaf.*", "held", (F.col("held") * epochs).alias("most"))
    budgets = leaf_budgets(leaves, levels, weights, F.sum("held") * share).select(leaf.alias("_leaf"), "budget")
    known = lambda a, b: a["_leaf"].eqNullSafe(b["_leaf"])
    whole = F.when(F.col("held") > 0, F.floor(F.col("budget") / F.col("held") + 1e-9)).otherwise(0)
    plan = materialise(held.join(budgets, known(held, budgets)).select(
        held["_leaf"], whole.alias("_whole"), (F.col("budget") - whole * F.col("held")).alias("rest")))
    place = F.xxhash64(F.lit(seed), F.col("_whole"), F.col("_draw"))
    cut = F.shiftright(place, 52) + SLICES // 2
    placed = counted.join(_sent(plan), known(counted, plan)).select(
        counted["_leaf"], "rest", "n", place.alias("place"), cut.alias("slice"))
    slices = placed.groupBy("_leaf", "slice", "rest").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy("_leaf").orderBy("slice")) - F.col("n")
    last = slices.withColumn("before", before).where("before < rest").groupBy("_leaf").agg(
        F.max_by(F.struct("slice", "before"), "slice").alias("last"))
    # The order inside the slice in which the budget runs out settles the last document.
    last = last.select(F.col("_leaf").alias("_l"), "last.*").withColumnRenamed("slice", "_slice")
    inside = placed.join(_sent(last), placed["_leaf"].eqNullSafe(last["_l"]) & (placed["slice"] == last["_slice"]))
    so_far = F.sum("n").over(Window.partitionBy("_leaf").orderBy("place")) - F.col("n") + F.col("before")
    ends = inside.withColumn("so_far", so_far).where("so_far < rest").groupBy("_leaf").agg(F.max("place").alias("_end"))
    plan = materialise(plan.join(ends, known(plan, ends), "left").select(plan["_leaf"], "_whole", "_end"))
    copies = F.col("_whole") + F.coalesce((place <= F.col("_end")).cast("long"), F.lit(0))
    return rows.join(_sent(plan), known(rows, plan)).select(
        *(rows[c] for c in docs.columns if c != "copies"), copies.cast("int").alias("copies"))


def _sent(leaves: DataFrame) -> DataFrame:
    """Leaves for a join: sent to every task if they are few, which is checked, else shuffled."""
    return F.broadcast(leaves) if leaves.limit(MOST_LEAVES_SENT + 1).count() <= MOST_LEAVES_SENT else leaves
