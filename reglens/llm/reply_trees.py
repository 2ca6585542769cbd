"""Reply trees as training conversations.

Messages that answer each other form trees.  Every path from a first message to
one without an answer is a possible conversation; the paths of a tree are ranked
by the sum of their messages' scores, and the best become one formatted text
each.  Paths are followed by self-joins that double the distance each time, so a
thread of a thousand replies takes ten of them.

A formatted conversation is a row of turns::

    <|role|>
    text<|end|>

Control strings inside a text or role, also those of other common templates, get
a backslash after their first character (and one more if they have some
already), which :func:`unescape` takes out again.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reglens.llm.lineage import materialise

#: What follows the first character of a control string: <| |> <s> </s> [INST] [/INST].
OPENS, REST = r"([<|\[])", r"(?=\||>|/?s>|/?INST\])"
END = "<|end|>\n"
HEADER = r"(?s)^<\|(.*?)\|>\n"


def escape(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, OPENS + r"(\\*)" + REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, OPENS + r"(\\*)\\" + REST, "$1$2")


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """``tree``, ``leaf``, ``node`` and ``distance`` from the leaf, for the ``paths`` best paths of each tree.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` and
    ``score``.  A message whose parent is missing begins a path; a null score
    counts as zero; equal sums go by the smaller leaf.  Messages without a tree
    or a node, and those that answer each other in a circle, are on no path.
    """
    nodes = materialise(messages.where(F.col("tree").isNotNull() & F.col("node").isNotNull()).select(
        "tree", "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    ).dropDuplicates(["tree", "node"]))
    known = nodes.select("tree", F.col("node").alias("parent"), F.col("node").alias("up"))
    step = nodes.join(known, ["tree", "parent"], "left").select("tree", "node", "up", F.col("score").alias("total"))
    leaves = nodes.select("tree", "node").join(
        nodes.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    steps, longest = [materialise(step)], nodes.count()
    while 2 ** (len(steps) - 1) < longest and not steps[-1].where(F.col("up").isNotNull()).isEmpty():
        next_step = steps[-1].select("tree", F.col("node").alias("via"), F.col("up").alias("far"),
                                     F.col("total").alias("more"))
        # Those that have reached the first message stay as they are.
        going = steps[-1].where(F.col("up").isNotNull()).withColumnRenamed("up", "via")
        gone = going.join(next_step, ["tree", "via"]).select(
            "tree", "node", F.col("far").alias("up"), (F.col("total") + F.col("more")).alias("total"))
        steps.append(materialise(gone.unionByName(steps[-1].where(F.col("up").isNull()))))
    order = Window.partitionBy("tree").orderBy(F.desc("total"), "node")
    chosen = steps[-1].where(F.col("up").isNull()).join(leaves, ["tree", "node"], "left_semi").withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= paths)
    found = chosen.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance"))
    for k, step in enumerate(steps[:-1]):
        jumped = found.join(step.where(F.col("up").isNotNull()).select("tree", "node", "up"), ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("distance") + 2 ** k).alias("distance"))
        found = materialise(found.unionByName(jumped))
    return found


def format_best_paths(messages: DataFrame, paths: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each of the best paths: ``tree``, ``leaf``, ``formatted`` and ``loss``.

    ``messages`` has ``role`` and ``text`` beside the columns of
    :func:`best_paths`; null ones count as empty.  ``loss`` lists where the texts
    of ``learned_role`` stand in ``formatted``: ``start`` (from 0) and ``length``
    in code points.
    """
    spoken = messages.dropDuplicates(["tree", "node"]).select(
        "tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = best_paths(messages, paths).join(spoken, ["tree", "node"]).withColumns({
        "head": F.concat(F.lit("<|"), escape("role"), F.lit("|>\n")), "body": escape("text")}).withColumn(
        "piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("distance")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.length("piece").cast("long")).over(before) - F.length("piece") + F.length("head")
    span = F.when(F.col("role") == learned_role, F.struct(start.alias("start"), F.length("body").alias("length")))
    rows = turns.withColumn("span", span).select("tree", "leaf", (-F.col("distance")).alias("at"), "piece", "span")
    return rows.groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("turns"),
        F.sort_array(F.collect_list("span")).alias("loss")).select(
        "tree", "leaf", F.concat_ws("", F.col("turns.piece")).alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.regexp_extract(piece, HEADER, 1)).alias("role"),
        unescape(F.regexp_replace(piece, HEADER, "")).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    return F.concat_ws("", F.transform(loss, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"]))))
