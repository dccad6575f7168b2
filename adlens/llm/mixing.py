"""Mixing of sources to target weights, by budgets that flow down a tree.

The tree's levels are columns of the documents, such as domain, language and source.  Each node hands its
token budget to its children by weight.  A child that holds too few tokens takes what it can use, and its
shortage goes to its siblings first; only when a whole subtree is short does the rest reach the level above.
Each leaf then reads its documents in seeded random order, epoch after epoch, until its budget is spent.

All steps are DataFrame operations.  Texts are read once, to count their words; everything after that works
on ids and counts.  A leaf with a third of all documents is never sorted as a whole: token counts of ranges
of the random order show which range the budget ends in, and only that range is looked at row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_DOCUMENTS = 20_000  # documents of a leaf that are ordered together
SENT_LEAVES = 100_000  # leaves whose budgets are sent to every task; more are joined by a shuffle


def word_count(text: str) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(level: str, weights: dict[str, float]) -> Column:
    """The weight given to a node's value, else the level's smallest weight; 1 if it has none."""
    chosen = F.lit(float(min(weights.values(), default=1)))
    for value, weight in weights.items():
        chosen = F.when(F.col(level) == value, float(weight)).otherwise(chosen)
    return chosen


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divide each parent's `budget` among its nodes by `weight`, none above its `capacity`."""
    # Children fill up in the order of capacity over weight.  One is full if the budget still covers it
    # when all larger ones get as much for their weight.
    level = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight"))
    family = Window.partitionBy(*parent)
    smaller = family.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumn("level", level).withColumn("weight", F.when(F.col("level").isNull(), 0.0).otherwise(F.col("weight")))
    nodes = nodes.withColumn("usable", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0))
    left = F.sum("weight").over(family) - F.sum("weight").over(smaller)
    nodes = nodes.withColumn("full", (F.col("weight") > 0) & (F.sum("usable").over(smaller) + F.col("level") * left <= F.col("budget")))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("usable")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    part = F.when(F.col("full"), F.col("usable")).when(F.col("weight") > 0, F.least("usable", rest * F.col("weight") / open_weight)).otherwise(0.0)
    return nodes.withColumn("part", part).drop("budget", "level", "usable", "full").withColumnRenamed("part", "budget")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """Token budgets of the leaves; `leaves` has the levels and `tokens`.

    `budget` is a multiple of all tokens.  Adds `budget`, at most `max_epochs` times the leaf's tokens.
    """
    measures = [(F.sum("tokens") * max_epochs).cast("double").alias("capacity"), F.sum("tokens").alias("tokens")]
    for depth, level in enumerate(levels, 1):
        nodes = leaves.groupBy(*levels[:depth]).agg(*measures).withColumn("weight", _weight(level, weights.get(level, {})))
        if depth == 1:
            nodes = nodes.withColumn("budget", F.sum("tokens").over(Window.partitionBy()) * float(budget))
        else:
            above = F.struct(*levels[: depth - 1])
            nodes = nodes.withColumn("above", above).join(budgets.select(above.alias("above"), "budget"), "above").drop("above")
        budgets = _share_out(nodes.drop("tokens"), levels[: depth - 1])
    return budgets.select(F.struct(*levels).alias("leaf"), "budget")


def mix_sources(
    documents: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float = 0.5, max_epochs: int = 4, seed: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How often to read each document so that the corpus meets the weights.

    Returns the documents to read: id, the levels, n_tokens and copies, the number of epochs that include
    it.  A leaf's last epoch ends after the document that brings it nearest to its budget.  A value without
    a weight, NULL included, has the smallest weight of its level.  Texts without words cost nothing; a leaf
    of only such texts, or of weight 0, is not read.  Repeated rows count and are chosen one by one.  An
    empty table gives no rows.
    """
    counted = documents.select(F.col(doc_id).alias("id"), *levels, word_count(text).alias("n_tokens")).checkpoint()
    leaves = counted.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents"))
    sent = F.broadcast if leaves.count() <= SENT_LEAVES else lambda table: table
    sizes = leaves.select(F.struct(*levels).alias("leaf"), "tokens", "documents")
    plans = sizes.join(leaf_budgets(leaves, levels, weights, budget, max_epochs), "leaf").where("budget > 0")
    plans = plans.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens")).cast("int"))
    plans = plans.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))

    # The random place of a document in the epoch that its leaf does not finish, and the range it falls in.
    place = F.pmod(F.xxhash64(F.lit(seed), "epochs", "id"), F.lit(1 << 40))
    ranges = F.ceil(F.col("documents") / RANGE_DOCUMENTS)
    dealt = counted.withColumn("leaf", F.struct(*levels)).join(sent(plans), "leaf").withColumn("place", place)
    dealt = dealt.withColumn("range", F.floor(F.col("place") / (1 << 40) * ranges)).select("id", "leaf", "n_tokens", "epochs", "rest", "place", "range")

    order = Window.partitionBy("leaf").orderBy("range")
    totals = dealt.groupBy("leaf", "range").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("limit"))
    totals = totals.withColumn("until", F.sum("tokens").over(order))
    ends = totals.where("until > limit").groupBy("leaf").agg(F.min(F.struct("range", (F.col("until") - F.col("tokens")).alias("before"))).alias("end"))

    dealt = dealt.join(sent(ends), "leaf", "left")
    whole = dealt.where("end IS NULL OR range < end.range").withColumn("more", F.lit(1))
    last = dealt.where("range = end.range")
    running = F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = last.withColumn("more", (F.col("end.before") + running - F.col("n_tokens") / 2 <= F.col("rest")).cast("int"))
    after = dealt.where("range > end.range").withColumn("more", F.lit(0))
    chosen = whole.unionByName(last).unionByName(after).withColumn("copies", F.col("epochs") + F.col("more")).where("copies > 0")
    return chosen.select(F.col("id").alias(doc_id), "leaf.*", "n_tokens", "copies")
