"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import checkpoint_root


def _to_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour, itself included."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
    return _to_least(both, least).where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    tied = _to_least(edges, edges.groupBy("node").agg(F.min("root").alias("least")))
    pairs = F.inline(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root"))))
    return tied.select(pairs).where("node > root").distinct()


def connected(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has an edge: columns node and root, the smallest node reachable.

    Large-star and small-star steps alternate until the edges are stars around the roots, which takes
    about log(longest path) turns.  Each turn combines per node before its shuffles and is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).where("node > root")
    before = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())
        before = now
