"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge with the smallest node it can reach.

    ``edges`` has two long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``.  Alternates two star contractions until the edges no
    longer change, which takes a number of steps that grows with the logarithm
    of the component size.  Every step aggregates before it joins, so a
    node with many edges costs no task more than its share.
    """
    larger_first = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(larger_first.where("a > b").distinct(), "edges")
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            break
        before = state
        edges = stored(_small_star(_large_star(edges)), "edges")
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.union(edges.select("b", "b").distinct())
