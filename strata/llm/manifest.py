"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of hash trees, one tree for each value of a column (a
language, say).  In order, every run of ``fanout`` nodes is hashed into the node
above it; the last run may be shorter.  The trees' roots are in turn the leaves
of one more tree, whose root stands for the whole dataset.  A row is proven by
the digests beside its way up (:func:`fold`), without any other row.

Trees grow by slot pivots.  One aggregation spreads the children of each parent
over columns, one for each slot.  Concatenating the columns of a run hashes it,
and leaving out a node's own column gives its siblings.  A pivot is as wide as a
few levels, so that few of them reach the root, and each shuffles a fraction of
the one before.  The siblings are then handed down along the same groups.

Everything runs as built-in DataFrame functions.  NULLs are values of their own
and come first, rows equal in the order are ordered by their digests, and an
empty table has no rows in its manifest and thus no root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import small, stored
from strata.operators.keys import assign_keys

# Slots of one pivot, at most (but at least one run).
SLOTS = 8


def row_digest(*columns: str) -> Column:
    """SHA-256 over the given columns, each written with its length, so that no two rows read alike."""
    def field(name):
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[field(name) for name in columns]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its way up."""
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest over all sibling digests of a leaf, from the lowest level up."""
    return F.sha2(F.array_join(F.transform(siblings, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _pivot(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """Put the node that stands ``height`` levels higher in place of those below it, which become ``children``.

    ``nodes`` has ``tree``, ``n`` (nodes of the tree on this level), ``at`` (from 0),
    ``digest`` and ``row``.  A tree whose root is reached earlier stops there.
    """
    width = fanout ** height
    groups = nodes.groupBy("tree", "n", F.expr(f"at DIV {width}").alias("at")).agg(*[
        F.first(F.when(F.col("at") % width == slot, F.struct("digest", "row")), ignorenulls=True).alias(f"slot{slot}")
        for slot in range(width)])
    climbed = reduce(Column.__add__, [(F.col("n") > fanout ** level).cast("int") for level in range(height)])
    groups = groups.select("*", climbed.alias("climbed"), *[
        F.col(f"slot{slot}.digest").alias(f"node0_{slot}") for slot in range(width)])

    def run(level, first):
        return [f"node{level}_{i}" for i in range(first, first + fanout)]
    for level in range(height):
        groups = groups.withColumns({
            f"node{level + 1}_{i}": F.when(F.col(f"node{level}_{i * fanout}").isNotNull(),
                                           F.sha2(F.concat_ws("", *run(level, i * fanout)), 256))
            for i in range(width // fanout ** (level + 1))})

    def siblings(level, i):
        beside, own = run(level, i - i % fanout), i % fanout
        return F.when(F.col("climbed") > level, F.struct(F.concat_ws("", F.lit(""), *beside[:own]).alias("before"),
                                                         F.concat_ws("", F.lit(""), *beside[own + 1:]).alias("after")))
    children = [F.when(F.col(f"slot{slot}").isNotNull(), F.struct(
        F.col(f"slot{slot}.row").alias("row"),
        F.array_compact(F.array(*[siblings(level, slot // fanout ** level) for level in range(height)])).alias("siblings")))
        for slot in range(width)]
    return groups.select(
        "tree", F.expr(f"(n + {width - 1}) DIV {width}").alias("n"), "at",
        F.coalesce(*[F.when(F.col("climbed") == level, F.col(f"node{level}_0")) for level in range(height + 1)]).alias("digest"),
        F.array_compact(F.array(*children)).alias("children"))


def _grow(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Pivot ``nodes`` until each tree has one node; returns the groups of every pivot, lowest first."""
    height = 1
    while fanout ** (height + 1) <= SLOTS:
        height += 1
    widest = nodes.agg(F.max("n")).first()[0] or 0
    pivots = []
    while not pivots or widest > 1:
        pivots.append(stored(_pivot(nodes, fanout, height), "manifest-nodes"))
        nodes = pivots[-1].select("tree", "n", "at", "digest", F.col("at").alias("row"))
        widest = -(-widest // fanout ** height)
    return pivots


def _hand_down(pivots: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree``, ``row`` and ``siblings`` of every leaf below ``tops`` (``tree``, ``at``, ``above``)."""
    leaves = None
    for groups in reversed(pivots):
        if leaves is not None:
            tops = leaves.select("tree", F.col("row").alias("at"), F.col("siblings").alias("above"))
        leaves = (groups.select("tree", "at", "children").join(tops, ["tree", "at"])
                  .select("tree", "above", F.explode("children").alias("child"))
                  .select("tree", "child.row", F.concat("child.siblings", "above").alias("siblings")))
    return leaves


def manifest(leaves: DataFrame, part: str, order: str, fanout: int = 2) -> DataFrame:
    """Prove each row of ``leaves``, which has its digest in ``leaf``.

    Rows with the same ``part`` form a tree, in ascending ``order``; trees are ordered
    by ``part``.  Returns each row as the struct ``row``, with ``siblings`` (for each
    level up to the root, the digests ``before`` and ``after`` the row's own node in its
    run), ``subroot`` (the root of its tree) and ``root``.
    """
    if fanout < 2:
        raise ValueError("a run needs at least two nodes")
    rows = leaves.select(F.struct(part).alias("part"), F.col(order).alias("order"), F.col("leaf").alias("digest"),
                         F.struct("*").alias("row"))
    placed = assign_keys(rows, [F.col("part").asc(), F.col("order").asc_nulls_first(), F.col("digest").asc()], "place")
    # A tree is named by the place of its first row.
    trees = small(stored(placed.groupBy("part").agg(F.min("place").alias("tree"), F.count("*").alias("n")), "manifest-trees"))
    nodes = placed.join(trees, "part").select("tree", "n", (F.col("place") - F.col("tree")).alias("at"), "digest", "row")
    pivots = _grow(nodes, fanout)

    subroots = assign_keys(pivots[-1].select("tree", "digest"), [F.col("tree").asc()], "place")
    upper = _grow(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("n"),
                                  (F.col("place") - 1).alias("at"), "digest", F.col("tree").alias("row")), fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    above = _hand_down(upper, upper[-1].select("tree", "at", nothing.alias("above")))
    tops = above.select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("siblings").alias("above"))
    root = upper[-1].select("digest").first()
    roots = small(stored(subroots.select("tree", F.col("digest").alias("subroot")), "manifest-roots"))
    return _hand_down(pivots, tops).join(roots, "tree").select(
        "row", "siblings", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"))
