"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample (``SAMPLE``); every vector is then put
into its leaf.  A query visits leaves best-bin-first: a priority queue holds
the nodes met so far, and the one whose centre has the largest inner product
with the query is opened next.  How many leaves to visit is calibrated:
exact neighbours of ``TRIALS`` queries are found by brute force over all
vectors, and visits are widened until the leaves reached hold the wanted share
of them.  Within visited leaves every vector is compared in double precision.

Equal vectors are stored once, with as many of their smallest ids as a result
can hold, so a common vector fills no leaf.  Leaves above ``LEAF_ROWS``
vectors are split over several tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

SAMPLE = 20_000
BRANCHES = 8
SAMPLED_PER_LEAF = 100
TRIALS = 200
RECALL = 0.97
LEAF_ROWS = 50_000


@dataclass
class Tree:
    """Centres of the nodes; a node without children is a leaf."""
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, vectors: np.ndarray, rng: np.random.Generator) -> int:
        """Add the node of ``vectors`` and all below it; returns its number."""
        node = len(self.centres)
        self.centres.append(vectors.mean(axis=0))
        self.children.append([])
        if len(vectors) > SAMPLED_PER_LEAF:
            label = _k_means(vectors, BRANCHES, rng)
            parts = [vectors[label == k] for k in np.unique(label)]
            if len(parts) > 1:
                self.children[node] = [self.grow(part, rng) for part in parts]
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every level."""
        leaf, waiting = np.zeros(len(vectors), dtype=np.int32), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            leaf[rows] = node
            if self.children[node] and len(rows):
                nearest = _nearest(vectors[rows], np.array([self.centres[c] for c in self.children[node]]))
                waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return leaf

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the most promising on."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-float(self.centres[child] @ query), child))

    @property
    def leaves(self) -> int:
        return sum(not below for below in self.children)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        label = _nearest(vectors, centres)
        centres = np.array([vectors[label == i].mean(axis=0) if (label == i).any() else centres[i]
                            for i in range(len(centres))])
    return _nearest(vectors, centres)


def _matrix(column) -> np.ndarray:
    """A column of equally long arrays as a matrix in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (``vec_id``, ``embedding``) rows that can be compared.

    Leaves out NULL ids, and vectors that are NULL, zero, hold a NULL or a
    number that is not finite, or differ in length from most others.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(finite & F.exists("embedding", lambda x: x != 0)))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common["n"] if common else 0)).distinct()


def _leaders(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query: largest score first, then smallest id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: list, k: int) -> pd.DataFrame:
    """Up to ``k`` candidates of each query among vectors that stand for lists of ids, without its own."""
    parts, step = [], max(1, 4_000_000 // max(len(vectors), 1))
    counts = np.array(list(map(len, ids)))
    flat, begin = np.concatenate(ids), np.concatenate([[0], np.cumsum(counts)])
    for at in range(0, len(queries), step):
        # einsum sums each product in the same order whatever the block, so equal vectors tie exactly.
        scores = queries[at:at + step] @ vectors.T
        keep = min(k + 1, len(vectors))
        edge = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1:keep]
        row, col = np.nonzero(scores >= edge - 1e-9 * np.abs(edge) - 1e-12)
        exact = np.einsum("ij,ij->i", queries[at + row], vectors[col])
        copies = counts[col]
        which = np.repeat(begin[col] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
        out = pd.DataFrame({"query_id": np.repeat(query_ids[at + row], copies), "vec_id": flat[which],
                            "score": np.repeat(exact, copies)})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"],
                                                                ascending=[True, False, True])
        parts.append(out.groupby("query_id").head(k))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors nearest to each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``.  Nearness is the
    inner product in double precision; ties go to the smaller ``vec_id``.  A query's
    own id is no candidate.  With ``k`` candidates or fewer, all are returned.
    Rows that ``usable_vectors`` leaves out take no part.
    """
    spark = vectors.sparkSession
    schema = "query_id bigint, vec_id bigint, score double"
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    points = stored(usable_vectors(vectors).withColumn("copy", F.row_number().over(copies))
                    .where(F.col("copy") <= k + 1)
                    .groupBy("embedding").agg(F.collect_list("vec_id").alias("ids")), "points")
    asked = stored(usable_vectors(queries).withColumnRenamed("vec_id", "query_id"), "ann-queries")
    total = points.count()
    if not total or asked.isEmpty():
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    by_hash = F.pmod(F.xxhash64("embedding"), F.lit(1_000_000))
    sample = points.where(by_hash < -(-1_000_000 * SAMPLE // total)).select("embedding").limit(2 * SAMPLE).toArrow()
    tree = Tree()
    tree.grow(_matrix(sample.column(0).combine_chunks()), np.random.default_rng(0))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches):
        for batch in batches:
            leaf = shared.value.leaf_of(_matrix(batch.column("embedding")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())],
                                             names=["embedding", "ids", "leaf"])
    kind = points.schema["embedding"].dataType.simpleString()
    placed = stored(points.mapInArrow(place, f"embedding {kind}, ids array<bigint>, leaf int"), "leaves")

    trials = asked.orderBy(F.xxhash64("query_id")).limit(TRIALS).toArrow()
    visits = _calibrated(placed, trials, tree, k, recall)
    sizes = {row["leaf"]: row["count"] for row in placed.groupBy("leaf").count().collect()}
    tasks = {leaf: -(-size // LEAF_ROWS) for leaf, size in sizes.items()}

    def spread(batches):
        for batch in batches:
            rows, bins, parts = [], [], []
            for i, query in enumerate(_matrix(batch.column("embedding"))):
                met = 0
                for visit, leaf in enumerate(shared.value.best_first(query)):
                    # One of the vectors met may be the query itself.
                    if visit >= visits and met > k:
                        break
                    met += sizes.get(leaf, 0)
                    for part in range(tasks.get(leaf, 0)):
                        rows.append(i)
                        bins.append(leaf)
                        parts.append(part)
            for at in range(0, len(rows), 10_000):
                some = slice(at, at + 10_000)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(rows[some])) for c in ("query_id", "embedding")),
                     pa.array(bins[some], pa.int32()), pa.array(parts[some], pa.int32())],
                    names=["query_id", "embedding", "leaf", "part"])

    def compare(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or members.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(np.stack(queries["embedding"]).astype(np.float64), queries["query_id"].to_numpy(),
                     np.stack(members["embedding"]).astype(np.float64), list(members["ids"]), k)

    split = F.create_map(*[F.lit(x) for item in tasks.items() for x in item])[F.col("leaf")]
    members = placed.withColumn("part", F.pmod(F.xxhash64("embedding"), split).cast("int"))
    visiting = asked.select("query_id", "embedding").mapInArrow(
        spread, f"query_id bigint, embedding {kind}, leaf int, part int")
    found = (visiting.groupBy("leaf", "part").cogroup(members.groupBy("leaf", "part"))
             .applyInPandas(compare, schema))
    return _leaders(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _calibrated(placed: DataFrame, trials: pa.Table, tree: Tree, k: int, recall: float) -> int:
    """How many leaves to visit so that the trial queries find ``recall`` of their exact neighbours."""
    queries, query_ids = _matrix(trials.column("embedding").combine_chunks()), trials.column("query_id").to_numpy()

    def brute(batches):
        for batch in batches:
            best = _best(queries, query_ids, _matrix(batch.column("embedding")), batch.column("ids").to_pylist(), k)
            leaf_of = {i: leaf for ids, leaf in zip(batch.column("ids").to_pylist(), batch.column("leaf").to_pylist())
                       for i in ids}
            yield pa.RecordBatch.from_arrays(
                [pa.array(best[c].to_numpy()) for c in ("query_id", "vec_id", "score")]
                + [pa.array([leaf_of[i] for i in best["vec_id"]], pa.int32())],
                names=["query_id", "vec_id", "score", "leaf"])

    exact = _leaders(placed.mapInArrow(brute, "query_id bigint, vec_id bigint, score double, leaf int"), k).collect()
    if not exact:
        return tree.leaves
    place = {int(i): {leaf: n for n, leaf in enumerate(tree.best_first(query))} for i, query in zip(query_ids, queries)}
    needed = sorted(place[row["query_id"]][row["leaf"]] + 1 for row in exact)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]
