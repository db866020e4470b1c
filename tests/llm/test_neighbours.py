"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm import neighbours

VECTORS = "vec_id long, embedding array<float>"


def brute(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    table = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    out = {}
    for q in queries:
        scores = np.einsum("ij,j->i", table, table[ids == q][0])
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), scores[i]) for i in order]
    return out


@pytest.mark.parametrize("leaf_rows", [50_000, 30])
def test_recall(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(neighbours, "SAMPLED_PER_LEAF", 40)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", leaf_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    rows = [(i, [float(x) for x in np.float32(centres[i % 20] + rng.normal(size=16))]) for i in range(1_500)]
    rows += [(i, rows[0][1]) for i in range(2_000, 2_100)]  # a common vector
    vectors = spark.createDataFrame(rows, VECTORS)
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = brute(rows, [i for i, _ in rows if i % 20 == 0], 20)
    assert set(found) == set(exact) and all(len(x) == 20 for x in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) for q in exact)
    assert hits >= 0.93 * 20 * len(exact)
    assert [i for i, _ in found[0]] == list(range(2_000, 2_020))
    assert all(np.allclose([s for _, s in found[q]], sorted((s for _, s in found[q]), reverse=True)) for q in found)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (20, [0.0, 2.0])]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [
        (0, 1, 2, 1.0), (0, 2, 1, 0.5), (0, 3, 20, 0.0), (20, 1, 1, 1.0), (20, 2, 0, 0.0), (20, 3, 2, 0.0)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
