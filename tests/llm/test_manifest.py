"""Merkle manifests against trees built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm.manifest import fold, manifest, proof_digest, row_digest
from tests.llm.conftest import documents

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes, fanout):
    """The root above ``nodes`` and, for each, the digests beside its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % fanout
            beside[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + fanout])))
            at[leaf] = i // fanout
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], beside


def expected(rows, fanout):
    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[f] for f in FIELDS)))
    parts = {}
    for row in rows:
        parts.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row)))
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [climb([x[2] for x in sorted(parts[lang])], fanout) for lang in order]
    root, above = climb([tree[0] for tree in trees], fanout)
    return sorted((x[2], "".join(a + b for a, b in beside + above[i]), trees[i][0], root)
                  for i, lang in enumerate(order) for x, beside in zip(sorted(parts[lang]), trees[i][1]))


@pytest.mark.parametrize("fanout", [2, 3, 9])
def test_equals_trees_built_level_by_level(spark, fanout):
    # Made up: one language with most rows, one with a single row, NULLs, a repeated row and a clashing column.
    texts = [(i, f"téxt {i % 40}") for i in range(101)] + [(7, "again"), (7, "again"), (None, None), (200, "")]
    lang = F.when(F.col("doc_id") == 3, "zz").when(F.col("doc_id") % 10 == 1, None).when(F.col("doc_id") % 5 == 2, "É").otherwise("en")
    docs = documents(spark, texts, extra="leaf0 row tree").withColumn("lang", lang)
    found = manifest(docs.withColumn("leaf", row_digest(*FIELDS)), "lang", "doc_id", fanout)
    proofs = found.select("row.leaf", F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), ""),
                          "subroot", "root")
    assert sorted(map(tuple, proofs.collect())) == expected(docs.collect(), fanout)
    assert found.where(fold(F.col("row.leaf"), F.col("siblings")) != F.col("root")).count() == 0


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = documents(spark, [(i, "a") for i in range(20)]).withColumn("leaf", row_digest(*FIELDS))
    found = manifest(docs, "lang", "doc_id").withColumn("folded", fold(F.sha2(F.lit("other"), 256), F.col("siblings")))
    assert found.where("folded = root").count() == 0


def test_single_row_and_empty_table(spark):
    docs = documents(spark, [(1, "a")]).withColumn("leaf", row_digest(*FIELDS))
    row = manifest(docs, "lang", "doc_id").withColumn("proof", proof_digest(F.col("siblings"))).first()
    assert row.root == row.subroot == row.row.leaf and row.siblings == [] and row.proof == digest("")
    assert manifest(docs.limit(0), "lang", "doc_id").count() == 0
