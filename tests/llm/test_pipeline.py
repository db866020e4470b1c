"""The corpus pipeline over rows with known faults."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from strata.session import run_folder
from tests.llm.conftest import documents, words


def test_each_decision_takes_effect(spark, rng):
    def text(n=150):
        return " ".join(words(rng, n, of=5_000)).replace("w", "wort")

    passage, leak, near = text(60), text(30), text(3_000)
    texts = [(1, f"{text()}\n{passage}"), (2, f"{text()}\n{passage}"), (3, near), (4, near.replace(near.split()[9], "wortx")),
             (5, f"{text()} {leak} {text()}"), (6, None), (7, "1234 !!"), (8, text())]
    root = run_folder(spark, "test-pipeline")
    documents(spark, texts).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(rows) == {1, 2, 3, 8}
    assert rows[2].n_tokens < 0.8 * rows[1].n_tokens
    assert all(np.size(r.ids) == r.n_tokens for r in rows.values())
