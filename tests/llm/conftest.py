"""Small document rows shared by the corpus operator tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=""):
    """A documents table with the given (doc_id, text) rows and clashing extra columns on request."""
    rows = [(i, text, "en", "src", None if text is None else len(text)) for i, text in texts]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name in extra.split():
        df = df.selectExpr("*", f"'x' AS `{name}`")
    return df


@pytest.fixture
def rng():
    return random.Random(5)


def words(rng, n, of=400):
    return [f"w{rng.randrange(of)}" for _ in range(n)]
