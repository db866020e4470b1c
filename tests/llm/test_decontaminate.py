"""Containment search against a brute-force comparison of shingle sets."""

from __future__ import annotations

from strata.llm.decontaminate import find_contained, remove_contaminated
from tests.llm.conftest import documents, words

ITEMS = "item_id long, text string"


def shingles(text, size=5):
    w = text.lower().replace(",", " ").replace("!", " ").split()
    return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()


def test_finds_what_brute_force_finds(spark, rng):
    items = [(i, " ".join(words(rng, rng.randrange(6, 60)))) for i in range(30)]
    texts = []
    for i in range(120):
        body = words(rng, rng.choice([0, 3, 40, 900]))
        if i % 3 == 0:
            leak = rng.choice(items)[1].split()
            for _ in range(rng.randrange(3)):
                leak[rng.randrange(len(leak))] = "changed"
            body[len(body) // 2:len(body) // 2] = leak
        text = ", ".join(body) if i % 2 else " ".join(body).upper() + "!"
        texts.append((i, text))
    expected = {(i, j) for i, text in texts for j, item in items
                if len(shingles(text) & shingles(item)) >= 0.8 * len(shingles(item)) - 1e-9}
    found = find_contained(documents(spark, texts), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.key.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 10


def test_short_items_are_found_inside_longer_documents(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "in May"), (3, "the old town hall"), (4, "hall old")], ITEMS)
    texts = [(1, "We saw Paris in May, and the old town hall."), (2, "May in town"), (3, "paris"), (4, "the old hall")]
    found = find_contained(documents(spark, texts), items).collect()
    assert sorted((r.key.doc_id, r.item_id, r.containment) for r in found) == [(1, 1, 1), (1, 2, 1), (1, 3, 1), (3, 1, 1)]


def test_odd_rows(spark):
    leak = "one two three four five six seven eight"
    texts = [(1, f"so {leak} end"), (1, f"so {leak} end"), (1, "other text with the same id here"), (None, leak),
             (2, None), (3, ""), (4, "!!!"), (5, "just three words"), (6, "and just three words more")]
    docs = documents(spark, texts, extra="key item hash row")
    items = spark.createDataFrame([(7, leak), (7, leak), (None, None), (8, ""), (9, "Just three words")], ITEMS)
    left = remove_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect() if r.text is not None) == sorted(
        [(1, "other text with the same id here"), (3, ""), (4, "!!!")])
    assert remove_contaminated(docs, items.limit(0)).count() == len(texts)
    assert remove_contaminated(docs.limit(0), items).count() == 0
