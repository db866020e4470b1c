"""Shards: equal sizes, gapless slots and copies kept together."""

from __future__ import annotations

from collections import defaultdict

import pytest

from strata.llm import shards
from tests.llm.conftest import documents, words


@pytest.mark.parametrize("sample, common", [(20_000, 10), (300, 10), (300, 2_000)])
def test_shards_are_balanced(spark, rng, monkeypatch, sample, common):
    monkeypatch.setattr(shards, "SAMPLED_PER_RANGE", sample / shards.LEAST_RANGES)
    texts = [(i, " ".join(words(rng, rng.randrange(60)))) for i in range(4_000)]
    texts += [(i, "a common text " * 10) for i in range(5_000, 5_000 + common)]
    rows = shards.assign_shards(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in texts)
    slots, sizes, of_text = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        of_text[r.text_crc32].add(r.shard)
    assert sorted(slots) == list(range(16))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    mean = sum(sizes.values()) / 16
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * mean
    assert sum(len(x) > 1 for x in of_text.values()) <= (common > 10) + 16 * (common > 10)


def test_odd_rows(spark):
    texts = [(1, None), (None, ""), (2, "é"), (2, "é"), (3, "x" * 1_000)]
    rows = shards.assign_shards(documents(spark, texts, extra="size shard slot by_text range part")).collect()
    assert sorted(r.size for r in rows) == [1, 1, 3, 3, 1_001]
    assert all(0 <= r.shard < 16 for r in rows)
    assert shards.assign_shards(documents(spark, [])).count() == 0
