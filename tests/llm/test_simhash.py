"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from strata.llm import simhash
from strata.llm.simhash import near_duplicates, remove_near_duplicates
from tests.llm.conftest import documents, words


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    parts = [b" ".join(found[i:i + 4]) for i in range(max(len(found) - 3, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits):
    root = {p: p for p in set(prints)}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if (a ^ b).bit_count() <= max_bits and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("side_by_side, bucket_rows", [(128, 100_000), (2, 10)])
def test_groups_match_all_pairs(spark, rng, monkeypatch, side_by_side, bucket_rows):
    monkeypatch.setattr(simhash, "SIDE_BY_SIDE", side_by_side)
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    texts = []
    for i in range(40):
        base = words(rng, 200)
        for _ in range(rng.choice([1, 2, 12])):
            texts.append((len(texts), " ".join(base)))
            base = list(base)
            base[rng.randrange(len(base))] = "changed"
    texts += [(900, None), (901, "  "), (902, "two words"), (None, "two words"), (903, "İ ẞ A B c d e")]
    found = near_duplicates(documents(spark, texts)).collect()
    prints = [plain_fingerprint(text) for _, text in texts]
    root = groups(prints, 4)
    first = {}
    for (i, _), p in zip(texts, prints):
        if i is not None:
            first[root[p]] = min(first.get(root[p], i), i)
    assert sorted(((r.key.doc_id, r["print"] % 2**64, r.component_id) for r in found), key=str) == sorted(
        ((i, p, first[root[p]]) for (i, _), p in zip(texts, prints)), key=str)
    assert len(first) < len(set(prints)) < len(texts)


def test_thresholds_add_up_and_cost_least():
    rng = np.random.default_rng(2)
    cost = [np.sort(rng.random((3, 50)), axis=0).astype(np.float32) for _ in range(4)]
    found = simhash.thresholds(cost, 4)
    assert (found.sum(axis=0) == 1).all() and found.min() >= -1 and found.max() <= 2
    price = [np.vstack([np.zeros(50), c]) for c in cost]
    for n in range(50):
        best = min(sum(price[i][t + 1, n] for i, t in enumerate(ts))
                   for ts in np.ndindex(4, 4, 4, 4) for ts in [tuple(t - 1 for t in ts)] if sum(ts) == 1)
        assert np.isclose(best, sum(price[i][found[i, n] + 1, n] for i in range(4)))


def test_one_of_each_group_stays(spark):
    text = "a text that occurs more than once in the table"
    docs = documents(spark, [(3, text), (2, text), (2, text), (None, text), (5, "something else entirely is here now")],
                     extra="key print component row")
    left = remove_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(2, text), (5, "something else entirely is here now")]
    assert remove_near_duplicates(docs.limit(0)).count() == 0
