"""Fingerprints against closed syncmers found by definition, and what edits do to them."""

from __future__ import annotations

import re
import struct

import pytest
import xxhash

from strata.llm.fingerprints import fingerprint, likeness, printed
from tests.llm.conftest import documents, words


def chained(values, seed=42):
    """Spark's hash of several values: each one's hash seeds the next."""
    for value in values:
        data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        seed = xxhash.xxh64(data, seed=seed).intdigest()
    return seed - (1 << 64) if seed >> 63 else seed


def expected(text, k, s):
    tokens = [chained([w]) for w in re.findall(r"[一-鿿]|[a-z0-9é]+", (text or "").lower())]
    if len(tokens) < k:
        found = [(chained(tokens), 0)] if tokens else [(chained([text]), 0)] if text else []
        return [(h & 0xFFFFFFFF) << 4 | gap for h, gap in found]
    marks, before = [], 0
    for at in range(len(tokens) - k + 1):
        inner = [chained(tokens[i:i + s]) for i in range(at, at + k - s + 1)]
        if min(inner) in (inner[0], inner[-1]):
            marks.append((chained(tokens[at:at + k]) & 0xFFFFFFFF) << 4 | at - before)
            before = at
    return marks


@pytest.mark.parametrize("k, s", [(5, 2), (8, 3), (3, 1)])
def test_equals_the_definition(spark, rng, k, s):
    texts = [None, "", "!?", "one", "One, two three", "你好世界再见了朋友", "a b c d e", "same " * 40, " ".join(words(rng, 3_000)),
             *[" ".join(words(rng, n)) for n in range(2, 60)]]
    found = documents(spark, list(enumerate(texts))).select("text", fingerprint("text", k, s).alias("marks")).collect()
    assert all(row.marks == expected(row.text, k, s) for row in found)


def test_passages_keep_their_anchors(spark, rng):
    a, b, c = (" ".join(words(rng, 400, of=100_000)) for _ in range(3))
    pairs = [(a, a), (f"{a} {b}", f"{c} {a}"), (a, b), (None, ""), (None, a), (a.upper(), a)]
    df = spark.createDataFrame(pairs, "one string, other string")
    near = [r[0] for r in df.select(likeness(fingerprint("one"), fingerprint("other"))).collect()]
    assert near[0] == near[3] == near[5] == 1 and near[2] == near[4] == 0
    assert near[1] == pytest.approx(1 / 3, abs=0.05)


def test_printed_marks_are_nine_digits_each(spark):
    row = documents(spark, [(1, "a b c d e f g h i j")]).select(printed(fingerprint("text")), fingerprint("text")).first()
    assert [int(row[0][i:i + 9], 16) for i in range(0, len(row[0]), 9)] == row[1]


def test_settings_without_anchors_are_refused():
    with pytest.raises(ValueError):
        fingerprint("text", 5, 5)
