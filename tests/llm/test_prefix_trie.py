"""Prefix tries against nodes found by comparing every beginning."""

from __future__ import annotations

from hashlib import sha256

import pytest

from strata.llm.prefix_trie import conversations, prefix_trie


def expected(convs):
    """``convs`` maps each id to its turns, as (role, text) pairs."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, ids in members.items():
        under = [x for x in members if x[:len(node)] == node]
        parents = {x[:-1] for x in under if x}
        ends = ",".join(str(i) for i in sorted(ids) if len(convs[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(x) == len(node) + 1 for x in under), sum(x not in parents for x in under),
                     sum((len(members[x]) - 1) * len(x[-1][1]) for x in under if x), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda row: (row[1], row[0]))


def found(spark, convs, limit):
    df = spark.createDataFrame(list(convs.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    return sorted(map(tuple, prefix_trie(df, limit).collect()), key=lambda row: (row[1], row[0]))


@pytest.mark.parametrize("limit", [5, 40, 50_000])
def test_equals_comparing_every_beginning(spark, rng, limit):
    # Made-up chats: few different turns, so beginnings are shared; some are empty, some very common.
    def chat(n):
        return [(("user", "bot")[i % 2], "é" * rng.randrange(3)) for i in range(n)]
    start, copied = chat(9), chat(3)
    convs = {i * 700 - 5_000: chat(rng.randrange(6)) for i in range(60)}
    convs |= {50_000 + i * 999: start + chat(rng.randrange(4)) for i in range(40)} | {900_000 + i * 500: copied for i in range(50)}
    assert found(spark, convs, limit) == expected(convs)


def test_common_copies_do_not_burst_a_container(spark):
    convs = {i * 5_000: [("user", "hello")] for i in range(30)}
    assert found(spark, convs, 3) == expected(convs)


def test_turns_are_put_in_order_and_nulls_are_empty(spark):
    rows = [(1, 2, "bot", "b"), (1, None, None, None), (1, 1, "user", "a"), (None, 1, "user", "a"), (2, 1, "x", "é"), (2, 1, "x", "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS name")
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in conversations(turns).collect()} == {
        1: [("", ""), ("user", "a"), ("bot", "b")], 2: [("x", "é"), ("x", "é")]}


def test_empty_table_and_conversations_without_turns(spark):
    df = spark.createDataFrame([(3, None), (None, None)], "conv_id long, turns array<struct<role:string,text:string>>")
    assert [tuple(r) for r in prefix_trie(df).collect()] == expected({3: []})
    assert prefix_trie(df.limit(0)).count() == 0
