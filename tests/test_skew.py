"""The balanced per-key window gives the ordinary window's answer when keys are hot."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.operators.windows import _plain, within_keys


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        key = rng.choice(["hot", "hot", "hot", "warm", None, "a", "b", "c"])
        day = rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 8, 9])
        tag = rng.choice(["x", "y", None])
        rows.append((key, day, tag))
    rows += [("hot", 5, "x")] * 30  # exact repeats of one hot row
    return rows


def _collect(df):
    return sorted([tuple(r) for r in df.collect()], key=str)


def test_within_keys_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, d int, t string")
    order = [F.col("d").asc_nulls_first(), F.col("t").desc_nulls_last()]
    leads = {"next_d": F.col("d")}
    expected = _collect(_plain(df, ["k"], order, "rnk", leads, "is_last"))
    for parts in (2, 5):
        got = within_keys(df, ["k"], order, rank="rnk", leads=leads, last="is_last", hot_rows=20,
                          partitions=parts)
        assert _collect(got) == expected


def test_within_keys_without_hot_keys(spark):
    df = spark.createDataFrame(_rows(), "k string, d int, t string")
    order = [F.col("d").asc_nulls_first(), F.col("t").asc_nulls_first()]
    got = within_keys(df, ["k"], order, rank="rnk")
    assert _collect(got) == _collect(_plain(df, ["k"], order, "rnk", {}, None))


def test_version_ranks_split_hot_ids(spark):
    from strata.operators.history import rank_versions
    df = spark.createDataFrame(_rows(), "k string, d int, t string")
    order = [F.col("d").desc_nulls_last(), F.col("t").asc_nulls_first()]
    expected = _collect(_plain(df, ["k"], order, "n", {}, None))
    assert _collect(rank_versions(df, ["k"], order, "n", hot_rows=2, partitions=3)) == expected


def test_totals_join_like_single_rows(spark):
    from strata.operators.joins import join_totals
    rng = random.Random(5)
    lines = spark.createDataFrame([(rng.choice(["h", "a", "b", "z", None]), i) for i in range(60)], "k string, v long")
    dim = spark.createDataFrame([(rng.choice(["h"] * 6 + ["a", "b", None]), rng.choice(["x", None])) for _ in range(200)],
                                "k string, c string")
    expected = _collect(lines.join(dim, "k", "left").groupBy("c").agg(F.sum("v")))
    totals = lines.groupBy("k").agg(F.sum("v").alias("v"))
    assert _collect(join_totals(totals, dim, "k", ["c"], ["v"]).groupBy("c").agg(F.sum("v"))) == expected


def test_version_match_keeps_unmatched_lines_of_a_common_key(spark):
    from strata.operators.joins import versions_at
    lines = spark.createDataFrame([("h", 999), ("h", 3), ("h", None), ("z", 1), (None, 1)], "k string, d int")
    versions = spark.createDataFrame([("h", s, s + 1) for s in range(0, 40, 2)], "vk string, lo int, hi int")
    got = versions_at(lines, "k", "d", versions, "vk", "lo", "hi", ["hi"])
    assert _collect(got) == _collect(spark.createDataFrame(
        [("h", 999, None), ("h", 3, 3), ("h", None, None), ("z", 1, None), (None, 1, None)], "k string, d int, hi int"))


def test_running_max_before_matches_global_window(spark):
    from pyspark.sql import Window
    from strata.operators.windows import running_max_before
    rng = random.Random(9)
    df = spark.createDataFrame([(f"o{i:05d}", rng.choice([None, *range(50)])) for i in range(400)],
                               "o string, v int")
    w = Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected = _collect(df.withColumn("m", F.max("v").over(w)))
    for parts in (1, 4, 9):
        got = running_max_before(df, [F.col("o")], "v", "m", partitions=parts)
        assert _collect(got) == expected
