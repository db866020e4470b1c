"""Properties of the DataFrame operators on small hand-built tables."""

from __future__ import annotations

import random
from datetime import date, datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions import fold_key
from strata.operators import quality as q
from strata.operators.history import current_rows, derive_validity, keep_latest, newest_first
from strata.operators.keys import assign_keys
from strata.plans import silver


def test_assign_keys_equals_global_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50) if rng.random() > 0.1 else None, rng.choice(["a", "b", None]))
            for _ in range(500)]
    rows += [(7, "a")] * 40  # a hot, exactly repeated row
    df = spark.createDataFrame(rows, "k int, s string")
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first()]
    expected = sorted([(r.k, r.s, r.rn) for r in df.withColumn(
        "rn", F.row_number().over(Window.orderBy(*order))).collect()], key=str)
    for parts in (1, 3, 16):
        shuffled = df.repartition(parts)
        got = sorted([(r.k, r.s, r.key) for r in assign_keys(shuffled, order, "key", partitions=parts).collect()],
                     key=str)
        assert got == expected


def test_assign_keys_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert assign_keys(df, [F.col("k")], "key").count() == 0


def test_keep_latest_drops_null_keys_and_ranks_null_dates_last(spark):
    df = spark.createDataFrame([
        (1, date(2020, 1, 1), "x"), (1, date(2020, 2, 1), "y"), (1, None, "z"), (None, date(2030, 1, 1), "n"),
        (2, None, "b"), (2, None, "a"),
    ], "id long, d date, t string")
    got = sorted(tuple(r) for r in keep_latest(df, ["id"], newest_first("d", ["t"])).collect())
    assert got == [(1, date(2020, 2, 1), "y"), (2, None, "a")]


def test_derive_validity(spark):
    df = spark.createDataFrame([
        ("K", datetime(2011, 7, 1), 1), ("K", datetime(2012, 7, 1), 2), ("k ", datetime(2013, 7, 1), 3),
        ("J", None, 4), ("J", datetime(2012, 1, 1), 5),
    ], "key string, start timestamp_ntz, id long")
    out = derive_validity(df, fold_key("key"), "start", [F.col("start").asc_nulls_first(), F.col("id")])
    got = {r.id: (r.start_date, r.end_date) for r in out.collect()}
    assert got[1] == (date(2011, 7, 1), date(2012, 6, 30))
    assert got[2] == (date(2012, 7, 1), date(2013, 6, 30))
    assert got[3] == (date(2013, 7, 1), None)
    assert got[4] == (None, date(2011, 12, 31))
    assert got[5] == (date(2012, 1, 1), None)
    assert sorted(r.id for r in current_rows(out).collect()) == [3, 5]


def test_moved_category_keeps_two_current_rows(spark):
    raw = spark.createDataFrame([
        (1, "AA-BB-X", "n", 1, "M", datetime(2011, 7, 1), None),
        (2, "CC-DD-X", "n", 1, "M", datetime(2012, 7, 1), None),
    ], "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
       "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    out = silver.silver_products(raw, datetime(2026, 1, 1)).collect()
    assert all(r.prd_end_dt is None for r in out)
    assert sorted((r.cat_id, r.prd_key) for r in out) == [("AA_BB", "X"), ("CC_DD", "X")]


def test_key_violations_reports_single_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    assert sorted([tuple(r) for r in q.key_violations(df, ["id"]).collect()], key=str) == sorted(
        [(1, 2), (None, 1)], key=str)


def test_untrimmed_sides(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,), ("\ta",)], "v string")
    assert sorted(r.v for r in q.untrimmed(df, ["v"]).collect()) == [" a", "a "]
    assert [r.v for r in q.untrimmed(df, ["v"], side="leading").collect()] == [" a"]


def test_int_date_check(spark):
    df = spark.createDataFrame([(v,) for v in [0, 5489, 18991231, 20500101, 20101332, None, 20500102]], "v int")
    assert sorted(r.v for r in df.filter(q.bad_int_date("v")).collect()) == [0, 5489, 18991231, 20500102]


def test_orphans_null_aware(spark):
    children = spark.createDataFrame([("A",), ("B",), (None,), ("b ",)], "cid string")
    parents = spark.createDataFrame([("a",), (None,)], "cst_key string")
    assert sorted(r.cid for r in q.orphans(children, "cid", parents, "cst_key").collect()) == ["B", "b "]
    assert q.orphans(children, "cid", parents, "cst_key", null_aware=True).count() == 0
    parents = spark.createDataFrame([("a",)], "cst_key string")
    assert sorted(r.cid for r in q.orphans(children, "cid", parents, "cst_key", null_aware=True).collect()) == [
        "B", "b "]


def test_duplicate_rows_null_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (2, "y"), (2, "y"), (2, "y")], "a int, b string")
    assert sorted([tuple(r) for r in q.duplicate_rows(df).collect()], key=str) == sorted(
        [(1, None, 2), (2, "y", 3)], key=str)
