"""Stored tables that grow: versions, appends, and cleaned tables that follow their raw tables."""

from __future__ import annotations

import threading
from datetime import date, datetime

import pytest
from strata.plans import  silver
from strata.schemas import RAW, SILVER
from strata.session import run_folder
from strata.sources import extract, tables
from strata.sources.tables import read_table, replace_table
from tests.conftest import multiset, rows_of

AS_OF = datetime(2026, 1, 1)


def cleaned(spark, root, name):
    return multiset(rows_of(read_table(spark, root, name, SILVER[name])))


def rebuilt(spark, raw_root, name):
    return multiset(rows_of(silver.SILVER_BUILDS[name](read_table(spark, raw_root, name, RAW[name]), AS_OF)))


def test_a_reader_always_finds_one_whole_version(spark):
    root, seen, done = run_folder(spark, "test-readers"), [], threading.Event()
    replace_table(spark.range(5).selectExpr("0 AS n"), root, "t")

    def read():
        while not done.is_set():
            seen.append({(r.n, r["count"]) for r in read_table(spark, root, "t").groupBy("n").count().collect()})
    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 6):
        replace_table(spark.range(5).selectExpr(f"{n} AS n"), root, "t")
        at = len(seen)
        while len(seen) < at + 2 and reader.is_alive():
            pass
    done.set()
    reader.join()
    assert len(seen) > 5 and all(len(rows) == 1 and {count for _, count in rows} == {5} for rows in seen)


def test_tied_product_versions_do_not_depend_on_the_input_order(spark):
    # Made up: two versions that differ only in name, cost and line.
    rows = [(1, "AC-HE-X", name, cost, "R", datetime(2024, 7, 1), None) for name, cost in (("Hat", 5), ("Cap", 6))]
    results = [rows_of(silver.silver_products(spark.createDataFrame(order, RAW["crm_prd_info"]), AS_OF).orderBy("prd_nm"))
               for order in (rows, rows[::-1])]
    assert results[0] == results[1] and [r[7] is None for r in results[0]] == [False, True]


def test_integers_before_stray_carriage_returns_are_bad(spark):
    line = "SN1,P,1,20240101,20240102,20240103,5,1,5"
    lines = spark.createDataFrame([("sales_details.csv", i, text) for i, text in enumerate(("h", line + "\r", line + "\r\r"), 1)],
                                  "file_name string, line_no long, line string")
    assert [r.reason for r in extract.parse_lines(lines).orderBy("line_no").collect()] == [None, "bad_integer"]
