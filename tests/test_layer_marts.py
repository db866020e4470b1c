"""Marts over the cleaned layer against SQL that states them over the same cleaned tables."""

from __future__ import annotations

import duckdb
import pytest

from strata import jobs
from tests.conftest import assert_same_rows, data_dir, norm_rows, rows_of

COHORTS = """
WITH l AS (SELECT sls_cust_id c, sls_order_dt d, sls_sales s FROM sales
           WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM customers)),
     f AS (SELECT c, date_trunc('month', min(d))::DATE m FROM l GROUP BY c),
     n AS (SELECT m, count(*) size FROM f GROUP BY m)
SELECT f.m, date_diff('month', f.m, date_trunc('month', l.d)) k, n.size, count(DISTINCT l.c),
       count(DISTINCT l.c) / n.size, sum(l.s)::BIGINT
FROM l JOIN f USING (c) JOIN n ON n.m = f.m GROUP BY f.m, k, n.size"""

MARGIN = """
WITH l AS (SELECT row_number() OVER () i, * FROM sales),
     v AS (SELECT l.i, l.sls_order_dt, l.sls_sales s, l.sls_quantity::BIGINT q, p.cat_id, p.prd_cost,
                  row_number() OVER (PARTITION BY l.i ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST,
                                     p.prd_cost DESC NULLS LAST, p.cat_id DESC NULLS LAST) n
           FROM l LEFT JOIN products p ON upper(rtrim(l.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
            AND p.prd_start_dt <= l.sls_order_dt AND (p.prd_end_dt IS NULL OR l.sls_order_dt <= p.prd_end_dt))
SELECT cat_id, year(sls_order_dt), count(*), sum(s)::BIGINT, sum(q * prd_cost)::BIGINT, sum(s - q * prd_cost)::BIGINT
FROM v WHERE n = 1 GROUP BY ALL"""

RECONCILED = """
WITH p AS (SELECT upper(rtrim(product_number, ' ')) k, count(*) n FROM product_rows GROUP BY 1),
     c AS (SELECT customer_id k, count(*) n FROM customer_rows GROUP BY 1),
     l AS (SELECT year(sls_order_dt) y, sls_sales s, coalesce(p.n, 1) * coalesce(c.n, 1) n FROM sales
           LEFT JOIN p ON p.k = upper(rtrim(sls_prd_key, ' ')) LEFT JOIN c ON c.k = sls_cust_id)
SELECT y, count(*), sum(n)::BIGINT, count(*) FILTER (n > 1), sum(s)::BIGINT, sum(s * n)::BIGINT,
       sum(s * n)::BIGINT - sum(s)::BIGINT
FROM l GROUP BY y"""


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_marts_match_sql(spark, sf, scratch_dir):
    root, con = data_dir(sf), duckdb.connect()
    customer_rows, product_rows = jobs._dimension_rows(spark, root)
    for name, df in (("sales", jobs.silver_sales(spark, root)), ("customers", jobs.silver_customers(spark, root)),
                     ("products", jobs.silver_products(spark, root)), ("customer_rows", customer_rows),
                     ("product_rows", product_rows)):
        path = f"{scratch_dir}/{sf}-{name}"
        df.write.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    for job, sql in ((jobs.customer_cohorts, COHORTS), (jobs.gross_margin_by_category_year, MARGIN),
                     (jobs.reconcile_sales_layers, RECONCILED)):
        assert_same_rows(rows_of(job(spark, root)), norm_rows(con.execute(sql).fetchall()))


def test_fact_keeps_lines_and_repeats_matches(spark):
    from strata.plans.gold import fact_sales
    # Made-up lines: a known product and customer, a repeated customer id, unknown and NULL keys.
    sales = spark.createDataFrame(
        [("S1", "p1 ", 1), ("S2", "P1", 2), ("S3", "P9", 2), ("S4", None, None)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long").selectExpr(
        "*", "date'2024-01-02' sls_order_dt", "date'2024-01-03' sls_ship_dt", "date'2024-01-04' sls_due_dt",
        "10 sls_sales", "2 sls_quantity", "5 sls_price")
    products = spark.createDataFrame([(7, "P1"), (8, "P2")], "product_key long, product_number string")
    customers = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None)], "customer_key long, customer_id long")
    rows = fact_sales(sales, products, customers).select("order_number", "product_key", "customer_key").collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("S1", 7, 1), ("S2", 7, 2), ("S2", 7, 3), ("S3", None, 2), ("S3", None, 3), ("S4", None, None)]


def test_written_fact_does_not_shuffle_lines(spark, monkeypatch):
    from strata.plans.gold import fact_sales
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: df.sparkSession.createDataFrame(df.collect(), df.schema))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        customers, products = jobs._dims(spark, data_dir("sf0.001"))
        fact = fact_sales(jobs.silver_sales(spark, data_dir("sf0.001")), products, customers)
        assert "Exchange hashpartitioning" not in fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("numbered", [True, False])
def test_numbered_lookup_equals_a_join(spark, numbered):
    from strata.operators.joins import lookup_keys, lookup_numbered
    # Made-up ids around the ends of blocks, below zero and far apart; some have several rows, one has none.
    ids = sorted([-65, -64, -1, 0, 0, 0, 1, 62, 63, 63, 64, 64, 127, 128, 9_000_000_000_000_000_000, 9_000_000_000_000_000_000])
    keys = range(1, len(ids) + 1) if numbered else [len(ids) - i for i in range(len(ids))]
    dim = spark.createDataFrame([(None, 100), *zip(ids, keys)], "id long, key long")
    fact = spark.createDataFrame([(i,) for i in [*ids, None, 2, 61, 65, -2, -63, 500]], "number long")
    found, joined = (lookup(fact, "number", dim, "id", "key").collect() for lookup in (lookup_numbered, lookup_keys))
    assert sorted(map(str, found)) == sorted(map(str, joined))
