"""Approximate queries against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_distinct_customers_within_five_percent(spark, sf):
    root = data_dir(sf)
    est = {r.country: r.customers_estimate for r in jobs.approx_distinct_customers_by_country(spark, root).collect()}
    exact = {r.country: r.n for r in jobs.dim_customers(spark, root).groupBy("country")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for country, n in exact.items():
        assert abs(est[country] - n) <= 0.05 * n, country


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_quantiles_within_rank_error(spark, sf):
    root = data_dir(sf)
    got = {r.category: r for r in jobs.approx_sales_quantiles_by_category(spark, root).collect()}
    fact, _, products = jobs._facts(spark, root)
    lines = (fact.filter(F.col("sales_amount").isNotNull())
                 .join(products.select("product_key", "category"), "product_key", "left")
                 .select("category", "sales_amount").collect())
    groups = {}
    for r in lines:
        groups.setdefault(r.category, []).append(r.sales_amount)
    assert set(groups) == set(got)
    for cat, amounts in groups.items():
        n = len(amounts)
        assert got[cat].amount_count == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            below = sum(a < v for a in amounts) / n
            at_or_below = sum(a <= v for a in amounts) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (cat, q, v)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_hot_products(spark, sf):
    root = data_dir(sf)
    got = {r.sls_prd_key: r for r in jobs.approx_hot_products(spark, root).collect()}
    sales = jobs.raw(spark, root, "crm_sales_details")
    n = sales.count()
    exact = {r.sls_prd_key: r["count"] for r in sales.groupBy("sls_prd_key").count().collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, r in got.items():
        assert abs(r.est_lines - exact[key]) <= 0.001 * n
        assert math.isclose(r.est_share, exact[key] / n, abs_tol=0.001)
