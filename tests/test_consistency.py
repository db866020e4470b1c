"""Queries that must agree with each other on the same tables."""

from __future__ import annotations

import pytest

from strata import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_current_history_rows_are_the_kept_rows(spark, sf):
    root = data_dir(sf)
    current = {(r.cst_id, r.cst_key, r.valid_from) for r in
               jobs.customer_attribute_history(spark, root).filter("is_current").collect()}
    kept = {(r.cst_id, r.cst_key, r.cst_create_date) for r in jobs.latest_customer_per_key(spark, root).collect()}
    assert current == kept


@pytest.mark.parametrize("sf", ["odd"])
def test_quality_report_counts_the_checks(spark, sf):
    root = data_dir(sf)
    report = {(r.layer, r.table_name, r.rule): r.violations for r in jobs.quality_report(spark, root).collect()}
    assert report[("bronze", "crm_cust_info", "customer_key")] == jobs.check_customer_key(spark, root).count()
    assert report[("bronze", "crm_prd_info", "product_key")] == jobs.check_product_key(spark, root).count()
    assert report[("bronze", "crm_prd_info", "product_cost")] == jobs.check_cost(spark, root).count()
    assert report[("bronze", "crm_prd_info", "product_dates")] == jobs.check_product_date_order(spark, root).count()
    assert report[("bronze", "crm_sales_details", "sales_date_order")] == \
        jobs.check_sales_date_order(spark, root).count()
    assert report[("bronze", "crm_sales_details", "sales_measures")] == jobs.check_measures(spark, root).count()
    assert report[("silver", "erp_loc_a101", "location_orphans")] == \
        jobs.check_orphan_locations(spark, root).count()
    assert len(report) == 20
    assert report[("silver", "crm_cust_info", "customer_key")] == 0


@pytest.mark.parametrize("sf", ["odd"])
def test_gold_counts(spark, sf):
    root = data_dir(sf)
    counts = dict(jobs.build_gold(spark, root).collect())
    assert counts["fact_sales"] >= jobs.silver_sales(spark, root).count()
    orphans = dict(jobs.orphan_sales(spark, root).collect())
    fact = jobs.fact_sales(spark, root)
    assert orphans["unknown_product"] == fact.filter("product_key IS NULL").count()
    assert orphans["unknown_customer"] == fact.filter("customer_key IS NULL").count()


@pytest.mark.parametrize("sf", ["odd"])
def test_marts_from_lines_equal_marts_over_the_star(spark, sf):
    from strata.plans import marts
    root = data_dir(sf)
    fact, customers, products = jobs._facts(spark, root)
    star = marts.sales_by_country_category_year(fact, customers, products)
    lines = jobs.sales_by_country_category_year(spark, root)
    assert sorted(map(tuple, star.collect()), key=str) == sorted(map(tuple, lines.collect()), key=str)
    star = marts.category_share_by_year(fact, products)
    lines = jobs.category_share_by_year(spark, root)
    key = lambda r: (r[0], str(r[1]))
    a, b = sorted(star.collect(), key=key), sorted(lines.collect(), key=key)
    assert [(r[0], r[1], r[2]) for r in a] == [(r[0], r[1], r[2]) for r in b]
    assert all(abs((x[3] or 0) - (y[3] or 0)) < 1e-12 for x, y in zip(a, b))
