"""Dated deliveries over several runs, on extract lines made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import loads, marts
from strata.schemas import RAW, RAW_TABLES
from strata.session import run_folder
from tests.conftest import data_dir

AS_OF = datetime(2026, 1, 1)
FIRST, SECOND = date(2025, 12, 1), date(2025, 12, 8)
CUSTOMERS = "source_crm/cust_info_{}.csv"


def customer(number: int) -> str:
    return f"{number},AW{number:08d},Ann,Lee,M,F,2025-01-01"


def lines_of(spark, files):
    """Lines of ``(day, file name, data lines)``, each after a header."""
    rows = [(day, name, i, line) for day, name, lines in files for i, line in enumerate(["header", *lines], start=1)]
    return spark.createDataFrame(rows, "delivery_date date, file_name string, line_no bigint, line string")


@pytest.fixture
def first():
    return [(FIRST, CUSTOMERS.format(1), [customer(7), customer(5), "not a customer"])]


@pytest.fixture
def both(first):
    # The first file comes again with other contents, beside a late file, a new one and one with only a header.
    return first + [(SECOND, CUSTOMERS.format(1), [customer(99)]), (SECOND, CUSTOMERS.format(0), [customer(1)]),
                    (SECOND, CUSTOMERS.format(2), [customer(5), customer(3)]), (SECOND, "source_crm/prd_info_2.csv", [])]


def start(spark, job):
    root = run_folder(spark, job)
    given = {name: spark.createDataFrame([], RAW[name]) for name in RAW_TABLES}
    given["crm_cust_info"] = spark.createDataFrame([(6, *[None] * 6), (None, *[None] * 6)], RAW["crm_cust_info"])
    return root, given


def sales(order: int, number: int, day: int) -> str:
    return f"SN{order},HE-1,{number},{day},{day},{day},10,2,5"


@pytest.fixture
def with_sales(both):
    # Made up: the second delivery brings a late order of November, and customer 5 moves to another name.
    return both + [(FIRST, "source_crm/sales_details_1.csv", [sales(1, 7, 20251103)]),
                   (SECOND, "source_crm/sales_details_2.csv", [sales(2, 5, 20251104), sales(3, 5, 20251201)]),
                   (SECOND, CUSTOMERS.format(3), ["5,AW00000005,Eve,Lee,M,F,2025-02-01"])]


def test_offers_are_the_most_bought_products_that_are_new_to_a_buyer(spark):
    root = data_dir("odd")
    lines = jobs.silver_sales(spark, root).selectExpr("sls_cust_id c", "upper(rtrim(sls_prd_key)) p", "year(sls_order_dt) y").where("y IS NOT NULL")
    lines = [tuple(r) for r in lines.distinct().collect()]
    buyers = {r.cst_id for r in jobs.silver_customers(spark, root).select("cst_id").collect()}
    on_sale = {r[0] for r in jobs.silver_products(spark, root).where("prd_end_dt IS NULL").selectExpr("upper(rtrim(prd_key))").collect()}
    on_sale &= {p for _, p, y in lines if p and y < 2025}
    popular = sorted(on_sale, key=lambda p: (-len({c for c, q, y in lately if q == p}), p)) if (
        lately := [x for x in lines if x[2] == 2024 and x[0] in buyers]) else []
    offers = {}
    for r in jobs.recommend_products(spark, root).collect():
        offers.setdefault(r.customer_id, []).append((r.offer_rank, r.product, r.bought_later))
    bought, later = {}, {(c, p) for c, p, y in lines if y == 2025}
    for c, p, y in lines:
        if c in buyers and y < 2025:
            bought.setdefault(c, set()).add(p)
    assert {c: sorted(x) for c, x in offers.items()} == {
        c: [(i, p, (c, p) in later) for i, p in enumerate([p for p in popular if p not in had][:5], 1)] for c, had in bought.items()}


def test_effects_of_cleaning_add_up(spark):
    root = data_dir("odd")
    effects = jobs.cleaning_effects(spark, root).collect()
    assert len(effects) == sum(len(schema) for schema in RAW.values())
    sizes = {name: getattr(jobs, f"silver_{build}")(spark, root).count() for name, build in zip(
        RAW_TABLES, ("customers", "products", "sales", "demographics", "locations", "categories"))}
    assert all(r.kept + r.changed + r.filled + r.blanked == sizes[r.table_name] for r in effects)
    found = {(r.table_name, r.column_name): r for r in effects}
    keys = jobs.raw(spark, root, "crm_sales_details").where("sls_order_dt IS NOT NULL").count()
    dates = jobs.silver_sales(spark, root).where("sls_order_dt IS NOT NULL").count()
    assert found["crm_sales_details", "sls_order_dt"].blanked == keys - dates > 0
    assert found["crm_sales_details", "sls_order_dt"].changed == found["erp_px_cat_g1v2", "cat"].changed == 0


def test_forecast_is_no_worse_than_last_year(spark):
    root = data_dir("sf0.01")
    sales, dimensions = jobs.silver_sales(spark, root), jobs._dimension_rows(spark, root)
    forecast = marts.forecast_category_demand(sales, *dimensions).collect()
    last_year = {(r.category, r.month_start.month): r.actual_units
                 for r in marts.forecast_category_demand(sales, *dimensions, year=2024, history=8).collect()}
    assert len({(r.category, r.month_start) for r in forecast}) == len(forecast) == 12 * len({r.category for r in forecast})
    assert min(r.forecast_units for r in forecast) >= 0
    error = sum(abs(r.forecast_units - r.actual_units) for r in forecast)
    assert error <= sum(abs(last_year.get((r.category, r.month_start.month), 0) - r.actual_units) for r in forecast)
