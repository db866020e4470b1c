"""Plan shapes: no Python in the tasks, no single-task windows, no shuffles where none is needed."""

from __future__ import annotations

import re

import pytest

from strata import jobs
from strata.plans import marts
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["silver_sales", "silver_demographics", "silver_locations",
                                  "silver_categories", "ingest_sales_extract", "parse_int_dates"])
def test_row_local_builds_do_not_shuffle_rows(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    if name == "parse_int_dates":
        assert "SinglePartition" not in plan
    else:
        assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "fact_sales", "sales_by_country_category_year",
                                  "top_products_by_revenue", "monthly_sales", "customer_version_ranks",
                                  "quality_report"])
def test_no_python_and_no_single_partition_window(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark):
    plan = plan_of(jobs.check_cost(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan


def test_birthdate_range_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.check_birthdate_range(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(bdate), Or(LessThan(bdate,1924-01-01),GreaterThan(bdate,2026-01-01))]" in plan


@pytest.mark.parametrize("name", ["customer_cohorts", "customer_value_scores", "recommend_products",
                                  "sales_by_country_category_year"])
def test_lines_are_dealt_by_group_before_they_are_summed(spark, monkeypatch, name):
    # Without checkpoints the plan shows every step.
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: df)
    monkeypatch.setattr(marts, "LINES_PER_TASK", 100)
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert tasks and min(tasks) > 8


def test_monthly_totals_do_not_shuffle_lines(spark):
    sales = jobs.silver_sales(spark, data_dir("odd"))
    dimensions = jobs._dimension_rows(spark, data_dir("odd"))
    totals = marts.monthly_totals_from_lines(sales, *dimensions)
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan_of(totals))) == {"month_start"}
    whole = marts.monthly_sales_from_lines(sales, *dimensions).select(totals.columns)
    assert sorted(map(str, totals.collect())) == sorted(map(str, whole.collect()))
