"""Each job against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from strata import jobs
from strata import reference_sql as ref
from tests.conftest import assert_same_rows, data_dir, duck, norm_rows, rows_of

PAIRS = {
    "trim_text": ref.TRIM_TEXT,
    "decode_marital_status": ref.DECODE_MARITAL_STATUS,
    "decode_crm_gender": ref.DECODE_CRM_GENDER,
    "decode_erp_gender": ref.DECODE_ERP_GENDER,
    "decode_product_line": ref.DECODE_PRODUCT_LINE,
    "standardize_country": ref.STANDARDIZE_COUNTRY,
    "split_product_key": ref.SPLIT_PRODUCT_KEY,
    "strip_nas_prefix": ref.STRIP_NAS_PREFIX,
    "strip_key_separators": ref.STRIP_KEY_SEPARATORS,
    "fill_cost_defaults": ref.FILL_COST_DEFAULTS,
    "parse_int_dates": ref.PARSE_INT_DATES,
    "null_future_birthdates": ref.NULL_FUTURE_BIRTHDATES,
    "repair_measures": ref.REPAIR_MEASURES,
    "gender_precedence": ref.GENDER_PRECEDENCE,
    "latest_customer_per_key": ref.LATEST_CUSTOMER_PER_KEY,
    "customer_version_ranks": ref.CUSTOMER_VERSION_RANKS,
    "product_validity_ranges": ref.PRODUCT_VALIDITY_RANGES,
    "current_products": ref.CURRENT_PRODUCTS,
    "surrogate_keys": ref.SURROGATE_KEYS,
    "enrich_customers": ref.ENRICH_CUSTOMERS,
    "resolve_product_keys": ref.RESOLVE_PRODUCT_KEYS,
    "silver_customers": ref.SILVER_CUSTOMERS,
    "silver_products": ref.SILVER_PRODUCTS,
    "silver_sales": ref.SILVER_SALES,
    "silver_demographics": ref.SILVER_DEMOGRAPHICS,
    "silver_locations": ref.SILVER_LOCATIONS,
    "silver_categories": ref.SILVER_CATEGORIES,
    "dim_customers": ref.DIM_CUSTOMERS,
    "dim_products": ref.DIM_PRODUCTS,
    "fact_sales": ref.FACT_SALES,
    "products_without_category": ref.PRODUCTS_WITHOUT_CATEGORY,
    "sales_by_country_category_year": ref.SALES_BY_COUNTRY_CATEGORY_YEAR,
    "sales_product_version_at_order": ref.SALES_PRODUCT_VERSION_AT_ORDER,
    "orphan_sales": ref.ORPHAN_SALES,
    "monthly_sales": ref.MONTHLY_SALES,
    "top_products_by_revenue": ref.TOP_PRODUCTS_BY_REVENUE,
    "customer_order_summary": ref.CUSTOMER_ORDER_SUMMARY,
    "sales_by_gender_and_age_band": ref.SALES_BY_GENDER_AND_AGE_BAND,
    "category_share_by_year": ref.CATEGORY_SHARE_BY_YEAR,
    "check_customer_key": ref.CHECK_CUSTOMER_KEY,
    "check_product_key": ref.CHECK_PRODUCT_KEY,
    "check_lookup_keys": ref.CHECK_LOOKUP_KEYS,
    "check_whitespace": ref.CHECK_WHITESPACE,
    "profile_domains": ref.PROFILE_DOMAINS,
    "check_cost": ref.CHECK_COST,
    "check_product_date_order": ref.CHECK_PRODUCT_DATE_ORDER,
    "check_sales_date_order": ref.CHECK_SALES_DATE_ORDER,
    "check_int_dates": ref.CHECK_INT_DATES,
    "check_measures": ref.CHECK_MEASURES,
    "check_orphan_locations": ref.CHECK_ORPHAN_LOCATIONS,
    "check_orphan_locations_null_aware": ref.CHECK_ORPHAN_LOCATIONS_NULL_AWARE,
    "check_birthdate_range": ref.CHECK_BIRTHDATE_RANGE,
    "check_duplicate_lines": ref.CHECK_DUPLICATE_LINES,
    "check_text_length": ref.CHECK_TEXT_LENGTH,
    "customer_attribute_history": ref.CUSTOMER_ATTRIBUTE_HISTORY,
    "shipping_delay_by_year": ref.SHIPPING_DELAY_BY_YEAR,
    "late_orders": ref.LATE_ORDERS,
    "explain_sales_change": ref.EXPLAIN_SALES_CHANGE,
    "customer_value_scores": ref.CUSTOMER_VALUE_SCORES,
    "products_bought_together": ref.PRODUCTS_BOUGHT_TOGETHER,
    "ingest_sales_extract": ref.INGEST_SALES_EXTRACT,
    "ingest_customer_extract": ref.INGEST_CUSTOMER_EXTRACT,
    "ingest_location_extract": ref.INGEST_LOCATION_EXTRACT,
    "ingest_demographics_extract": ref.INGEST_DEMOGRAPHICS_EXTRACT,
    "quarantine_bad_extract_lines": ref.QUARANTINE_BAD_EXTRACT_LINES,
    "load_bronze": ref.LOAD_BRONZE,
    "incremental_delivery_append": ref.INCREMENTAL_DELIVERY_APPEND,
    "merge_customer_delivery": ref.MERGE_CUSTOMER_DELIVERY,
    "load_silver": ref.LOAD_SILVER,
    "rerun_after_failure": ref.RERUN_AFTER_FAILURE,
    "build_gold": ref.BUILD_GOLD,
    "quality_report": ref.QUALITY_REPORT,
    "warehouse_refresh": ref.WAREHOUSE_REFRESH,
    "stream_silver_sales": ref.STREAM_SILVER_SALES,
    "stream_sales_by_order_date": ref.STREAM_SALES_BY_ORDER_DATE,
    "stream_quality_counts": ref.STREAM_QUALITY_COUNTS,
}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, name, sf):
    df = getattr(jobs, name)(spark, data_dir(sf))
    con = duck(sf)
    expected = con.execute(PAIRS[name]).fetchall()
    assert_same_rows(rows_of(df), norm_rows(expected))
