"""The warehouse's data-quality rules over its raw and cleaned tables.

Each ``check_*`` function returns the offending rows as its own review
table.  :func:`quality_report` counts every rule on the raw (bronze) and the
cleaned (silver) layer in one table, and scans each table once for it.  Checks only read.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import fold_key
from strata.operators import quality as q

OLDEST_BIRTHDATE = date(1924, 1, 1)
SALES_DATE_KEYS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_DATE_PAIRS = (("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt"))

# Text columns reviewed for padding, and code columns profiled for their values.
WHITESPACE_COLUMNS = {
    "crm_cust_info": ("cst_key", "cst_firstname", "cst_lastname"),
    "crm_prd_info": ("prd_nm",),
    "erp_px_cat_g1v2": ("cat", "subcat", "maintenance"),
}
DOMAIN_COLUMNS = {
    "crm_cust_info": ("cst_marital_status", "cst_gndr"),
    "crm_prd_info": ("prd_line",),
    "erp_cust_az12": ("gen",),
    "erp_loc_a101": ("cntry",),
    "erp_px_cat_g1v2": ("cat", "subcat", "maintenance"),
}


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_customer_key(customers: DataFrame) -> DataFrame:
    return q.key_violations(customers, ["cst_id"])


def check_product_key(products: DataFrame) -> DataFrame:
    return q.key_violations(products, ["prd_id"])


def check_lookup_keys(demographics: DataFrame, locations: DataFrame, categories: DataFrame) -> DataFrame:
    """Folded ERP lookup keys that repeat or are NULL, per cleaned table."""
    parts = []
    for table, df, key in (("erp_cust_az12", demographics, "cid"), ("erp_loc_a101", locations, "cid"),
                           ("erp_px_cat_g1v2", categories, "id")):
        folded = df.select(fold_key(key).alias("key_value"))
        parts.append(q.key_violations(folded, ["key_value"])
                      .select(F.lit(table).alias("table_name"), "key_value", "tot_count"))
    return _union(parts)


def check_whitespace(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct padded text values of the reviewed columns, with row counts."""
    return _union([q.value_counts(tables[t], t, cols, keep=q.padded)
                   for t, cols in WHITESPACE_COLUMNS.items()])


def profile_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw values of every code column, with row counts."""
    return _union([q.value_counts(tables[t], t, cols) for t, cols in DOMAIN_COLUMNS.items()])


def check_cost(products: DataFrame) -> DataFrame:
    return q.null_or_below(products, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def check_product_date_order(products: DataFrame) -> DataFrame:
    return (products.filter(q.out_of_order([("prd_start_dt", "prd_end_dt")]))
                    .select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    return sales.filter(q.out_of_order(SALES_DATE_PAIRS))


def check_int_dates(sales: DataFrame) -> DataFrame:
    return q.invalid_int_dates(sales, SALES_DATE_KEYS)


def check_measures(sales: DataFrame) -> DataFrame:
    return q.measure_violations(sales)


def check_orphan_locations(locations: DataFrame, customers: DataFrame,
                           null_aware: bool = False) -> DataFrame:
    return q.orphans(locations, "cid", customers, "cst_key", null_aware=null_aware)


def check_birthdate_range(demographics: DataFrame, as_of: datetime) -> DataFrame:
    b = demographics.select("bdate").filter(F.col("bdate").isNotNull())
    return b.filter(q.out_of_range("bdate", OLDEST_BIRTHDATE, as_of)).distinct()


def check_text_length(tables: dict[str, DataFrame], limit: int = 50) -> DataFrame:
    """Distinct raw text values over ``limit`` characters, across every string column."""
    parts = []
    for t, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        if cols:
            parts.append(q.long_text(df, t, cols, limit))
    return _union(parts)


def check_duplicate_lines(sales: DataFrame) -> DataFrame:
    return q.duplicate_rows(sales)


# Tables whose rules look at one row at a time, so that the sums of their parts can be added up.
ROW_TABLES = ("crm_sales_details", "erp_cust_az12")
_MEASURES = ["sls_sales", "sls_quantity", "sls_price"]


def row_sums(layer: str, table: str, df: DataFrame, as_of: datetime) -> DataFrame:
    """Violations in one of ``ROW_TABLES``, or in a part of it, from a single scan.

    Those of sales lines are kept apart by the lines' measures, so that different bad
    measures can be counted over several parts.
    """
    if table == "erp_cust_az12":
        return df.agg(F.count_if(q.out_of_range("bdate", OLDEST_BIRTHDATE, as_of)).alias("birthdate_range"))
    rules = {"sales_date_order": q.out_of_order(SALES_DATE_PAIRS)}
    if layer == "bronze":
        rules |= {"order_date_keys": q.bad_int_date("sls_order_dt"), "ship_date_keys": q.bad_int_date("sls_ship_dt"),
                  "due_date_keys": q.bad_int_date("sls_due_dt")}
    return df.groupBy(*_MEASURES).agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()])


def _totals(layer: str, table: str, df: DataFrame, rules: dict) -> DataFrame:
    """One row for each rule with its total over ``df``."""
    totals = df.agg(*[F.coalesce(total, F.lit(0)).cast("long").alias(name) for name, total in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return totals.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                         F.expr(f"stack({len(rules)}, {stack}) AS (rule, violations)"))


def _row_table(layer: str, table: str, sums: DataFrame) -> DataFrame:
    rules = {name: F.sum(name) for name in sums.columns if name not in _MEASURES}
    if table == "crm_sales_details":
        sums = sums.groupBy(*_MEASURES).agg(*[total.alias(name) for name, total in rules.items()])
        rules["sales_measures"] = F.count_if(q.bad_measures(*_MEASURES))
    return _totals(layer, table, sums, rules)


def _keyed_table(layer: str, table: str, df: DataFrame, key: str, key_rule: str, rules: dict) -> DataFrame:
    """A key rule and row rules in one scan: violations are summed by key, where repeats are seen too."""
    by_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(rule).alias(name) for name, rule in rules.items()])
    return _totals(layer, table, by_key, {key_rule: F.count_if((F.col("__n") > 1) | F.col(key).isNull())}
                   | {name: F.sum(name) for name in rules})


def layer_report(layer: str, t: dict[str, DataFrame], as_of: datetime, sums: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violation counts of every rule that applies to one layer's six tables; each table is scanned once.

    ``sums`` may hold the :func:`row_sums` of all parts of ``ROW_TABLES``, which are then not scanned at all.
    """
    sums = sums or {table: row_sums(layer, table, t[table], as_of) for table in ROW_TABLES}
    parts = [
        _keyed_table(layer, "crm_cust_info", t["crm_cust_info"], "cst_id", "customer_key", {
            "untrimmed_names": q.padded("cst_firstname") | q.padded("cst_lastname")}),
        _keyed_table(layer, "crm_prd_info", t["crm_prd_info"], "prd_id", "product_key", {
            "product_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "product_dates": q.out_of_order([("prd_start_dt", "prd_end_dt")])}),
        *[_row_table(layer, table, sums[table]) for table in ROW_TABLES],
    ]
    if layer == "silver":
        orphans = check_orphan_locations(t["erp_loc_a101"], t["crm_cust_info"])
        parts.append(_totals(layer, "erp_loc_a101", orphans, {"location_orphans": F.count(F.lit(1))}))
    return _union(parts)


def quality_report(bronze: dict[str, DataFrame], silver_tables: dict[str, DataFrame], as_of: datetime,
                   sums: dict[str, dict[str, DataFrame]] | None = None) -> DataFrame:
    """``(layer, table_name, rule, violations)`` for the raw and the cleaned layer (``sums``: by layer)."""
    sums = sums or {}
    return layer_report("bronze", bronze, as_of, sums.get("bronze")).unionByName(
        layer_report("silver", silver_tables, as_of, sums.get("silver")))
