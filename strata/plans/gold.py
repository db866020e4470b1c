"""Cleaned (silver) layer to the published star schema (gold).

``dim_customers`` and ``dim_products`` carry dense surrogate keys assigned
in a global order; ``fact_sales`` swaps the sales lines' business keys for
those surrogate keys.  Build the fact from the dimensions of the same run
(ideally their written copies) so that its keys point at published rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import fold_key, prefer
from strata.operators.history import current_rows
from strata.operators.joins import enrich, lookup_keys, lookup_numbered, lookup_small
from strata.operators.keys import assign_keys
from strata.schemas import GOLD


def publishable(df: DataFrame, dataset: str) -> DataFrame:
    """Cast to the dataset's declared columns and attach their descriptions."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
                       for f in GOLD[dataset].fields])


def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned customers with ERP birthdate, gender and country attached.

    Both ERP sources join on the folded customer number; unmatched customers
    keep NULLs and repeated ERP rows multiply the customer.
    """
    return enrich(customers, "cst_key", [
        (demographics, "cid", ["bdate", "gen"]),
        (locations, "cid", ["cntry"]),
    ]).select("cst_id", "cst_key", *keep, "bdate", "gen", "cntry")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension rows before numbering; keeps both gender inputs."""
    rich = enrich_customers(customers, demographics, locations,
                            keep=("cst_firstname", "cst_lastname", "cst_marital_status",
                                  "cst_gndr", "cst_create_date"))
    return rich.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"), F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "gen").alias("gender"), F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
        F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension, keyed 1..N by customer id, then the other columns."""
    rows = customer_rows(customers, demographics, locations).drop("crm_gender", "erp_gender")
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    return publishable(assign_keys(rows, order, "customer_key"), "dim_customers")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension rows before numbering: current versions with their category.

    The category table is small and Spark broadcasts it by its measured size;
    nothing forces a broadcast, so a large category table still joins.
    """
    rich = enrich(current_rows(products, "prd_end_dt"), "cat_id",
                  [(categories, "id", ["cat", "subcat", "maintenance"])])
    return rich.select(
        F.col("prd_id").alias("product_id"), F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"), F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"), F.col("subcat").alias("subcategory"), "maintenance",
        F.col("prd_cost").alias("cost"), F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, keyed by start date and product number."""
    rows = product_rows(products, categories)
    order = ([F.col("start_date").asc_nulls_first(), F.upper("product_number").asc_nulls_first(),
              F.col("product_id").asc_nulls_first()]
             + [F.col(c).asc_nulls_first() for c in rows.columns
                if c not in ("start_date", "product_id")])
    return publishable(assign_keys(rows, order, "product_key"), "dim_products")


def resolve_product_keys(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with the product dimension's surrogate key (NULL when unknown)."""
    return lookup_keys(sales, "sls_prd_key", products, "product_number", "product_key",
                       fold_keys=True)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, numbered: bool = True) -> DataFrame:
    """One row per cleaned sales line and matching dimension rows, with surrogate keys.

    Every sale links to the current product version, whatever its order date.  The
    dimensions are read at once to see how they can be sent to the lines, which then need no
    shuffle; if they are not ``numbered`` yet, all three are joined as they are.
    """
    products_of, customers_of = (lookup_small, lookup_numbered) if numbered else (lookup_keys, lookup_keys)
    with_product = products_of(sales, "sls_prd_key", products, "product_number", "product_key", fold_keys=True)
    with_both = customers_of(with_product, "sls_cust_id", customers, "customer_id", "customer_key")
    out = with_both.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))
    return publishable(out, "fact_sales")


def products_without_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Dimension products whose category id matches no category row."""
    ids = categories.select(fold_key("id").alias("__id")).filter(F.col("__id").isNotNull())
    missing = products.join(ids, fold_key(products["category_id"]) == F.col("__id"), "left_anti")
    return missing.select("product_key", "product_id", "product_number", "category_id")
