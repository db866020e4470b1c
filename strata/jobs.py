"""One function per published query, each taking ``(spark, root)``.

``root`` is the folder holding the raw tables (``crm_cust_info``,
``crm_prd_info``, ``crm_sales_details``, ``erp_cust_az12``, ``erp_loc_a101``,
``erp_px_cat_g1v2`` and ``extract_lines``) as Parquet.  Each function returns
a lazy DataFrame unless it has to write (loads, publishes, streams); those
write into a fresh run folder under ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, decode, fill_default,
    int_to_date, null_after, repaired_measures, split_key, standardize, strip_chars, strip_prefix,
    trim_spaces,
)
from strata.operators import approx
from strata.operators.history import current_rows
from strata.operators.joins import lookup_keys
from strata.operators.keys import assign_keys
from strata.plans import checks, deliveries, gold, incremental, loads, marts, silver
from strata.schemas import RAW, RAW_TABLES, SILVER
from strata.session import run_folder
from strata.sources import extract
from strata.sources.tables import file_system, read_table, replace_table
from strata.streaming import delivery
from strata.streaming import sales as sales_streams

AS_OF = DEFAULT_AS_OF


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table under ``root`` with its declared columns and types."""
    return read_table(spark, root, name, RAW[name])


def _silver(spark, root, name):
    return silver.SILVER_BUILDS[name](raw(spark, root, name), AS_OF)


def _dims(spark, root):
    """Both dimensions, built concurrently: each is a chain of small eager jobs
    (hot-key checks, key assignment), and the two chains are independent."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(_customers, spark, root)
        products = pool.submit(_products, spark, root)
        return customers.result(), products.result()


def _customers(spark, root):
    return gold.dim_customers(_silver(spark, root, "crm_cust_info"), _silver(spark, root, "erp_cust_az12"),
                              _silver(spark, root, "erp_loc_a101"))


def _products(spark, root):
    return gold.dim_products(_silver(spark, root, "crm_prd_info"), _silver(spark, root, "erp_px_cat_g1v2"))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension, published to SQL by name."""
    return loads.publish(_customers(spark, root), "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension, published to SQL by name."""
    return loads.publish(_products(spark, root), "dim_products")


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact, published to SQL by name."""
    return loads.publish(_facts(spark, root)[0], "fact_sales")


def _facts(spark, root):
    customers, products = _dims(spark, root)
    fact = gold.fact_sales(_silver(spark, root, "crm_sales_details"), products, customers)
    return fact, customers, products


# --- cleaning expressions --------------------------------------------------

def _distinct_mapping(df: DataFrame, col: str, name: str, expr) -> DataFrame:
    return df.select(F.col(col).alias(name)).distinct().select(name, expr(F.col(name)))


def trim_text(spark: SparkSession, root: str) -> DataFrame:
    """Customer names without leading and trailing spaces."""
    return raw(spark, root, "crm_cust_info").select(
        "cst_id", "cst_key", trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"))


def decode_marital_status(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw marital status code with its label."""
    return _distinct_mapping(raw(spark, root, "crm_cust_info"), "cst_marital_status", "raw_value",
                             lambda c: decode(c, MARITAL_STATUS).alias("label"))


def decode_crm_gender(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw CRM gender code with its label."""
    return _distinct_mapping(raw(spark, root, "crm_cust_info"), "cst_gndr", "raw_value",
                             lambda c: decode(c, CRM_GENDER).alias("label"))


def decode_erp_gender(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw ERP gender value with its label."""
    return _distinct_mapping(raw(spark, root, "erp_cust_az12"), "gen", "raw_value",
                             lambda c: decode(c, ERP_GENDER).alias("label"))


def decode_product_line(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw product line code with its label."""
    return _distinct_mapping(raw(spark, root, "crm_prd_info"), "prd_line", "raw_value",
                             lambda c: decode(c, PRODUCT_LINE).alias("label"))


def standardize_country(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw country value with its standardized name."""
    return _distinct_mapping(raw(spark, root, "erp_loc_a101"), "cntry", "raw_value",
                             lambda c: standardize(c, COUNTRY_ALIASES).alias("country"))


def split_product_key(spark: SparkSession, root: str) -> DataFrame:
    """Each raw product key cut into category id and product number."""
    cat_id, number = split_key("prd_key")
    return raw(spark, root, "crm_prd_info").select("prd_id", "prd_key", cat_id.alias("cat_id"),
                                                   number.alias("product_number"))


def strip_nas_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ERP demographics id without one leading NAS."""
    return _distinct_mapping(raw(spark, root, "erp_cust_az12"), "cid", "cid",
                             lambda c: strip_prefix(c, "NAS").alias("clean_cid"))


def strip_key_separators(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ERP location id without hyphens."""
    return _distinct_mapping(raw(spark, root, "erp_loc_a101"), "cid", "cid",
                             lambda c: strip_chars(c, "-").alias("clean_cid"))


def fill_cost_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Product costs with missing values replaced by zero."""
    return raw(spark, root, "crm_prd_info").select("prd_id", "prd_cost",
                                                   fill_default("prd_cost", 0).alias("cost"))


def parse_int_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-NULL sales date key with the date it stands for."""
    sales = raw(spark, root, "crm_sales_details")
    keys = sales.select(F.explode(F.array("sls_order_dt", "sls_ship_dt", "sls_due_dt")).alias("date_int"))
    return (keys.filter(F.col("date_int").isNotNull()).distinct()
                .select("date_int", int_to_date("date_int").alias("date_value")))


def null_future_birthdates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct birthdate with future dates blanked."""
    b = raw(spark, root, "erp_cust_az12").select("bdate").filter(F.col("bdate").isNotNull()).distinct()
    return b.select("bdate", null_after("bdate", AS_OF).alias("clean_bdate"))


def repair_measures(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw measure triple with its repaired amount and price."""
    t = raw(spark, root, "crm_sales_details").select("sls_sales", "sls_quantity", "sls_price").distinct()
    amount, price = repaired_measures("sls_sales", "sls_quantity", "sls_price")
    return t.select("sls_sales", "sls_quantity", "sls_price", amount.alias("sales_out"),
                    price.alias("price_out"))


def gender_precedence(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (CRM label, ERP label) pair with the chosen gender."""
    rows = gold.customer_rows(_silver(spark, root, "crm_cust_info"), _silver(spark, root, "erp_cust_az12"),
                              _silver(spark, root, "erp_loc_a101"))
    return rows.select("crm_gender", "erp_gender", "gender").distinct()


# --- windows, keys and joins -----------------------------------------------

def latest_customer_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Newest raw CRM row per customer id."""
    return silver.latest_customers(raw(spark, root, "crm_cust_info"))


def customer_version_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Raw CRM rows numbered newest first within their customer id."""
    ranked = silver.customer_version_ranks(raw(spark, root, "crm_cust_info"))
    return ranked.select("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_create_date",
                         F.col("flag_last").cast("int"))


def product_validity_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each raw product version with its derived validity range."""
    return silver.product_validity(raw(spark, root, "crm_prd_info")).select(
        "prd_id", "prd_key", "start_date", "end_date")


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose derived validity is still open."""
    ranged = silver.product_validity(raw(spark, root, "crm_prd_info"))
    return current_rows(ranged, "end_date").select("prd_id", "prd_key", "start_date")


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers numbered 1..N by customer id."""
    customers = _silver(spark, root, "crm_cust_info").select(F.col("cst_id").alias("customer_id"))
    return assign_keys(customers, [F.col("customer_id").asc()], "customer_key").select(
        "customer_id", "customer_key")


def enrich_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers with ERP birthdate, gender and country."""
    return gold.enrich_customers(_silver(spark, root, "crm_cust_info"), _silver(spark, root, "erp_cust_az12"),
                                 _silver(spark, root, "erp_loc_a101"))


def resolve_product_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sales lines with the product dimension's surrogate key."""
    resolved = gold.resolve_product_keys(_silver(spark, root, "crm_sales_details"), _products(spark, root))
    return resolved.select("sls_ord_num", "sls_prd_key", "product_key")


# --- silver tables -----------------------------------------------------------

def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "crm_cust_info")


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "crm_prd_info")


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "crm_sales_details")


def silver_demographics(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "erp_cust_az12")


def silver_locations(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "erp_loc_a101")


def silver_categories(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "erp_px_cat_g1v2")


# --- marts -------------------------------------------------------------------

def _customer_rows(spark, root):
    return gold.customer_rows(_silver(spark, root, "crm_cust_info"), _silver(spark, root, "erp_cust_az12"),
                              _silver(spark, root, "erp_loc_a101"))


def _dimension_rows(spark, root):
    customers = _customer_rows(spark, root)
    products = gold.product_rows(_silver(spark, root, "crm_prd_info"), _silver(spark, root, "erp_px_cat_g1v2"))
    return customers, products


def sales_by_country_category_year(spark: SparkSession, root: str) -> DataFrame:
    """Sales amount, quantity and lines by country, category and order year.

    The same rows as grouping the star schema's fact; computed from the
    cleaned lines and dimension rows, since no surrogate key is grouped on.
    """
    customers, products = _dimension_rows(spark, root)
    return marts.sales_by_country_category_year_from_lines(_silver(spark, root, "crm_sales_details"),
                                                           customers, products)


def sales_product_version_at_order(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines matched to the product versions valid on their order date."""
    return marts.sales_product_version_at_order(_silver(spark, root, "crm_sales_details"),
                                                _silver(spark, root, "crm_prd_info"))


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without a product or customer dimension row."""
    # Only whether a line finds dimension rows counts, so these need no surrogate keys.
    return marts.orphan_sales(_fact_with(spark, root))


def products_without_category(spark: SparkSession, root: str) -> DataFrame:
    """Current products whose category id has no category row."""
    return gold.products_without_category(_products(spark, root), _silver(spark, root, "erp_px_cat_g1v2"))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales amount, orders, customers and lines per month, as over the star schema."""
    return marts.monthly_sales_from_lines(_silver(spark, root, "crm_sales_details"), *_dimension_rows(spark, root))


def _fact_with(spark, root, products=None, customers=None):
    """The fact with the keys of the given dimensions; the others only repeat lines, as their rows do."""
    if products is None:
        products = gold.product_rows(_silver(spark, root, "crm_prd_info"), _silver(spark, root, "erp_px_cat_g1v2")).withColumn(
            "product_key", F.lit(1))
    if customers is None:
        customers = _customer_rows(spark, root).withColumn("customer_key", F.lit(1))
    return gold.fact_sales(_silver(spark, root, "crm_sales_details"), products, customers, numbered=False)


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    products = _products(spark, root)
    return marts.top_products_by_revenue(_fact_with(spark, root, products=products), products)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_order_summary(_fact_with(spark, root, customers=_customers(spark, root)))


def sales_by_gender_and_age_band(spark: SparkSession, root: str) -> DataFrame:
    customers = _customers(spark, root)
    return marts.sales_by_gender_and_age_band(_fact_with(spark, root, customers=customers), customers)


def category_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of its order year's sales amount, as over the star schema."""
    customers, products = _dimension_rows(spark, root)
    return marts.category_share_by_year_from_lines(_silver(spark, root, "crm_sales_details"), customers, products)


# --- approximate summaries ---------------------------------------------------

def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per country of the customer dimension.

    The dimension's rows before numbering suffice: keys are not counted.
    """
    return approx.distinct_estimate(_customer_rows(spark, root), ["country"], "customer_id", "customers_estimate")


def approx_sales_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of fact line amounts per category."""
    customers, products = _dimension_rows(spark, root)
    # Every line meets each matching dimension row, as in the fact; no surrogate key is needed.
    by_category = lookup_keys(_silver(spark, root, "crm_sales_details"), "sls_prd_key", products, "product_number",
                              "category", fold_keys=True)
    lines = lookup_keys(by_category, "sls_cust_id", customers.withColumn("one", F.lit(1)), "customer_id", "one").select(
        "category", F.col("sls_sales").alias("sales_amount"))
    return approx.quantile_estimates(lines, ["category"], "sales_amount",
                                     {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "amount_count")


def approx_hot_products(spark: SparkSession, root: str) -> DataFrame:
    """Product numbers holding at least one percent of raw sales lines."""
    return approx.frequent_values(raw(spark, root, "crm_sales_details"), "sls_prd_key", 0.01,
                                  "est_lines", "est_share")


# --- quality checks ----------------------------------------------------------

def _raw_tables(spark, root, names=RAW_TABLES):
    return {n: raw(spark, root, n) for n in names}


def check_customer_key(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_customer_key(raw(spark, root, "crm_cust_info"))


def check_product_key(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_product_key(raw(spark, root, "crm_prd_info"))


def check_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_lookup_keys(_silver(spark, root, "erp_cust_az12"), _silver(spark, root, "erp_loc_a101"),
                                    _silver(spark, root, "erp_px_cat_g1v2"))


def check_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_whitespace(_raw_tables(spark, root, tuple(checks.WHITESPACE_COLUMNS)))


def profile_domains(spark: SparkSession, root: str) -> DataFrame:
    return checks.profile_domains(_raw_tables(spark, root, tuple(checks.DOMAIN_COLUMNS)))


def check_cost(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_cost(raw(spark, root, "crm_prd_info"))


def check_product_date_order(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_product_date_order(raw(spark, root, "crm_prd_info"))


def check_sales_date_order(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_sales_date_order(raw(spark, root, "crm_sales_details"))


def check_int_dates(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_int_dates(raw(spark, root, "crm_sales_details"))


def check_measures(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_measures(raw(spark, root, "crm_sales_details"))


def check_orphan_locations(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_orphan_locations(_silver(spark, root, "erp_loc_a101"),
                                         _silver(spark, root, "crm_cust_info"))


def check_orphan_locations_null_aware(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_orphan_locations(_silver(spark, root, "erp_loc_a101"),
                                         _silver(spark, root, "crm_cust_info"), null_aware=True)


def check_birthdate_range(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_birthdate_range(raw(spark, root, "erp_cust_az12"), AS_OF)


def check_text_length(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_text_length(_raw_tables(spark, root))


def check_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_duplicate_lines(raw(spark, root, "crm_sales_details"))


# --- extract ingest ----------------------------------------------------------

FILE_LINE = ("file_name", "line_no")


def _parsed(spark, root, table="extract_lines"):
    return extract.parse_lines(read_table(spark, root, table))


def ingest_product_extract(spark: SparkSession, root: str) -> DataFrame:
    """Good product extract lines of all deliveries as typed rows with their delivery, file and line."""
    return extract.typed_rows(_parsed(spark, root, "delivery_lines"), "crm_prd_info", ("delivery_date", *FILE_LINE))


def ingest_category_extract(spark: SparkSession, root: str) -> DataFrame:
    """Good category extract lines of all deliveries as typed rows with their delivery, file and line."""
    return extract.typed_rows(_parsed(spark, root, "delivery_lines"), "erp_px_cat_g1v2", ("delivery_date", *FILE_LINE))


def ingest_sales_extract(spark: SparkSession, root: str) -> DataFrame:
    """Good sales extract lines as typed rows with their file and line."""
    return extract.typed_rows(_parsed(spark, root), "crm_sales_details", FILE_LINE)


def ingest_customer_extract(spark: SparkSession, root: str) -> DataFrame:
    """Good CRM customer extract lines as typed rows with their file and line."""
    return extract.typed_rows(_parsed(spark, root), "crm_cust_info", FILE_LINE)


def ingest_location_extract(spark: SparkSession, root: str) -> DataFrame:
    """Good ERP location extract lines as typed rows with their file and line."""
    return extract.typed_rows(_parsed(spark, root), "erp_loc_a101", FILE_LINE)


def ingest_demographics_extract(spark: SparkSession, root: str) -> DataFrame:
    """Good ERP demographics extract lines as typed rows with their file and line."""
    return extract.typed_rows(_parsed(spark, root), "erp_cust_az12", FILE_LINE)


def quarantine_bad_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bad extract data lines, stored as the quarantine table of a raw load."""
    bronze_root = run_folder(spark, "quarantine")
    loads.load_bronze(spark, read_table(spark, root, "extract_lines"), bronze_root)
    return read_table(spark, bronze_root, loads.QUARANTINE)


# --- layer loads -------------------------------------------------------------

def load_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered extract lines into raw tables; per-file counts."""
    return loads.load_bronze(spark, read_table(spark, root, "extract_lines"), run_folder(spark, "bronze"))


def load_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the six cleaned tables from the raw tables; row count per table."""
    return loads.load_silver(spark, root, run_folder(spark, "silver"), AS_OF)


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw tables, then build, write and publish the gold datasets."""
    work = run_folder(spark, "gold")
    loads.load_silver(spark, root, f"{work}/silver", AS_OF)
    return loads.build_gold(spark, f"{work}/silver", f"{work}/gold")


def publish_gold_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the gold datasets by name; one row per published column."""
    build_gold(spark, root).collect()
    return loads.published_columns(spark)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per layer, table and rule, stored as a table.

    The cleaned layer is built in the same plan rather than written first;
    only the report is stored.
    """
    bronze = _raw_tables(spark, root)
    cleaned = {n: silver.SILVER_BUILDS[n](bronze[n], AS_OF) for n in RAW_TABLES}
    report_root = run_folder(spark, "quality")
    replace_table(checks.quality_report(bronze, cleaned, AS_OF), report_root, "quality_report")
    return read_table(spark, report_root, "quality_report")


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of a raw load of the delivery followed by a cleaned load."""
    work = run_folder(spark, "audit")
    audit = loads.Audit()
    try:
        loads.load_bronze(spark, read_table(spark, root, "extract_lines"), f"{work}/bronze", audit)
        loads.load_silver(spark, root, f"{work}/silver", AS_OF, audit=audit)
    except loads.LoadFailed:
        pass  # the audit says which table failed and why
    replace_table(audit.frame(spark), work, "load_audit")
    return read_table(spark, work, "load_audit")


def store_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Gold datasets stored as catalog tables; statistics of each column as a new session reads them."""
    work = run_folder(spark, "gold-tables")
    loads.load_silver(spark, root, f"{work}/silver", AS_OF)
    loads.build_gold(spark, f"{work}/silver", f"{work}/gold")
    loads.store_gold_tables(spark, f"{work}/gold")
    return loads.column_statistics(spark)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver, gold and quality report in dependency order; rows written per stage."""
    return loads.warehouse_refresh(spark, root, run_folder(spark, "refresh"), AS_OF)


def rerun_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """A cleaned load stopped after three tables, then resumed; row count per table."""
    silver_root = run_folder(spark, "rerun") + "/silver"
    loads.load_silver(spark, root, silver_root, AS_OF, tables=loads.SILVER_ORDER[:3])
    return loads.load_silver(spark, root, silver_root, AS_OF, skip_done=True)


def incremental_delivery_append(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw sales table after appending the delivered sales extract twice."""
    raw_root = run_folder(spark, "append")
    incremental.start_delivered_table(raw(spark, root, "crm_sales_details"), raw_root, "crm_sales_details")
    lines = read_table(spark, root, "extract_lines")
    incremental.append_delivery(spark, lines, raw_root)
    incremental.append_delivery(spark, lines, raw_root)
    return read_table(spark, raw_root, "crm_sales_details", RAW["crm_sales_details"])


def merge_customer_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Stored cleaned customers after merging the delivered customer extract twice."""
    silver_root = run_folder(spark, "merge")
    incremental.stored_customers(spark, raw(spark, root, "crm_cust_info"), silver_root, AS_OF)
    new_rows = extract.typed_rows(_parsed(spark, root), "crm_cust_info")
    incremental.merge_customers(spark, new_rows, silver_root, AS_OF)
    return incremental.merge_customers(spark, new_rows, silver_root, AS_OF)


# --- streams -----------------------------------------------------------------

def stream_silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales cleaned as a stream into an append-only table, run, restarted, read back."""
    work = run_folder(spark, "stream-silver")
    for _ in range(2):
        stream = sales_streams.raw_sales_stream(spark, root)
        sales_streams.clean_sales_stream(stream, f"{work}/silver_sales", f"{work}/checkpoint", AS_OF)
    return spark.read.schema(SILVER["crm_sales_details"]).parquet(f"{work}/silver_sales")


def stream_sales_by_order_date(spark: SparkSession, root: str) -> DataFrame:
    """Per order date line count and repaired amount, kept by a restartable stream."""
    work = run_folder(spark, "stream-by-date")
    for _ in range(2):
        stream = sales_streams.raw_sales_stream(spark, root)
        sales_streams.sales_by_order_date_stream(stream, work, f"{work}/checkpoint", AS_OF)
    return read_table(spark, work, "sales_by_order_date")


def stream_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of the four sales rules, kept by restartable streams."""
    work = run_folder(spark, "stream-quality")
    for _ in range(2):
        stream = sales_streams.raw_sales_stream(spark, root)
        sales_streams.quality_count_streams(stream, work, f"{work}/checkpoint")
    return sales_streams.quality_counts(spark, work)


def stream_delivery_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Per-file counts after delivered files land one at a time and the ingest restarts once."""
    work = run_folder(spark, "stream-delivery")
    arriving, landing, raw_root, checkpoint = (f"{work}/{x}" for x in ("arriving", "landing", "raw", "checkpoint"))
    names = delivery.write_delivery_files(read_table(spark, root, "extract_lines"), arriving)
    fs = file_system(spark, work)
    fs.mkdirs(landing)
    query = delivery.ingest_landing(spark, landing, raw_root, checkpoint)
    try:
        for i, name in enumerate(names):
            fs.mkdirs(f"{landing}/{name}".rpartition("/")[0])
            fs.rename(f"{arriving}/{name}", f"{landing}/{name}")
            query.processAllAvailable()
            if i == len(names) // 2:
                query.stop()
                query = delivery.ingest_landing(spark, landing, raw_root, checkpoint)
        query.processAllAvailable()
    finally:
        query.stop()
    return delivery.ingested_counts(spark, raw_root)


# --- added marts -------------------------------------------------------------

def customer_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each CRM customer's cleaned attributes by create date."""
    return silver.customer_attribute_history(raw(spark, root, "crm_cust_info"))


def shipping_delay_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per order year: lines, mean and longest days to ship, lines shipped after due."""
    return marts.shipping_delay_by_year(_silver(spark, root, "crm_sales_details"))


def late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders dated before an order with a smaller order number, with the gap in days."""
    return marts.late_orders(_silver(spark, root, "crm_sales_details"))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers by month of first order: how many order again in each later month, and for how much."""
    return marts.customer_cohorts(_silver(spark, root, "crm_sales_details"), _silver(spark, root, "crm_cust_info"))


def gross_margin_by_category_year(spark: SparkSession, root: str) -> DataFrame:
    """Sales, cost and margin per category and order year at the product version valid on the order date."""
    return marts.gross_margin_by_category_year(_silver(spark, root, "crm_sales_details"),
                                               _silver(spark, root, "crm_prd_info"))


def reconcile_sales_layers(spark: SparkSession, root: str) -> DataFrame:
    """How far repeated dimension rows inflate the fact against the cleaned layer, per order year."""
    return marts.reconcile_sales_layers(_silver(spark, root, "crm_sales_details"), *_dimension_rows(spark, root))


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Buying customers scored 1 to 5 on how recently, how often and for how much they ordered."""
    return marts.customer_value_scores(_silver(spark, root, "crm_sales_details"), _silver(spark, root, "crm_cust_info"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in the same orders, with confidence and lift."""
    return marts.products_bought_together(raw(spark, root, "crm_sales_details"))


def forecast_category_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units per category forecast for each month of 2025 from the nine years before, beside the actual units."""
    return marts.forecast_category_demand(_silver(spark, root, "crm_sales_details"), *_dimension_rows(spark, root))


def cleaning_effects(spark: SparkSession, root: str) -> DataFrame:
    """How many values of each raw column the cleaning keeps, changes, fills or blanks."""
    return silver.cleaning_effects(_raw_tables(spark, root), AS_OF)


def explain_sales_change(spark: SparkSession, root: str) -> DataFrame:
    """Each year's change in sales per product by units, price, and products that came or went."""
    return marts.explain_sales_change(_silver(spark, root, "crm_sales_details"))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Five products for every buyer that they had not bought before 2025."""
    products = _silver(spark, root, "crm_prd_info")
    return marts.recommend_products(_silver(spark, root, "crm_sales_details"), _silver(spark, root, "crm_cust_info"),
                                    current_rows(products, "prd_end_dt"))


# --- dated deliveries --------------------------------------------------------

def _with_raw_tables(spark, root, raw_root, names=RAW_TABLES):
    """The lines of all deliveries, after storing the given raw tables under ``raw_root``."""
    deliveries.start_raw_tables(_raw_tables(spark, root, names), raw_root)
    return read_table(spark, root, "delivery_lines")


def load_dated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """All deliveries appended to the stored raw tables; one row per delivery and file."""
    raw_root = run_folder(spark, "deliveries")
    return deliveries.load_deliveries(spark, _with_raw_tables(spark, root, raw_root), raw_root)


def persistent_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer surrogate keys that stay the same over all deliveries."""
    raw_root = run_folder(spark, "customer-keys")
    return deliveries.customer_keys(spark, _with_raw_tables(spark, root, raw_root, ("crm_cust_info",)), raw_root)


def warehouse_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries taken one by one through all layers; rows of every table after each."""
    work = run_folder(spark, "catch-up")
    return deliveries.catch_up(spark, _with_raw_tables(spark, root, f"{work}/raw"), work, AS_OF)


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each quality rule before and after every delivery."""
    work = run_folder(spark, "quality-trend")
    return deliveries.quality_trend(spark, _with_raw_tables(spark, root, f"{work}/raw"), work, AS_OF)


def restated_sales_months(spark: SparkSession, root: str) -> DataFrame:
    """Months whose published sales a later delivery changed."""
    work = run_folder(spark, "restated-months")
    return deliveries.restated_months(spark, _with_raw_tables(spark, root, f"{work}/raw"), work, AS_OF)


def customer_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """New and changed customers of the customer dimension after each delivery."""
    work = run_folder(spark, "customer-changes")
    return deliveries.customer_changes(spark, _with_raw_tables(spark, root, f"{work}/raw"), work, AS_OF)


def withdraw_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The first delivery taken back out of a caught-up warehouse; rows of every table before and after."""
    work = run_folder(spark, "withdraw")
    lines = _with_raw_tables(spark, root, f"{work}/raw")
    deliveries.catch_up(spark, lines, work, AS_OF)
    first = lines.agg(F.min("delivery_date")).first()[0]
    return deliveries.withdraw_delivery(spark, lines, first, work, AS_OF)


def recover_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bad delivery lines read again; those that only had wrong separators or quotes are loaded."""
    raw_root = run_folder(spark, "recover")
    return deliveries.recover_quarantined_lines(spark, _with_raw_tables(spark, root, raw_root), raw_root)
