"""Raw (bronze) to cleaned (silver) transforms, one per source table.

Each ``silver_*`` function takes the raw DataFrame and the run's load time
and returns the cleaned DataFrame stamped with that time.  Only customers
change the row count (one row per customer id).  Only customers and
products shuffle (one window each); sales, demographics, locations and
categories are row-local projections.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE,
    decode, fill_default, fold_key, int_to_date, null_after, repaired_measures, split_key,
    standardize, strip_chars, strip_prefix, trim_spaces,
)
from strata.operators.history import derive_validity, keep_latest, newest_first, rank_versions
from strata.operators.windows import within_keys
from strata.schemas import SILVER

CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def with_load_stamp(df: DataFrame, as_of: datetime, name: str = "dwh_create_date") -> DataFrame:
    """Add the run's load time to every row, as written on the clock in whatever time zone this runs."""
    return df.withColumn(name, F.lit(as_of.replace(tzinfo=None).isoformat()).cast("timestamp_ntz"))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a silver table's declared columns, in order, cast to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER[table].fields])


def customer_order():
    """Newest create date first (NULL last), then the raw text columns ascending."""
    return newest_first("cst_create_date", CUSTOMER_TIEBREAK)


def latest_customers(raw: DataFrame) -> DataFrame:
    """Newest raw CRM row of each non-NULL customer id, untouched."""
    return keep_latest(raw, ["cst_id"], customer_order())


def customer_version_ranks(raw: DataFrame, name: str = "flag_last") -> DataFrame:
    """Every raw row with a customer id, numbered newest first within its id."""
    return rank_versions(raw.filter(F.col("cst_id").isNotNull()), ["cst_id"], customer_order(), name)


def clean_customers(latest: DataFrame) -> DataFrame:
    """Trim names and decode codes of already deduplicated customer rows."""
    return latest.withColumns({
        "cst_firstname": trim_spaces("cst_firstname"),
        "cst_lastname": trim_spaces("cst_lastname"),
        "cst_marital_status": decode("cst_marital_status", MARITAL_STATUS),
        "cst_gndr": decode("cst_gndr", CRM_GENDER),
    })


def silver_latest_customers(latest: DataFrame, as_of: datetime) -> DataFrame:
    """Cleaned customers from rows that are the newest of their ids already."""
    return conform(with_load_stamp(clean_customers(latest), as_of), "crm_cust_info")


def silver_customers(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Newest row per customer id, names trimmed, marital status and gender decoded."""
    return silver_latest_customers(latest_customers(raw), as_of)


def product_validity(raw: DataFrame) -> DataFrame:
    """Raw product rows with ``start_date`` and derived ``end_date``.

    Versions group by the full raw key, folded; the next version's start
    minus one day ends a version.  Ties on start break by ``prd_id``, then by the other columns.
    """
    order = [F.col(c).asc_nulls_first() for c in (
        "prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    return derive_validity(raw, fold_key("prd_key"), "prd_start_dt", order)


def clean_products(raw: DataFrame) -> DataFrame:
    """Split the key, fill missing cost, decode the line, derive validity dates.

    Validity is derived on the full raw key before it is split, so a product
    that moved category keeps one current version per raw key.
    """
    cat_id, number = split_key("prd_key")
    return product_validity(raw).withColumns({
        "cat_id": cat_id, "prd_key": number, "prd_cost": fill_default("prd_cost", 0),
        "prd_line": decode("prd_line", PRODUCT_LINE), "prd_start_dt": F.col("start_date"), "prd_end_dt": F.col("end_date")})


def silver_products(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Cleaned product versions, one per raw row."""
    return conform(with_load_stamp(clean_products(raw), as_of), "crm_prd_info")


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse the three date keys and repair amount and price; a row-local projection."""
    amount, price = repaired_measures("sls_sales", "sls_quantity", "sls_price")
    return raw.withColumns({
        "sls_order_dt": int_to_date("sls_order_dt"),
        "sls_ship_dt": int_to_date("sls_ship_dt"),
        "sls_due_dt": int_to_date("sls_due_dt"),
        "sls_sales": amount,
        "sls_price": price,
    })


def silver_sales(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Cleaned sales lines, one per raw line, exact repeats kept."""
    return conform(with_load_stamp(clean_sales(raw), as_of), "crm_sales_details")


def clean_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Strip the NAS prefix, blank future birthdates, decode gender."""
    return raw.withColumns({
        "cid": strip_prefix("cid", "NAS"),
        "bdate": null_after("bdate", as_of),
        "gen": decode("gen", ERP_GENDER),
    })


def silver_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Cleaned demographics, one per raw row."""
    return conform(with_load_stamp(clean_demographics(raw, as_of), as_of), "erp_cust_az12")


def clean_locations(raw: DataFrame) -> DataFrame:
    """Remove hyphens from ids and standardize the country."""
    return raw.withColumns({
        "cid": strip_chars("cid", "-"),
        "cntry": standardize("cntry", COUNTRY_ALIASES),
    })


def silver_locations(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Cleaned locations, one per raw row."""
    return conform(with_load_stamp(clean_locations(raw), as_of), "erp_loc_a101")


def silver_categories(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Categories copied unchanged, stamped with the load time."""
    return conform(with_load_stamp(raw, as_of), "erp_px_cat_g1v2")


SILVER_BUILDS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def cleaning_effects(raw: dict[str, DataFrame], as_of: datetime) -> DataFrame:
    """For every raw column, how many values the cleaning keeps, changes, fills (was NULL) or blanks (is NULL now).

    Each cleaned row is compared with the raw row it was made from, in one scan of each table.
    """
    cleaned = {
        "crm_cust_info": lambda df: clean_customers(latest_customers(df)), "crm_prd_info": clean_products,
        "crm_sales_details": clean_sales, "erp_cust_az12": lambda df: clean_demographics(df, as_of),
        "erp_loc_a101": clean_locations, "erp_px_cat_g1v2": lambda df: df,
    }
    parts = []
    for table, df in raw.items():
        rows = cleaned[table](df.withColumn("__raw", F.struct("*")))
        counts = []
        for name, kind in df.dtypes:
            before, after = F.col(f"__raw.{name}"), F.col(name)
            # A date key equals the date it writes as yyyyMMdd.
            same = before == (F.date_format(after, "yyyyMMdd").cast("int") if kind == "int" and "_dt" in name else after.cast(kind))
            counts.append(F.struct(
                F.lit(name).alias("column_name"), F.count_if(same | (before.isNull() & after.isNull())).alias("kept"),
                F.count_if(~same).alias("changed"), F.count_if(before.isNull() & after.isNotNull()).alias("filled"),
                F.count_if(before.isNotNull() & after.isNull()).alias("blanked")))
        parts.append(rows.agg(F.array(*counts).alias("c")).select(F.lit(table).alias("table_name"), F.inline("c")))
    return reduce(DataFrame.unionByName, parts)


def customer_attribute_history(raw: DataFrame) -> DataFrame:
    """Type-2 history of each customer id: one row per distinct raw version.

    Exact repeats collapse into one version.  Versions of an id are ordered
    oldest first (NULL create dates first), ties in the reverse of the
    newest-row order, so the last version is the row the cleaned customer
    table keeps (``is_current``).  A version is valid from its create date
    to the day before the next version's; the last one is open-ended.
    Attributes are shown cleaned: names trimmed, codes decoded.
    """
    versions = raw.filter(F.col("cst_id").isNotNull()).distinct()
    order = [F.col("cst_create_date").asc_nulls_first()] + [F.col(c).desc_nulls_last() for c in CUSTOMER_TIEBREAK]
    ranged = within_keys(versions, ["cst_id"], order, leads={"__next": F.col("cst_create_date")},
                         last="is_current")
    return ranged.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("first_name"), trim_spaces("cst_lastname").alias("last_name"),
        decode("cst_marital_status", MARITAL_STATUS).alias("marital_status"),
        decode("cst_gndr", CRM_GENDER).alias("gender"),
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.col("__next"), 1).alias("valid_to"), "is_current")
