"""Declared schemas of the raw, cleaned and published tables.

Every column is nullable and nothing is a declared key; uniqueness is
checked afterwards by the quality rules.  Extracts bind fields by position,
so the column order here is the order of the fields in a delivered file.
"""

from pyspark.sql import types as T

# Maximum text length of every warehouse string column, in characters.
TEXT_LIMIT = 50

RAW = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

RAW_TABLES = tuple(RAW)

LOAD_STAMP = T.StructField("dwh_create_date", T.TimestampNTZType())

SILVER = {
    "crm_cust_info": T.StructType(RAW["crm_cust_info"].fields + [LOAD_STAMP]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("cat_id", T.StringType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.DateType()),
        T.StructField("prd_end_dt", T.DateType()),
        LOAD_STAMP,
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.DateType()),
        T.StructField("sls_ship_dt", T.DateType()),
        T.StructField("sls_due_dt", T.DateType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
        LOAD_STAMP,
    ]),
    "erp_cust_az12": T.StructType(RAW["erp_cust_az12"].fields + [LOAD_STAMP]),
    "erp_loc_a101": T.StructType(RAW["erp_loc_a101"].fields + [LOAD_STAMP]),
    "erp_px_cat_g1v2": T.StructType(RAW["erp_px_cat_g1v2"].fields + [LOAD_STAMP]),
}

# Gold columns with the description published alongside each one.
GOLD_COLUMNS = {
    "dim_customers": [
        ("customer_key", T.LongType(), "Surrogate key of the customer row, 1 to N in customer id order."),
        ("customer_id", T.LongType(), "Integer customer id from the CRM, used by sales lines."),
        ("customer_number", T.StringType(), "Alphanumeric customer number from the CRM, matched by the ERP."),
        ("first_name", T.StringType(), "First name, trimmed of leading and trailing spaces."),
        ("last_name", T.StringType(), "Last name, trimmed of leading and trailing spaces."),
        ("country", T.StringType(), "Country of residence from the ERP; NULL when the ERP has no location."),
        ("marital_status", T.StringType(), "Marital status label: Single, Married or n/a."),
        ("gender", T.StringType(), "Gender label: the CRM value, else the ERP value, else n/a."),
        ("birthdate", T.DateType(), "Birthdate from the ERP; future dates are blanked."),
        ("create_date", T.DateType(), "Date the customer row was created in the CRM."),
    ],
    "dim_products": [
        ("product_key", T.LongType(), "Surrogate key of the product row, 1 to N by start date and product number."),
        ("product_id", T.LongType(), "Id of the product version in the CRM."),
        ("product_number", T.StringType(), "Product number, the CRM product key without its category prefix."),
        ("product_name", T.StringType(), "Descriptive product name."),
        ("category_id", T.StringType(), "Category id taken from the first five characters of the product key."),
        ("category", T.StringType(), "Broad product category; NULL when the category id has no category row."),
        ("subcategory", T.StringType(), "Product subcategory within the category."),
        ("maintenance", T.StringType(), "Whether the product needs maintenance (Yes or No)."),
        ("cost", T.IntegerType(), "Unit cost in whole currency units; missing costs are 0."),
        ("product_line", T.StringType(), "Product line label: Mountain, Road, Other Sales, Touring or n/a."),
        ("start_date", T.DateType(), "First day the product version was on sale."),
    ],
    "fact_sales": [
        ("order_number", T.StringType(), "Sales order number; an order has one or more lines."),
        ("product_key", T.LongType(), "Surrogate key of the current product version; NULL when unknown."),
        ("customer_key", T.LongType(), "Surrogate key of the customer; NULL when unknown."),
        ("order_date", T.DateType(), "Date the order was placed; NULL when the source date is invalid."),
        ("shipping_date", T.DateType(), "Date the order line shipped."),
        ("due_date", T.DateType(), "Date payment was due."),
        ("sales_amount", T.IntegerType(), "Line amount in whole currency units, repaired to quantity times price."),
        ("quantity", T.IntegerType(), "Units ordered on the line."),
        ("price", T.IntegerType(), "Unit price in whole currency units, repaired when missing or not positive."),
    ],
}

GOLD = {
    name: T.StructType([T.StructField(c, t, True, {"comment": d}) for c, t, d in cols])
    for name, cols in GOLD_COLUMNS.items()
}
