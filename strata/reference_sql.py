"""Reference SQL (DuckDB dialect) stating what many queries return.

Each constant is a complete query over the raw tables registered as views
under their own names (``crm_cust_info``, ``crm_prd_info``, ...).  The test
suite runs them in DuckDB and compares the results with the Spark jobs, so
the Spark plans are checked against an independent formulation.  The load
time of the cleaned layer is fixed at 2026-01-01 00:00:00.
"""

AS_OF_SQL = "TIMESTAMP '2026-01-01 00:00:00'"

_FOLD = "upper(rtrim({0}, ' '))"


def _fold(c: str) -> str:
    return _FOLD.format(c)


def _marital(c: str) -> str:
    return (f"CASE upper(trim({c}, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' "
            "ELSE 'n/a' END")


def _crm_gender(c: str) -> str:
    return f"CASE upper(trim({c}, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END"


def _erp_gender(c: str) -> str:
    return (f"CASE WHEN upper(trim({c}, ' ')) IN ('F', 'FEMALE') THEN 'Female' "
            f"WHEN upper(trim({c}, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END")


def _line(c: str) -> str:
    return (f"CASE upper(trim({c}, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' "
            "WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END")


def _country(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'n/a' WHEN upper({t}) = 'DE' THEN 'Germany' "
            f"WHEN upper({t}) IN ('US', 'USA') THEN 'United States' ELSE {t} END")


def _int_date(c: str) -> str:
    s = f"CAST({c} AS VARCHAR)"
    return (f"CASE WHEN {c} = 0 OR length({s}) <> 8 THEN NULL "
            f"ELSE CAST(try_strptime({s}, '%Y%m%d') AS DATE) END")


_SALES_OUT = ("CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price) "
              "THEN sls_quantity * abs(sls_price) ELSE sls_sales END")
_PRICE_OUT = ("CASE WHEN sls_price IS NULL OR sls_price <= 0 "
              "THEN CAST(sls_sales // NULLIF(sls_quantity, 0) AS INTEGER) ELSE sls_price END")

_CUSTOMER_ORDER = ("cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, "
                   "cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST")

# Common table expressions of the cleaned layer.
SILVER_CTES = f"""
latest_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY {_CUSTOMER_ORDER}) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) WHERE rn = 1),
s_customers AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         {_marital('cst_marital_status')} AS cst_marital_status, {_crm_gender('cst_gndr')} AS cst_gndr,
         cst_create_date, {AS_OF_SQL} AS dwh_create_date
  FROM latest_raw),
validity AS (
  SELECT *, CAST(prd_start_dt AS DATE) AS start_date,
         CAST(lead(prd_start_dt) OVER (PARTITION BY {_fold('prd_key')}
              ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                       prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                       prd_end_dt ASC NULLS FIRST) AS DATE) - 1
           AS end_date
  FROM crm_prd_info),
s_products AS (
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key,
         prd_nm, coalesce(prd_cost, 0) AS prd_cost, {_line('prd_line')} AS prd_line,
         start_date AS prd_start_dt, end_date AS prd_end_dt, {AS_OF_SQL} AS dwh_create_date
  FROM validity),
s_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, {_int_date('sls_order_dt')} AS sls_order_dt,
         {_int_date('sls_ship_dt')} AS sls_ship_dt, {_int_date('sls_due_dt')} AS sls_due_dt,
         {_SALES_OUT} AS sls_sales, sls_quantity, {_PRICE_OUT} AS sls_price, {AS_OF_SQL} AS dwh_create_date
  FROM crm_sales_details),
s_demographics AS (
  SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN CAST(bdate AS TIMESTAMP) > {AS_OF_SQL} THEN NULL ELSE bdate END AS bdate,
         {_erp_gender('gen')} AS gen, {AS_OF_SQL} AS dwh_create_date
  FROM erp_cust_az12),
s_locations AS (
  SELECT replace(cid, '-', '') AS cid, {_country('cntry')} AS cntry, {AS_OF_SQL} AS dwh_create_date
  FROM erp_loc_a101),
s_categories AS (
  SELECT id, cat, subcat, maintenance, {AS_OF_SQL} AS dwh_create_date FROM erp_px_cat_g1v2)
"""

GOLD_CTES = SILVER_CTES + f""",
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(NULLIF(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
         c.cst_create_date AS create_date, c.cst_gndr AS crm_gender, d.gen AS erp_gender
  FROM s_customers c
  LEFT JOIN s_demographics d ON {_fold('c.cst_key')} = {_fold('d.cid')}
  LEFT JOIN s_locations l ON {_fold('c.cst_key')} = {_fold('l.cid')}),
d_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
           first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
           marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST,
           create_date ASC NULLS FIRST) AS customer_key,
         customer_id, customer_number, first_name, last_name, country, marital_status, gender,
         birthdate, create_date
  FROM customer_rows),
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM s_products p LEFT JOIN s_categories c ON {_fold('p.cat_id')} = {_fold('c.id')}
  WHERE p.prd_end_dt IS NULL),
d_products AS (
  SELECT row_number() OVER (ORDER BY start_date ASC NULLS FIRST, upper(product_number) ASC NULLS FIRST,
           product_id ASC NULLS FIRST, product_number ASC NULLS FIRST, product_name ASC NULLS FIRST,
           category_id ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST,
           maintenance ASC NULLS FIRST, cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS product_key,
         *
  FROM product_rows),
f_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
         s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s
  LEFT JOIN d_products p ON {_fold('s.sls_prd_key')} = {_fold('p.product_number')}
  LEFT JOIN d_customers c ON s.sls_cust_id = c.customer_id)
"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


# --- cleaning expressions -------------------------------------------------

TRIM_TEXT = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname
FROM crm_cust_info
"""

DECODE_MARITAL_STATUS = f"""
SELECT raw_value, {_marital('raw_value')} AS label
FROM (SELECT DISTINCT cst_marital_status AS raw_value FROM crm_cust_info)
"""

DECODE_CRM_GENDER = f"""
SELECT raw_value, {_crm_gender('raw_value')} AS label
FROM (SELECT DISTINCT cst_gndr AS raw_value FROM crm_cust_info)
"""

DECODE_ERP_GENDER = f"""
SELECT raw_value, {_erp_gender('raw_value')} AS label
FROM (SELECT DISTINCT gen AS raw_value FROM erp_cust_az12)
"""

DECODE_PRODUCT_LINE = f"""
SELECT raw_value, {_line('raw_value')} AS label
FROM (SELECT DISTINCT prd_line AS raw_value FROM crm_prd_info)
"""

STANDARDIZE_COUNTRY = f"""
SELECT raw_value, {_country('raw_value')} AS country
FROM (SELECT DISTINCT cntry AS raw_value FROM erp_loc_a101)
"""

SPLIT_PRODUCT_KEY = """
SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS product_number
FROM crm_prd_info
"""

STRIP_NAS_PREFIX = """
SELECT cid, CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS clean_cid
FROM (SELECT DISTINCT cid FROM erp_cust_az12)
"""

STRIP_KEY_SEPARATORS = """
SELECT cid, replace(cid, '-', '') AS clean_cid FROM (SELECT DISTINCT cid FROM erp_loc_a101)
"""

FILL_COST_DEFAULTS = """
SELECT prd_id, prd_cost, coalesce(prd_cost, 0) AS cost FROM crm_prd_info
"""

PARSE_INT_DATES = f"""
SELECT date_int, {_int_date('date_int')} AS date_value
FROM (SELECT sls_order_dt AS date_int FROM crm_sales_details
      UNION SELECT sls_ship_dt FROM crm_sales_details
      UNION SELECT sls_due_dt FROM crm_sales_details)
WHERE date_int IS NOT NULL
"""

NULL_FUTURE_BIRTHDATES = f"""
SELECT bdate, CASE WHEN CAST(bdate AS TIMESTAMP) > {AS_OF_SQL} THEN NULL ELSE bdate END AS clean_bdate
FROM (SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate IS NOT NULL)
"""

REPAIR_MEASURES = f"""
SELECT sls_sales, sls_quantity, sls_price, {_SALES_OUT} AS sales_out, {_PRICE_OUT} AS price_out
FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details)
"""

# --- windows, keys and joins ----------------------------------------------

LATEST_CUSTOMER_PER_KEY = _with(SILVER_CTES, "SELECT * FROM latest_raw")

CUSTOMER_VERSION_RANKS = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_create_date,
       CAST(row_number() OVER (PARTITION BY cst_id ORDER BY {_CUSTOMER_ORDER}) AS INTEGER) AS flag_last
FROM crm_cust_info WHERE cst_id IS NOT NULL
"""

PRODUCT_VALIDITY_RANGES = _with(SILVER_CTES, "SELECT prd_id, prd_key, start_date, end_date FROM validity")

CURRENT_PRODUCTS = _with(SILVER_CTES,
                         "SELECT prd_id, prd_key, start_date FROM validity WHERE end_date IS NULL")

SURROGATE_KEYS = _with(SILVER_CTES, """
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY cst_id) AS customer_key FROM s_customers
""")

ENRICH_CUSTOMERS = _with(SILVER_CTES, f"""
SELECT c.cst_id, c.cst_key, d.bdate, d.gen, l.cntry
FROM s_customers c
LEFT JOIN s_demographics d ON {_fold('c.cst_key')} = {_fold('d.cid')}
LEFT JOIN s_locations l ON {_fold('c.cst_key')} = {_fold('l.cid')}
""")

GENDER_PRECEDENCE = _with(GOLD_CTES, """
SELECT DISTINCT crm_gender, erp_gender, gender FROM customer_rows
""")

# --- silver tables --------------------------------------------------------

SILVER_CUSTOMERS = _with(SILVER_CTES, "SELECT * FROM s_customers")
SILVER_PRODUCTS = _with(SILVER_CTES, "SELECT * FROM s_products")
SILVER_SALES = _with(SILVER_CTES, "SELECT * FROM s_sales")
SILVER_DEMOGRAPHICS = _with(SILVER_CTES, "SELECT * FROM s_demographics")
SILVER_LOCATIONS = _with(SILVER_CTES, "SELECT * FROM s_locations")
SILVER_CATEGORIES = _with(SILVER_CTES, "SELECT * FROM s_categories")

# --- gold and marts ---------------------------------------------------------

DIM_CUSTOMERS = _with(GOLD_CTES, "SELECT * FROM d_customers")

DIM_PRODUCTS = _with(GOLD_CTES, """
SELECT product_key, product_id, product_number, product_name, category_id, category, subcategory,
       maintenance, cost, product_line, start_date
FROM d_products
""")

FACT_SALES = _with(GOLD_CTES, "SELECT * FROM f_sales")

RESOLVE_PRODUCT_KEYS = _with(GOLD_CTES, f"""
SELECT s.sls_ord_num, s.sls_prd_key, p.product_key
FROM s_sales s LEFT JOIN d_products p ON {_fold('s.sls_prd_key')} = {_fold('p.product_number')}
""")

PRODUCTS_WITHOUT_CATEGORY = _with(GOLD_CTES, f"""
SELECT product_key, product_id, product_number, category_id FROM d_products p
WHERE NOT EXISTS (SELECT 1 FROM s_categories c WHERE {_fold('c.id')} = {_fold('p.category_id')})
""")

SALES_BY_COUNTRY_CATEGORY_YEAR = _with(GOLD_CTES, """
SELECT c.country, p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       count(*) AS order_lines
FROM f_sales f
LEFT JOIN d_customers c ON f.customer_key = c.customer_key
LEFT JOIN d_products p ON f.product_key = p.product_key
GROUP BY ALL
""")

SALES_PRODUCT_VERSION_AT_ORDER = _with(SILVER_CTES, f"""
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, p.prd_id, p.cat_id
FROM s_sales s LEFT JOIN s_products p
  ON {_fold('s.sls_prd_key')} = {_fold('p.prd_key')} AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
""")

ORPHAN_SALES = _with(GOLD_CTES, """
SELECT 'unknown_product' AS reason, count(*) FILTER (WHERE product_key IS NULL) AS fact_rows FROM f_sales
UNION ALL
SELECT 'unknown_customer', count(*) FILTER (WHERE customer_key IS NULL) FROM f_sales
""")

MONTHLY_SALES = _with(GOLD_CTES, """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, count(DISTINCT order_number) AS order_count,
       count(DISTINCT customer_key) AS customer_count, count(*) AS line_count
FROM f_sales GROUP BY 1
""")

def _with_more(ctes: str, extra: str, body: str) -> str:
    return f"WITH {ctes.strip()},\n{extra.strip()}\n{body.strip()}\n"


TOP_PRODUCTS_BY_REVENUE = _with_more(GOLD_CTES, """
totals AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_key,
         CAST(sum(sales_amount) AS BIGINT) AS sales_amount
  FROM f_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_year ORDER BY sales_amount DESC, product_key)
                 AS INTEGER) AS revenue_rank
  FROM totals WHERE sales_amount IS NOT NULL)
""", """
SELECT r.order_year, r.revenue_rank, r.product_key, p.product_number, r.sales_amount
FROM ranked r JOIN d_products p ON r.product_key = p.product_key
WHERE r.revenue_rank <= 10
""")

CUSTOMER_ORDER_SUMMARY = _with(GOLD_CTES, """
SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_number) AS order_count, count(*) AS line_count,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM f_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
""")

SALES_BY_GENDER_AND_AGE_BAND = _with_more(GOLD_CTES, """
aged AS (
  SELECT c.gender, f.customer_key, f.sales_amount,
         year(f.order_date) - year(c.birthdate)
           - CASE WHEN month(f.order_date) * 100 + day(f.order_date)
                       < month(c.birthdate) * 100 + day(c.birthdate) THEN 1 ELSE 0 END AS age
  FROM f_sales f LEFT JOIN d_customers c ON f.customer_key = c.customer_key)
""", """
SELECT gender, CAST(CASE WHEN age >= 0 THEN (age // 10) * 10 END AS INTEGER) AS age_band,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, count(DISTINCT customer_key) AS customers
FROM aged GROUP BY 1, 2
""")

CATEGORY_SHARE_BY_YEAR = _with_more(GOLD_CTES, """
by_category AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category,
         CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS sales_amount
  FROM f_sales f LEFT JOIN d_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
""", """
SELECT order_year, category, sales_amount,
       CAST(sales_amount AS DOUBLE) / NULLIF(sum(sales_amount) OVER (PARTITION BY order_year), 0) AS share
FROM by_category
""")

# --- quality checks --------------------------------------------------------

CHECK_CUSTOMER_KEY = """
SELECT cst_id, count(*) AS tot_count FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_PRODUCT_KEY = """
SELECT prd_id, count(*) AS tot_count FROM crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_LOOKUP_KEYS = _with(SILVER_CTES, f"""
SELECT table_name, key_value, count(*) AS tot_count FROM (
  SELECT 'erp_cust_az12' AS table_name, {_fold('cid')} AS key_value FROM s_demographics
  UNION ALL SELECT 'erp_loc_a101', {_fold('cid')} FROM s_locations
  UNION ALL SELECT 'erp_px_cat_g1v2', {_fold('id')} FROM s_categories)
GROUP BY 1, 2 HAVING count(*) > 1 OR key_value IS NULL
""")


CHECK_WHITESPACE = """
SELECT table_name, column_name, value, count(*) AS row_count FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_firstname', cst_firstname FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2)
WHERE value <> trim(value, ' ')
GROUP BY 1, 2, 3
"""

PROFILE_DOMAINS = """
SELECT table_name, column_name, value, count(*) AS row_count FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value
    FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2)
GROUP BY 1, 2, 3
"""

CHECK_COST = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

CHECK_PRODUCT_DATE_ORDER = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
"""

CHECK_SALES_DATE_ORDER = """
SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

_BAD_KEY = ("v <= 0 OR length(CAST(v AS VARCHAR)) <> 8 OR v < 19000101 OR v > 20500101")

CHECK_INT_DATES = f"""
SELECT column_name, NULLIF(v, 0) AS bad_value, count(*) AS row_count FROM (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS v FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details)
WHERE {_BAD_KEY}
GROUP BY 1, 2
"""

_BAD_TRIPLE = ("sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 "
               "OR sls_quantity <= 0 OR sls_price <= 0 OR sls_sales <> sls_quantity * sls_price")

CHECK_MEASURES = f"""
SELECT sls_sales, sls_quantity, sls_price, {_SALES_OUT} AS sales_out, {_PRICE_OUT} AS price_out
FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details WHERE {_BAD_TRIPLE})
"""

CHECK_ORPHAN_LOCATIONS = _with(SILVER_CTES, f"""
SELECT DISTINCT cid FROM s_locations l
WHERE cid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s_customers c WHERE {_fold('c.cst_key')} = {_fold('l.cid')})
""")

CHECK_ORPHAN_LOCATIONS_NULL_AWARE = _with(SILVER_CTES, f"""
SELECT DISTINCT cid FROM s_locations
WHERE {_fold('cid')} NOT IN (SELECT {_fold('cst_key')} FROM s_customers)
""")

CHECK_BIRTHDATE_RANGE = f"""
SELECT DISTINCT bdate FROM erp_cust_az12
WHERE bdate < DATE '1924-01-01' OR CAST(bdate AS TIMESTAMP) > {AS_OF_SQL}
"""

CHECK_DUPLICATE_LINES = """
SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""


# --- delivered extract lines ---------------------------------------------------

def _extract_sql() -> str:
    """CTE ``parsed``: data lines of delivered files with table, fields and first bad reason."""
    from strata.schemas import RAW, TEXT_LIMIT
    from pyspark.sql import types as T
    files = (("cust_info", "crm_cust_info"), ("sales_details", "crm_sales_details"),
             ("cust_az12", "erp_cust_az12"), ("loc_a101", "erp_loc_a101"))
    table_case = " ".join(f"WHEN file_name LIKE '%{frag}%' THEN '{t}'" for frag, t in files)
    reasons = []
    for _, t in files:
        fields = RAW[t].fields

        def v(i):
            return f"NULLIF(f[{i + 1}], '')"
        ints = [f"({v(i)} IS NOT NULL AND (NOT regexp_full_match({v(i)}, '-?[0-9]+') OR "
                f"try_cast({v(i)} AS {'BIGINT' if isinstance(fd.dataType, T.LongType) else 'INTEGER'}) IS NULL))"
                for i, fd in enumerate(fields) if isinstance(fd.dataType, (T.IntegerType, T.LongType))]
        dates = [f"({v(i)} IS NOT NULL AND (NOT regexp_full_match({v(i)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR "
                 f"try_strptime({v(i)}, '%Y-%m-%d') IS NULL))"
                 for i, fd in enumerate(fields) if isinstance(fd.dataType, T.DateType)]
        texts = [f"coalesce(length({v(i)}) > {TEXT_LIMIT}, false)"
                 for i, fd in enumerate(fields) if isinstance(fd.dataType, T.StringType)]
        parts = [f"WHEN len(f) <> {len(fields)} THEN 'field_count'"]
        if ints:
            parts.append(f"WHEN {' OR '.join(ints)} THEN 'bad_integer'")
        if dates:
            parts.append(f"WHEN {' OR '.join(dates)} THEN 'bad_date'")
        parts.append(f"WHEN {' OR '.join(texts)} THEN 'too_long'")
        reasons.append(f"WHEN table_name = '{t}' THEN CASE {' '.join(parts)} END")
    return f"""
split_lines AS (
  SELECT file_name, line_no, line, CASE {table_case} END AS table_name,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM extract_lines WHERE line_no > 1),
parsed AS (
  SELECT *, CASE {' '.join(reasons)} END AS reason FROM split_lines WHERE table_name IS NOT NULL)
"""


def _typed(table: str, keep_position: bool) -> str:
    from strata.schemas import RAW
    from pyspark.sql import types as T
    cols = []
    for i, fd in enumerate(RAW[table].fields):
        v = f"NULLIF(f[{i + 1}], '')"
        if isinstance(fd.dataType, T.DateType):
            v = f"CAST(strptime({v}, '%Y-%m-%d') AS DATE)"
        elif isinstance(fd.dataType, T.LongType):
            v = f"CAST({v} AS BIGINT)"
        elif isinstance(fd.dataType, T.IntegerType):
            v = f"CAST({v} AS INTEGER)"
        cols.append(f"{v} AS {fd.name}")
    pos = "file_name, line_no, " if keep_position else ""
    return f"SELECT {pos}{', '.join(cols)} FROM parsed WHERE table_name = '{table}' AND reason IS NULL"


EXTRACT_CTES = _extract_sql()

INGEST_SALES_EXTRACT = _with(EXTRACT_CTES, _typed("crm_sales_details", True))
INGEST_CUSTOMER_EXTRACT = _with(EXTRACT_CTES, _typed("crm_cust_info", True))
INGEST_LOCATION_EXTRACT = _with(EXTRACT_CTES, _typed("erp_loc_a101", True))
INGEST_DEMOGRAPHICS_EXTRACT = _with(EXTRACT_CTES, _typed("erp_cust_az12", True))

QUARANTINE_BAD_EXTRACT_LINES = _with(EXTRACT_CTES, """
SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
""")

LOAD_BRONZE = _with(EXTRACT_CTES, """
SELECT file_name, table_name, count(*) AS lines_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected
FROM parsed GROUP BY 1, 2
""")

STREAM_DELIVERY_INGEST = LOAD_BRONZE

INCREMENTAL_DELIVERY_APPEND = _with(EXTRACT_CTES, f"""
SELECT * FROM crm_sales_details
UNION ALL
{_typed("crm_sales_details", False)}
""")

MERGE_CUSTOMER_DELIVERY = _with(EXTRACT_CTES + ",\n" + SILVER_CTES.replace(
    "FROM crm_cust_info WHERE cst_id IS NOT NULL",
    "FROM (SELECT * FROM crm_cust_info UNION ALL " + _typed("crm_cust_info", False)
    + ") WHERE cst_id IS NOT NULL"), "SELECT * FROM s_customers")

# --- loads and reports ------------------------------------------------------------

LOAD_SILVER = _with(SILVER_CTES, """
SELECT 'crm_cust_info' AS table_name, count(*) AS row_count FROM s_customers
UNION ALL SELECT 'crm_prd_info', count(*) FROM s_products
UNION ALL SELECT 'crm_sales_details', count(*) FROM s_sales
UNION ALL SELECT 'erp_cust_az12', count(*) FROM s_demographics
UNION ALL SELECT 'erp_loc_a101', count(*) FROM s_locations
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM s_categories
""")

RERUN_AFTER_FAILURE = LOAD_SILVER

BUILD_GOLD = _with(GOLD_CTES, """
SELECT 'dim_customers' AS dataset_name, count(*) AS row_count FROM d_customers
UNION ALL SELECT 'dim_products', count(*) FROM d_products
UNION ALL SELECT 'fact_sales', count(*) FROM f_sales
""")


def _layer_report(layer: str, cust: str, prd: str, sales: str, demo: str) -> str:
    bad_key = "({0} <= 0 OR length(CAST({0} AS VARCHAR)) <> 8 OR {0} < 19000101 OR {0} > 20500101)"
    rows = [
        f"SELECT '{layer}' AS layer, 'crm_cust_info' AS table_name, 'customer_key' AS rule, "
        f"(SELECT count(*) FROM (SELECT cst_id FROM {cust} GROUP BY cst_id "
        f"HAVING count(*) > 1 OR cst_id IS NULL)) AS violations",
        f"SELECT '{layer}', 'crm_cust_info', 'untrimmed_names', count(*) FILTER (WHERE "
        f"cst_firstname <> trim(cst_firstname, ' ') OR cst_lastname <> trim(cst_lastname, ' ')) FROM {cust}",
        f"SELECT '{layer}', 'crm_prd_info', 'product_key', (SELECT count(*) FROM (SELECT prd_id FROM {prd} "
        f"GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL))",
        f"SELECT '{layer}', 'crm_prd_info', 'product_cost', count(*) FILTER (WHERE prd_cost IS NULL OR prd_cost < 0) "
        f"FROM {prd}",
        f"SELECT '{layer}', 'crm_prd_info', 'product_dates', count(*) FILTER (WHERE prd_end_dt < prd_start_dt) "
        f"FROM {prd}",
        f"SELECT '{layer}', 'crm_sales_details', 'sales_date_order', count(*) FILTER (WHERE "
        f"sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt) FROM {sales}",
        f"SELECT '{layer}', 'crm_sales_details', 'sales_measures', (SELECT count(*) FROM (SELECT DISTINCT "
        f"sls_sales, sls_quantity, sls_price FROM {sales} WHERE {_BAD_TRIPLE}))",
        f"SELECT '{layer}', 'erp_cust_az12', 'birthdate_range', count(*) FILTER (WHERE bdate < DATE '1924-01-01' "
        f"OR CAST(bdate AS TIMESTAMP) > {AS_OF_SQL}) FROM {demo}",
    ]
    if layer == "bronze":
        for col, rule in (("sls_order_dt", "order_date_keys"), ("sls_ship_dt", "ship_date_keys"),
                          ("sls_due_dt", "due_date_keys")):
            rows.append(f"SELECT '{layer}', 'crm_sales_details', '{rule}', count(*) FILTER (WHERE "
                        f"{bad_key.format(col)}) FROM {sales}")
    else:
        rows.append(f"SELECT '{layer}', 'erp_loc_a101', 'location_orphans', (SELECT count(*) FROM (SELECT DISTINCT "
                    f"cid FROM s_locations l WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_customers c "
                    f"WHERE {_fold('c.cst_key')} = {_fold('l.cid')})))")
    return "\nUNION ALL\n".join(rows)


QUALITY_REPORT = _with(SILVER_CTES, _layer_report(
    "bronze", "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12")
    + "\nUNION ALL\n" + _layer_report("silver", "s_customers", "s_products", "s_sales", "s_demographics"))

WAREHOUSE_REFRESH = _with(GOLD_CTES, f"""
SELECT 'silver' AS stage, table_name AS name, row_count FROM (
  SELECT 'crm_cust_info' AS table_name, count(*) AS row_count FROM s_customers
  UNION ALL SELECT 'crm_prd_info', count(*) FROM s_products
  UNION ALL SELECT 'crm_sales_details', count(*) FROM s_sales
  UNION ALL SELECT 'erp_cust_az12', count(*) FROM s_demographics
  UNION ALL SELECT 'erp_loc_a101', count(*) FROM s_locations
  UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM s_categories)
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM d_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM d_products
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM f_sales
UNION ALL SELECT 'quality', 'quality_report', CAST(20 AS BIGINT)
""")

# --- streams -------------------------------------------------------------------------

STREAM_SILVER_SALES = SILVER_SALES

STREAM_SALES_BY_ORDER_DATE = _with(SILVER_CTES, """
SELECT sls_order_dt AS order_date, count(*) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS sales_amount
FROM s_sales GROUP BY 1
""")

STREAM_QUALITY_COUNTS = f"""
SELECT 'order_date_key' AS rule, count(*) FILTER (WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8
       OR sls_order_dt < 19000101 OR sls_order_dt > 20500101) AS violations FROM crm_sales_details
UNION ALL SELECT 'date_order', count(*) FILTER (WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt)
  FROM crm_sales_details
UNION ALL SELECT 'measures', count(*) FILTER (WHERE {_BAD_TRIPLE}) FROM crm_sales_details
UNION ALL SELECT 'duplicate_line', (SELECT count(*) FROM crm_sales_details)
                                   - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details))
"""


def _text_length_sql() -> str:
    from strata.schemas import RAW, TEXT_LIMIT
    parts = [f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {f.name} AS value FROM {t}"
             for t, schema in RAW.items() for f in schema.fields if f.dataType.typeName() == "string"]
    return (f"SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS char_length, "
            f"count(*) AS row_count FROM (\n  " + "\n  UNION ALL ".join(parts)
            + f")\nWHERE length(value) > {TEXT_LIMIT}\nGROUP BY 1, 2, 3\n")


CHECK_TEXT_LENGTH = _text_length_sql()


# --- added marts ------------------------------------------------------------------

_HISTORY_ORDER = ("cst_create_date ASC NULLS FIRST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, "
                  "cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST")

CUSTOMER_ATTRIBUTE_HISTORY = f"""
WITH versions AS (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
       {_marital('cst_marital_status')} AS marital_status, {_crm_gender('cst_gndr')} AS gender,
       cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY {_HISTORY_ORDER}) - 1 AS valid_to,
       lead(1) OVER (PARTITION BY cst_id ORDER BY {_HISTORY_ORDER}) IS NULL AS is_current
FROM versions
"""

SHIPPING_DELAY_BY_YEAR = _with(SILVER_CTES, """
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS line_count,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER)
       AS max_ship_days, count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS shipped_after_due
FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
""")

LATE_ORDERS = _with_more(SILVER_CTES, """
orders AS (
  SELECT sls_ord_num, min(sls_order_dt) AS order_date FROM s_sales
  WHERE sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1),
ranged AS (
  SELECT *, max(order_date) OVER (ORDER BY sls_ord_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS latest_earlier_order_date
  FROM orders)
""", """
SELECT sls_ord_num, order_date, latest_earlier_order_date,
       CAST(latest_earlier_order_date - order_date AS INTEGER) AS days_late
FROM ranged WHERE order_date < latest_earlier_order_date
""")

CUSTOMER_VALUE_SCORES = _with_more(SILVER_CTES, """
totals AS (
  SELECT CAST(sls_cust_id AS BIGINT) AS customer_id, max(sls_order_dt) AS last_order_date,
         count(DISTINCT sls_ord_num) AS order_count, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount
  FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM s_customers) GROUP BY 1)
""", """
SELECT *, CAST(1 + (rank() OVER (ORDER BY last_order_date) - 1) * 5 // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (rank() OVER (ORDER BY order_count) - 1) * 5 // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (rank() OVER (ORDER BY sales_amount) - 1) * 5 // count(*) OVER () AS INTEGER) AS amount_score
FROM totals
""")

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH baskets AS (SELECT DISTINCT sls_ord_num AS o, {_fold('sls_prd_key')} AS p FROM crm_sales_details
                 WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
orders AS (SELECT p, count(*) AS n FROM baskets GROUP BY p),
pairs AS (SELECT a.p AS pa, b.p AS pb, count(*) AS n FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p
          GROUP BY 1, 2)
SELECT pa AS product_a, pb AS product_b, pairs.n AS order_count, pairs.n / x.n AS confidence_ab,
       pairs.n / y.n AS confidence_ba,
       (pairs.n / x.n) / (y.n / (SELECT count(DISTINCT o) FROM baskets)) AS lift
FROM pairs JOIN orders x ON x.p = pa JOIN orders y ON y.p = pb
"""

EXPLAIN_SALES_CHANGE = _with_more(SILVER_CTES, """
sums AS (
  SELECT year(sls_order_dt) AS y, upper(rtrim(sls_prd_key, ' ')) AS product, sum(sls_quantity) AS units, sum(sls_sales) AS amount
  FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity > 0 GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.y, b.y + 1) AS y, coalesce(a.product, b.product) AS product,
         a.units AS u1, b.units AS u0, coalesce(a.amount, 0) AS a1, coalesce(b.amount, 0) AS a0
  FROM sums a FULL JOIN sums b ON a.y = b.y + 1 AND a.product IS NOT DISTINCT FROM b.product),
effects AS (
  SELECT *, CASE WHEN u1 IS NOT NULL AND u0 IS NOT NULL
                 THEN ((u1 - u0) * a0)::HUGEINT // u0::HUGEINT ELSE 0 END AS volume
  FROM pairs WHERE y IN (SELECT y FROM sums) AND y - 1 IN (SELECT y FROM sums))""", """
SELECT CAST(y AS INTEGER) AS order_year, product, CAST(a0 AS BIGINT) AS amount_before, CAST(a1 AS BIGINT) AS amount,
       CAST(volume AS BIGINT) AS volume_effect,
       CAST(CASE WHEN u1 IS NOT NULL AND u0 IS NOT NULL THEN a1 - a0 - volume ELSE 0 END AS BIGINT) AS price_effect,
       CAST(CASE WHEN u1 IS NOT NULL AND u0 IS NOT NULL THEN 0 ELSE a1 - a0 END AS BIGINT) AS range_effect
FROM effects""")
