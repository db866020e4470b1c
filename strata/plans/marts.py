"""Analytic marts over the star schema.

Aggregations are pushed below the dimension joins wherever the grouping
allows it: the fact is first summed by the surrogate keys (and date part)
it groups by, so only one row per key combination -- not every sales line --
is shuffled to meet the dimension.  A hot customer or product then
contributes a handful of pre-aggregated rows instead of a third of the
table.  ``sum`` of partial sums keeps SQL semantics: NULL only when every
amount is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import fold_key
from strata.operators.joins import join_totals, versions_at
from strata.operators.keys import assign_keys, band_limits
from strata.session import shared_dir

# Sales lines that one task sums by groups of few lines each.
LINES_PER_TASK = 250_000
# At most so many repeated keys of a dimension are sent to every task.
BROADCAST_KEYS = 500_000


def _sum(c: str, name: str | None = None):
    return F.sum(c).alias(name or c)


def sales_by_country_category_year(fact: DataFrame, customers: DataFrame,
                                   products: DataFrame) -> DataFrame:
    """Sales amount, quantity and line count by country, category and order year."""
    partial = (fact.groupBy("customer_key", "product_key", F.year("order_date").alias("order_year"))
                   .agg(_sum("sales_amount"), _sum("quantity"),
                        F.count(F.lit(1)).alias("order_lines")))
    with_cat = partial.join(products.select("product_key", "category"), "product_key", "left")
    by_customer = (with_cat.groupBy("customer_key", "category", "order_year")
                           .agg(_sum("sales_amount"), _sum("quantity"), _sum("order_lines")))
    with_country = by_customer.join(customers.select("customer_key", "country"), "customer_key", "left")
    return (with_country.groupBy("country", "category", "order_year")
                        .agg(_sum("sales_amount"), _sum("quantity"), _sum("order_lines"))
                        .select("country", "category", F.col("order_year").cast("int"),
                                F.col("sales_amount").cast("long"), F.col("quantity").cast("long"),
                                F.col("order_lines").cast("long")))


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Amount, distinct orders, distinct customers and lines per month of order date.

    Lines are first summed by order and customer; only these sums are counted for
    distinct values.
    """
    orders = (fact.groupBy(F.trunc("order_date", "month").alias("month_start"), "order_number", "customer_key")
                  .agg(F.sum("sales_amount").alias("sales_amount"), F.count(F.lit(1)).alias("line_count")))
    return (orders.groupBy("month_start")
                  .agg(F.sum("sales_amount").cast("long").alias("sales_amount"),
                       F.countDistinct("order_number").alias("order_count"),
                       F.countDistinct("customer_key").alias("customer_count"),
                       F.sum("line_count").alias("line_count")))


def top_products_by_revenue(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Per order year, the ``n`` products with the greatest sales amount.

    The ``row_number() <= n`` filter lets Spark keep only the top ``n`` rows
    per year in each task before the shuffle, so the per-year window sees at
    most ``n`` rows per task.
    """
    totals = (fact.filter(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
                  .groupBy(F.year("order_date").alias("order_year"), "product_key")
                  .agg(F.sum("sales_amount").cast("long").alias("sales_amount"))
                  .filter(F.col("sales_amount").isNotNull()))
    w = Window.partitionBy("order_year").orderBy(F.col("sales_amount").desc(), F.col("product_key"))
    top = totals.withColumn("revenue_rank", F.row_number().over(w)).filter(F.col("revenue_rank") <= n)
    return (top.join(products.select("product_key", "product_number"), "product_key", "left")
               .select(F.col("order_year").cast("int"), F.col("revenue_rank").cast("int"),
                       "product_key", "product_number", "sales_amount"))


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: first and last order date, orders, lines and sales amount."""
    return (fact.filter(F.col("customer_key").isNotNull())
                .groupBy("customer_key")
                .agg(F.min("order_date").alias("first_order_date"),
                     F.max("order_date").alias("last_order_date"),
                     F.countDistinct("order_number").alias("order_count"),
                     F.count(F.lit(1)).alias("line_count"),
                     F.sum("sales_amount").cast("long").alias("sales_amount")))


def whole_years(start: str, end: str):
    """Whole years from ``start`` to ``end``: birthdays not yet reached do not count."""
    s, e = F.col(start), F.col(end)
    before = (F.month(e) * 100 + F.dayofmonth(e)) < (F.month(s) * 100 + F.dayofmonth(s))
    return F.year(e) - F.year(s) - F.when(before, 1).otherwise(0)


def sales_by_gender_and_age_band(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales amount and distinct customers by gender and ten-year age band at order date."""
    partial = (fact.groupBy("customer_key", "order_date")
                   .agg(F.sum("sales_amount").alias("sales_amount")))
    people = customers.select("customer_key", "gender", "birthdate")
    aged = (partial.join(people, "customer_key", "left")
                   .withColumn("age", whole_years("birthdate", "order_date")))
    band = F.when(F.col("age") >= 0, F.floor(F.col("age") / 10) * 10).cast("int")
    return (aged.groupBy("gender", band.alias("age_band"))
                .agg(F.sum("sales_amount").cast("long").alias("sales_amount"),
                     F.countDistinct("customer_key").alias("customers")))


def category_share_by_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of its order year's total sales amount."""
    partial = (fact.filter(F.col("order_date").isNotNull())
                   .groupBy(F.year("order_date").alias("order_year"), "product_key")
                   .agg(F.sum("sales_amount").alias("sales_amount")))
    by_cat = (partial.join(products.select("product_key", "category"), "product_key", "left")
                     .groupBy("order_year", "category")
                     .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("sales_amount")))
    year_total = F.sum("sales_amount").over(Window.partitionBy("order_year"))
    return by_cat.select(F.col("order_year").cast("int"), "category", "sales_amount",
                         (F.col("sales_amount").cast("double") / F.nullif(year_total, F.lit(0)))
                         .alias("share"))


def orphan_sales(fact: DataFrame) -> DataFrame:
    """Fact rows whose product or customer found no dimension row, counted in one scan."""
    counts = fact.agg(F.count_if(F.col("product_key").isNull()).alias("unknown_product"),
                      F.count_if(F.col("customer_key").isNull()).alias("unknown_customer"))
    return counts.select(F.expr("stack(2, 'unknown_product', unknown_product, "
                                "'unknown_customer', unknown_customer) AS (reason, fact_rows)"))


def sales_product_version_at_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each cleaned sales line with the product versions valid on its order date."""
    matched = versions_at(sales, "sls_prd_key", "sls_order_dt", products, "prd_key",
                          "prd_start_dt", "prd_end_dt", ["prd_id", "cat_id"])
    return matched.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "prd_id", "cat_id")


def shipping_delay_by_year(sales: DataFrame) -> DataFrame:
    """Per order year: lines with both dates, mean and longest days to ship, lines shipped after due.

    Reads cleaned sales lines directly; no dimension is needed, so there is
    one partial-then-final aggregation and no join.
    """
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    lines = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    return (lines.groupBy(F.year("sls_order_dt").alias("order_year"))
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.avg(days).alias("avg_ship_days"),
                      F.max(days).alias("max_ship_days"),
                      F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("shipped_after_due"))
                 .select(F.col("order_year").cast("int"), "line_count", "avg_ship_days",
                         F.col("max_ship_days").cast("int"), "shipped_after_due"))


def late_orders(sales: DataFrame) -> DataFrame:
    """Orders placed before an order with a smaller order number: late arrivals.

    Each order's date is its earliest non-NULL cleaned line date.  An order
    is late when that date is earlier than the latest date of any order with
    a smaller order number; ``days_late`` is the gap.  Order numbers compare
    as text (fixed-width numbers).  The running maximum over all earlier
    orders is computed across balanced range partitions, not in one task.
    """
    from strata.operators.windows import running_max_before
    orders = (sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_order_dt").isNotNull())
                   .groupBy("sls_ord_num").agg(F.min("sls_order_dt").alias("order_date")))
    ranged = running_max_before(orders, [F.col("sls_ord_num").asc()], "order_date", "latest_earlier_order_date")
    return (ranged.filter(F.col("order_date") < F.col("latest_earlier_order_date"))
                  .select("sls_ord_num", "order_date", "latest_earlier_order_date",
                          F.datediff("latest_earlier_order_date", "order_date").alias("days_late")))


def _sum_lines(sales: DataFrame, group: dict[str, Column], *sums: Column) -> DataFrame:
    """Cleaned sales lines summed by groups that hold few lines each, such as customer and month.

    Sums of a whole input split would be nearly as many as its lines, all in one task's
    memory.  Lines are therefore dealt by group first, to as many tasks as their number asks for.
    """
    tasks = max(int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")), sales.count() // LINES_PER_TASK)
    return sales.withColumns(group).repartition(tasks, *group).groupBy(*group).agg(*sums)


def _line_totals(sales: DataFrame, **group: Column) -> DataFrame:
    """Cleaned sales lines summed by folded product number, customer id and ``group``."""
    return _sum_lines(sales, {"__pk": fold_key("sls_prd_key"), "__cid": F.col("sls_cust_id"), **group},
                      F.sum("sls_sales").alias("sales_amount"), F.sum("sls_quantity").alias("quantity"),
                      F.count(F.lit(1)).alias("order_lines"))


def sales_by_country_category_year_from_lines(sales: DataFrame, customer_rows: DataFrame,
                                              product_rows: DataFrame) -> DataFrame:
    """:func:`sales_by_country_category_year` computed from cleaned lines, without the fact.

    The groups use dimension attributes only, never surrogate keys, so the
    fact need not be built.  Lines are first summed by product number,
    customer id and year; each partial row then meets every matching
    dimension row, as each fact row does, so a line counts once per matching
    product row and per matching customer row, exactly as in the fact.  The
    shuffles carry partial sums, not lines.
    """
    partial = _line_totals(sales, order_year=F.year("sls_order_dt"))
    measures = ["sales_amount", "quantity", "order_lines"]
    cats = product_rows.select(fold_key("product_number").alias("__pk"), "category")
    with_cat = join_totals(partial, cats, "__pk", ["category"], measures)
    by_cust = (with_cat.groupBy("__cid", "category", "order_year")
                       .agg(_sum("sales_amount"), _sum("quantity"), _sum("order_lines")))
    countries = customer_rows.select(F.col("customer_id").alias("__cid"), "country")
    with_country = join_totals(by_cust, countries, "__cid", ["country"], measures)
    return (with_country.groupBy("country", "category", "order_year")
                        .agg(_sum("sales_amount"), _sum("quantity"), _sum("order_lines"))
                        .select("country", "category", F.col("order_year").cast("int"),
                                F.col("sales_amount").cast("long"), F.col("quantity").cast("long"),
                                F.col("order_lines").cast("long")))


def category_share_by_year_from_lines(sales: DataFrame, customer_rows: DataFrame,
                                      product_rows: DataFrame) -> DataFrame:
    """:func:`category_share_by_year` computed from cleaned lines, without the fact.

    As in the fact, a line counts once per matching product row and once per
    matching customer row (once when none matches).
    """
    dated = sales.filter(F.col("sls_order_dt").isNotNull())
    partial = _line_totals(dated, order_year=F.year("sls_order_dt"))
    cats = product_rows.select(fold_key("product_number").alias("__pk"), "category")
    by_cust = (join_totals(partial, cats, "__pk", ["category"], ["sales_amount"])
               .groupBy("__cid", "order_year", "category").agg(_sum("sales_amount")))
    ids = customer_rows.select(F.col("customer_id").alias("__cid"))
    with_people = join_totals(by_cust, ids, "__cid", [], ["sales_amount"])
    by_cat = (with_people.groupBy("order_year", "category")
                         .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("sales_amount")))
    year_total = F.sum("sales_amount").over(Window.partitionBy("order_year"))
    return by_cat.select(F.col("order_year").cast("int"), "category", "sales_amount",
                         (F.col("sales_amount").cast("double") / F.nullif(year_total, F.lit(0)))
                         .alias("share"))


def monthly_sales_from_lines(sales: DataFrame, customer_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """:func:`monthly_sales` computed from cleaned lines, without the fact or any surrogate key.

    As in the fact, a line counts once per matching product row and once per matching
    customer row, and each of these customer rows is a customer.
    """
    month = F.trunc("sls_order_dt", "month")
    numbers = product_rows.select(fold_key("product_number").alias("__pk"))
    by_customer = (join_totals(_line_totals(sales, month_start=month), numbers, "__pk", [], ["sales_amount", "order_lines"])
                   .groupBy("__cid", "month_start").agg(_sum("sales_amount"), _sum("order_lines")))
    rows = (customer_rows.select(F.col("customer_id").alias("__cid")).filter(F.col("__cid").isNotNull())
                         .groupBy("__cid").agg(F.count(F.lit(1)).alias("customer_count")))
    times = F.coalesce("customer_count", F.lit(1))
    totals = by_customer.join(rows, "__cid", "left").select(
        "month_start", (F.col("sales_amount") * times).alias("sales_amount"), F.lit(0).alias("order_count"),
        F.coalesce("customer_count", F.lit(0)).alias("customer_count"), (F.col("order_lines") * times).alias("line_count"))
    orders = sales.groupBy(month.alias("month_start")).agg(F.countDistinct("sls_ord_num").alias("order_count")).select(
        "month_start", F.lit(None).cast("long").alias("sales_amount"), "order_count",
        F.lit(0).alias("customer_count"), F.lit(0).alias("line_count"))
    return totals.unionByName(orders).groupBy("month_start").agg(*[
        F.sum(name).cast("long").alias(name) for name in ("sales_amount", "order_count", "customer_count", "line_count")])


def _repeated_keys(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """Keys held by several dimension rows, with their number as ``<name>_rows``."""
    found = (rows.select(key.alias(name)).filter(F.col(name).isNotNull())
                 .groupBy(name).agg(F.count(F.lit(1)).alias(f"{name}_rows")).filter(F.col(f"{name}_rows") > 1))
    shared_dir(rows.sparkSession)
    found = found.checkpoint()
    return F.broadcast(found) if found.count() <= BROADCAST_KEYS else found


def monthly_totals_from_lines(sales: DataFrame, customer_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Amount and lines per month of :func:`monthly_sales`, computed from cleaned lines.

    As in the fact, a line counts once per pair of matching dimension rows.  Only keys that
    a dimension repeats change a line's weight, so lines meet these alone.
    """
    lines = sales.select(fold_key("sls_prd_key").alias("__pk"), F.col("sls_cust_id").alias("__cid"),
                         F.trunc("sls_order_dt", "month").alias("month_start"), "sls_sales")
    weighted = (lines.join(_repeated_keys(product_rows, fold_key("product_number"), "__pk"), "__pk", "left")
                     .join(_repeated_keys(customer_rows, F.col("customer_id"), "__cid"), "__cid", "left"))
    times = F.coalesce("__pk_rows", F.lit(1)) * F.coalesce("__cid_rows", F.lit(1))
    return weighted.groupBy("month_start").agg(F.sum(F.col("sls_sales") * times).cast("long").alias("sales_amount"),
                                               F.sum(times).cast("long").alias("line_count"))


def customer_cohorts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first order and month since: customers who ordered, their share of the cohort and their amount.

    Only customers of the cleaned table count.  Lines are summed by customer and
    month first, so a customer with very many lines adds one row per month.
    """
    dated = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    months = (_sum_lines(dated, {"sls_cust_id": F.col("sls_cust_id"), "month": F.trunc("sls_order_dt", "month")},
                         F.sum("sls_sales").alias("sales_amount"))
                   .join(customers.select(F.col("cst_id").alias("sls_cust_id")), "sls_cust_id", "left_semi"))
    first = months.groupBy("sls_cust_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.join(first, "sls_cust_id")
                    .groupBy("cohort_month", since.alias("months_since"))
                    .agg(F.count(F.lit(1)).alias("active_customers"), _sum("sales_amount")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        F.col("sales_amount").cast("long"))


def gross_margin_by_category_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per category and order year, each line costed at the version valid on its date.

    Lines are summed by product number and date before they meet the versions:
    equal ones take the same version.
    """
    known = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    quantity = F.col("sls_quantity").cast("long")
    lines = (sales.groupBy(fold_key("sls_prd_key").alias("__pk"), "sls_order_dt")
                  .agg(F.count(F.lit(1)).alias("line_count"), F.sum("sls_sales").alias("sales"),
                       F.sum(quantity).alias("quantity"),
                       F.sum(F.when(known, F.col("sls_sales"))).alias("known_sales"),
                       F.sum(F.when(known, quantity)).alias("known_quantity")))
    found = versions_at(lines, "__pk", "sls_order_dt", products, "prd_key", "prd_start_dt", "prd_end_dt",
                        ["prd_start_dt", "prd_id", "prd_cost", "cat_id"], fold_keys=True)
    # Structs compare field by field, NULL lowest.
    version = F.max(F.struct("prd_start_dt", "prd_id", "prd_cost", "cat_id")).alias("version")
    totals = [c for c in lines.columns if c not in ("__pk", "sls_order_dt")]
    costed = found.groupBy("__pk", "sls_order_dt").agg(version, *[F.first(c).alias(c) for c in totals])
    cost = F.col("version.prd_cost").cast("long")
    return (costed.groupBy(F.col("version.cat_id").alias("category_id"), F.year("sls_order_dt").alias("order_year"))
                  .agg(F.sum("line_count").alias("line_count"), F.sum("sales").alias("sales_amount"),
                       F.sum(F.col("quantity") * cost).alias("cost_amount"),
                       F.sum(F.col("known_sales") - F.col("known_quantity") * cost).alias("margin_amount")))


def reconcile_sales_layers(sales: DataFrame, customer_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Per order year, lines and amounts of the cleaned layer and of the fact, and what repeated dimension rows add.

    A line gives one fact row for each pair of matching dimension rows.  Their
    number follows from the rows per key, so the fact is not built.
    """
    lines = _line_totals(sales, order_year=F.year("sls_order_dt")).withColumnsRenamed(
        {"order_lines": "lines", "sales_amount": "amount"})

    def rows_per_key(rows, key, name):
        return rows.select(key).groupBy(name).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
    products = rows_per_key(product_rows, fold_key("product_number").alias("__pk"), "__pk")
    customers = rows_per_key(customer_rows, F.col("customer_id").alias("__cid"), "__cid")
    copies = F.coalesce("__pk_rows", F.lit(1)) * F.coalesce("__cid_rows", F.lit(1))
    matched = lines.join(products, "__pk", "left").join(customers, "__cid", "left").withColumn("copies", copies)
    totals = matched.groupBy("order_year").agg(
        F.sum("lines").alias("cleaned_lines"), F.sum(F.col("lines") * F.col("copies")).alias("fact_rows"),
        F.sum(F.when(F.col("copies") > 1, F.col("lines")).otherwise(0)).alias("repeated_lines"),
        F.sum("amount").alias("cleaned_amount"), F.sum(F.col("amount") * F.col("copies")).alias("fact_amount"))
    return totals.withColumn("excess_amount", F.col("fact_amount") - F.col("cleaned_amount"))


def customer_value_scores(sales: DataFrame, customers: DataFrame, bands: int = 5) -> DataFrame:
    """Buying customers scored from 1 to ``bands`` by last order date, number of orders and amount.

    A score counts the customers with a strictly smaller value, so equal values
    score alike.  Lines are summed by order first; a customer with very many lines
    adds one row per order.  The customers' totals are checkpointed, since each
    score sorts them.
    """
    dated = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    orders = _sum_lines(dated, {"customer_id": F.col("sls_cust_id"), "sls_ord_num": F.col("sls_ord_num")},
                        F.max("sls_order_dt").alias("last_order_date"), F.sum("sls_sales").alias("amount"))
    totals = (orders.groupBy("customer_id")
                    .agg(F.max("last_order_date").alias("last_order_date"),
                         F.count("sls_ord_num").alias("order_count"),
                         F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("sales_amount"))
                    .join(customers.select(F.col("cst_id").alias("customer_id")), "customer_id", "left_semi")
                    .select(F.col("customer_id").cast("long"), "last_order_date", "order_count", "sales_amount"))
    shared_dir(totals.sparkSession)
    totals = totals.checkpoint()

    def score(column):
        above = [(F.col(column) > F.lit(limit)).cast("int") for limit in band_limits(totals, column, bands)]
        return sum(above, F.lit(1))
    return totals.withColumns({"recency_score": score("last_order_date"), "frequency_score": score("order_count"),
                               "amount_score": score("sales_amount")})


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order: number of shared orders, confidence both ways and lift.

    A product counts once per order.  Only pairs of different products are
    formed, each of which is a row of the result or adds to one.
    """
    baskets = (sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
                    .select("sls_ord_num", fold_key("sls_prd_key").alias("product")).distinct())
    first = baskets.withColumnRenamed("product", "product_a")
    second = baskets.withColumnRenamed("product", "product_b")
    pairs = (first.join(second, "sls_ord_num").filter(F.col("product_a") < F.col("product_b"))
                  .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count")))
    orders = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    counted = (pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
                    .join(orders.toDF("product_b", "orders_b"), "product_b"))
    all_orders = baskets.agg(F.countDistinct("sls_ord_num")).scalar()
    confidence = F.col("order_count") / F.col("orders_a")
    return counted.select("product_a", "product_b", "order_count", confidence.alias("confidence_ab"),
                          (F.col("order_count") / F.col("orders_b")).alias("confidence_ba"),
                          (confidence / (F.col("orders_b") / all_orders)).alias("lift"))


def _median(values):
    ordered = F.array_sort(values)
    n = F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _month_forecasts(units, start: int):
    """Forecasts of the twelve months from position ``start`` of a monthly series, one array per method."""
    same_month = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda m: _median(
        F.transform(F.sequence(F.lit(1), F.lit(5)), lambda back: F.get(units, F.lit(start) - back * 12 + m))))
    level = _median(F.slice(units, start - 35, 36))
    return F.array(F.slice(units, start - 11, 12).cast("array<double>"), same_month.cast("array<double>"),
                   F.array_repeat(level, 12).cast("array<double>"))


def forecast_category_demand(sales: DataFrame, customer_rows: DataFrame, product_rows: DataFrame,
                             year: int = 2025, history: int = 9) -> DataFrame:
    """Units sold per category forecast for each month of ``year`` from the ``history`` years before it.

    Three simple forecasts compete: the same month of last year, the median of that
    month over five years, and the median month of three years.  Each category takes
    the one that would have been nearest for the last year of its history.  Units are
    those of the fact's rows: a line counts once per pair of matching dimension rows.
    ``history`` must be at least 6.
    """
    month = (F.year("sls_order_dt") - (year - history)) * 12 + F.month("sls_order_dt") - 1
    last = history * 12
    lines = _line_totals(sales.filter(F.year("sls_order_dt").between(year - history, year)), month=month).withColumnRenamed(
        "quantity", "units")
    categories = product_rows.select(fold_key("product_number").alias("__pk"), "category")
    by_customer = (join_totals(lines, categories, "__pk", ["category"], ["units"])
                   .groupBy("__cid", "category", "month").agg(_sum("units")))
    people = customer_rows.select(F.col("customer_id").alias("__cid"))
    monthly = (join_totals(by_customer, people, "__cid", [], ["units"])
               .groupBy("category", "month").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")))
    # At most one entry per month, so a category's series is short whatever it sells.
    series = (monthly.groupBy("category")
                     .agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("by_month"),
                          F.min("month").alias("first_month"))
                     .filter(F.col("first_month") < last)
                     .select("category", F.transform(F.sequence(F.lit(0), F.lit(last + 11)), lambda m: F.coalesce(
                         F.try_element_at("by_month", m), F.lit(0))).alias("units")))
    seen = F.slice("units", last - 11, 12)
    errors = F.transform("tried", lambda f: F.aggregate(
        F.zip_with(f, seen, lambda a, b: F.abs(a - b)), F.lit(0.0), lambda total, e: total + e))
    chosen = (series.withColumn("tried", _month_forecasts(F.col("units"), last - 12))
                    .withColumn("errors", errors)
                    .withColumn("best", F.array_position("errors", F.array_min("errors")).cast("int") - 1)
                    .withColumn("forecast", F.get(_month_forecasts(F.col("units"), last), F.col("best"))))
    return (chosen.select("category", "units", F.posexplode("forecast").alias("m", "forecast"))
                  .select("category", F.make_date(F.lit(year), F.col("m") + 1, F.lit(1)).alias("month_start"),
                          F.greatest("forecast", F.lit(0.0)).alias("forecast_units"),
                          F.get("units", F.col("m") + last).cast("long").alias("actual_units")))


def explain_sales_change(sales: DataFrame) -> DataFrame:
    """Each year's change in sales per product, split into units sold, price, and products that came or went.

    Lines need a date, an amount and a positive quantity.  Only years whose calendar
    year before has lines too are explained.  The volume effect is what the change in
    units would have brought at last year's average price, cut toward zero.
    """
    sums = (sales.filter("sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity > 0")
                 .groupBy(F.year("sls_order_dt").alias("order_year"), fold_key("sls_prd_key").alias("product"))
                 .agg(F.sum("sls_quantity").alias("units"), F.sum("sls_sales").alias("amount")))
    before = sums.select((F.col("order_year") + 1).alias("order_year"), "product",
                         F.col("units").alias("units_before"), F.col("amount").alias("amount_before"))
    years = sums.select("order_year").distinct()
    both = (sums.unionByName(before, allowMissingColumns=True).groupBy("order_year", "product")
                .agg(*[F.max(c).alias(c) for c in ("units", "amount", "units_before", "amount_before")])
                .join(years, "order_year", "left_semi")
                .join(years.select((F.col("order_year") + 1).alias("order_year")), "order_year", "left_semi"))
    kept = F.col("units").isNotNull() & F.col("units_before").isNotNull()
    volume = F.expr("CAST(units - units_before AS DECIMAL(19, 0)) * CAST(amount_before AS DECIMAL(19, 0)) DIV units_before")
    change = F.coalesce("amount", F.lit(0)) - F.coalesce("amount_before", F.lit(0))
    return both.select(
        "order_year", "product", F.coalesce("amount_before", F.lit(0)).alias("amount_before"), F.coalesce("amount", F.lit(0)).alias("amount"),
        F.when(kept, volume).otherwise(0).alias("volume_effect"), F.when(kept, change - volume).otherwise(0).alias("price_effect"),
        F.when(kept, 0).otherwise(change).cast("long").alias("range_effect"))


def recommend_products(sales: DataFrame, customers: DataFrame, current: DataFrame, year: int = 2025, offers: int = 5) -> DataFrame:
    """The products most bought in the year before ``year`` that a buyer has not bought yet, best first.

    ``current`` has the product numbers on sale.  Products are ranked once.  A buyer's offers are the first
    ranks missing among those bought, so buyers and products are never paired with each other.  ``bought_later``
    tells whether the buyer did buy the product in ``year``.
    """
    dated = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    lines = _sum_lines(dated, {"customer_id": F.col("sls_cust_id"), "product": fold_key("sls_prd_key")},
                       F.max(F.year("sls_order_dt") < year).alias("earlier"), F.max(F.year("sls_order_dt") == year).alias("later"),
                       F.max(F.year("sls_order_dt") == year - 1).alias("lately"))
    # Any dated line shows that a product was sold before, also one of an unknown buyer.
    sold = sales.filter(F.year("sls_order_dt") < year).select(fold_key("sls_prd_key").alias("product")).distinct()
    on_sale = current.select(fold_key("prd_key").alias("product")).distinct().join(sold, "product", "left_semi")
    buyers = customers.select(F.col("cst_id").alias("customer_id"))
    known = lines.join(buyers, "customer_id", "left_semi")
    popular = on_sale.join(known.groupBy("product").agg(F.count_if("lately").alias("buyers")), "product", "left")
    ranked = assign_keys(popular.select("product", F.coalesce("buyers", F.lit(0)).alias("buyers")),
                         [F.desc("buyers"), F.asc("product")], "place")
    n = ranked.count()
    bought = (known.filter("earlier").join(ranked, "product", "left").groupBy("customer_id")
                   .agg(F.collect_set("place").alias("places")))
    free = F.slice(F.array_except(F.sequence(F.lit(1).cast("long"), F.size("places") + F.lit(offers).cast("long")), "places"), 1, offers)
    offered = (bought.select("customer_id", F.posexplode(F.filter(free, lambda place: place <= n)).alias("at", "place"))
                     .join(ranked.select("place", "product"), "place"))
    later = known.filter("later").select("customer_id", "product", F.lit(True).alias("bought_later"))
    return offered.join(later, ["customer_id", "product"], "left").select(
        "customer_id", (F.col("at") + 1).cast("int").alias("offer_rank"), "product",
        F.coalesce("bought_later", F.lit(False)).alias("bought_later"))
