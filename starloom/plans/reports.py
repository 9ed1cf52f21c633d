"""Sales, customer and product reports over the star schema in current mode.

Every report is an aggregate over the sales fact or a dimension, written with
built-in DataFrame operations so that Spark combines partial aggregates on the
map side before it shuffles. Revenue reports use the current-mode fact, in which
each cleansed sales line appears exactly once. Each ``*_job(spark, source_dir,
...)`` reads the raw tables under ``source_dir`` and returns the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import calendar_months, compare_key, completed_years, month_start
from starloom.operators.history import sequence_in_groups
from starloom.operators.lookup import left_lookup
from starloom.plans import incremental, refresh
from starloom.plans.gold import StarSchema, customer_rows, fact_sales_current, sales_by_source_keys, yearly_lines
from starloom.session import checkpoint_dir
from starloom.sources.warehouse import Warehouse


def monthly_revenue_by_category(sales: DataFrame, current_products: DataFrame) -> DataFrame:
    """Monthly revenue, units and orders per product category, from current product versions.

    ``current_products`` holds one row per normalized product number (column
    ``_pk``), so joining sales to it never multiplies lines.
    """
    categories = current_products.select("_pk", "category")
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    joined = left_lookup(dated, categories, compare_key(F.col("sls_prd_key")) == F.col("_pk"))
    return (joined.groupBy(month_start(F.col("sls_order_dt")).alias("month"), "category")
                  .agg(F.sum("sls_sales").alias("revenue"),
                       F.sum("sls_quantity").alias("quantity"),
                       F.count_distinct("sls_ord_num").alias("orders")))


MONTHLY_REVENUE_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS month, p.category,
       CAST(sum(s.sls_sales) AS BIGINT) AS revenue, CAST(sum(s.sls_quantity) AS BIGINT) AS quantity,
       count(DISTINCT s.sls_ord_num) AS orders
FROM clean_sales s
LEFT JOIN current_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
WHERE s.sls_order_dt IS NOT NULL
GROUP BY 1, 2"""


def monthly_revenue_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return monthly_revenue_by_category(star.clean_sales, star.current_products)


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def _rank_top(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose rank by ``value`` (1 + number of strictly larger values) is at most ``k``.

    The ``k``-th largest value comes from an ordered limit, which keeps ``k`` rows per
    partition; only the rows at or above it are then ranked. ``value`` is never NULL.
    """
    least = df.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value))
    w = Window.orderBy(F.col(value).desc())
    return df.where(F.col(value) >= least.scalar()).withColumn(f"{value}_rank", F.rank().over(w)).where(F.col(f"{value}_rank") <= k)


def top_products_by_revenue(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Best-selling products by revenue, ties sharing a rank (so maybe more than k rows)."""
    revenue = (fact.where(F.col("product_key").isNotNull())
                   .groupBy("product_key").agg(F.sum("sales_amount").alias("revenue"))
                   .where(F.col("revenue").isNotNull()))
    top = _rank_top(revenue, "revenue", k)
    return (top.join(products.select("product_key", "product_name"), "product_key")
               .select("product_key", "product_name", "revenue",
                       F.col("revenue_rank").cast("int").alias("revenue_rank")))


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT r.product_key, p.product_name, r.revenue, CAST(r.revenue_rank AS INTEGER) AS revenue_rank
FROM (SELECT product_key, revenue, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
      FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS revenue
            FROM fact_sales_current WHERE product_key IS NOT NULL GROUP BY product_key) t
      WHERE revenue IS NOT NULL) r
JOIN dim_products_current p USING (product_key)
WHERE r.revenue_rank <= 5"""


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Customers with the highest revenue, ties sharing a rank."""
    revenue = (fact.where(F.col("customer_key").isNotNull())
                   .groupBy("customer_key")
                   .agg(F.count_distinct("order_number").alias("orders"),
                        F.sum("sales_amount").alias("revenue"))
                   .where(F.col("revenue").isNotNull()))
    top = _rank_top(revenue, "revenue", k)
    names = customers.select("customer_key", "customer_number", "first_name", "last_name")
    return (top.join(names, "customer_key")
               .select("customer_key", "customer_number", "first_name", "last_name", "orders",
                       "revenue", F.col("revenue_rank").cast("int").alias("revenue_rank")))


TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT r.customer_key, c.customer_number, c.first_name, c.last_name, r.orders, r.revenue,
       CAST(r.revenue_rank AS INTEGER) AS revenue_rank
FROM (SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
      FROM (SELECT customer_key, count(DISTINCT order_number) AS orders,
                   CAST(sum(sales_amount) AS BIGINT) AS revenue
            FROM fact_sales_current WHERE customer_key IS NOT NULL GROUP BY customer_key) t
      WHERE revenue IS NOT NULL) r
JOIN dim_customer c USING (customer_key)
WHERE r.revenue_rank <= 10"""


def product_cost_ranges(products: DataFrame) -> DataFrame:
    """Current products per cost band, with the mean cost of each band."""
    band = (F.when(F.col("cost") < 100, "Below 100")
             .when(F.col("cost") <= 499, "100-499")
             .when(F.col("cost") <= 999, "500-999")
             .otherwise("1000 and above"))
    return (products.groupBy(band.alias("cost_range"))
                    .agg(F.count(F.lit(1)).alias("products"),
                         F.avg("cost").cast("double").alias("avg_cost")))


PRODUCT_COST_RANGES_SQL = """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost <= 499 THEN '100-499'
            WHEN cost <= 999 THEN '500-999' ELSE '1000 and above' END AS cost_range,
       count(*) AS products, avg(cost) AS avg_cost
FROM dim_products_current GROUP BY 1"""


def _as_of_date(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)[:10]).cast("date")


def age_group(age: Column) -> Column:
    return (F.when(age.isNull(), "Unknown").when(age < 20, "Under 20")
             .when(age < 30, "20-29").when(age < 40, "30-39").when(age < 50, "40-49")
             .otherwise("50 and above"))


def customer_age_groups(fact: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Customers and revenue per age group at ``as_of`` (default today).

    Sales are summed per customer key before they meet the dimension, so a
    customer with a huge share of lines contributes one pre-aggregated row.
    """
    sales = (fact.where(F.col("customer_key").isNotNull())
                 .groupBy("customer_key").agg(F.sum("sales_amount").alias("sales")))
    age = completed_years(F.col("birth_date"), _as_of_date(as_of))
    rows = customers.select("customer_key", "customer_id", age_group(age).alias("age_group"))
    joined = rows.join(sales, "customer_key", "left")
    return (joined.groupBy("age_group")
                  .agg(F.count_distinct("customer_id").alias("customers"),
                       F.sum("sales").alias("total_sales")))


def _completed_years_sql(birth: str, as_of: str) -> str:
    return (f"(year({as_of}) - year({birth}) - CASE WHEN month({as_of}) < month({birth}) OR "
            f"(month({as_of}) = month({birth}) AND day({as_of}) < day({birth})) THEN 1 ELSE 0 END)")


CUSTOMER_AGE_GROUPS_SQL = f"""
SELECT age_group, count(DISTINCT customer_id) AS customers, CAST(sum(s) AS BIGINT) AS total_sales
FROM (SELECT d.customer_id,
             CASE WHEN d.birth_date IS NULL THEN 'Unknown'
                  WHEN {_completed_years_sql('d.birth_date', 'current_date')} < 20 THEN 'Under 20'
                  WHEN {_completed_years_sql('d.birth_date', 'current_date')} < 30 THEN '20-29'
                  WHEN {_completed_years_sql('d.birth_date', 'current_date')} < 40 THEN '30-39'
                  WHEN {_completed_years_sql('d.birth_date', 'current_date')} < 50 THEN '40-49'
                  ELSE '50 and above' END AS age_group, f.s
      FROM dim_customer d
      LEFT JOIN (SELECT customer_key, sum(sales_amount) AS s FROM fact_sales_current
                 GROUP BY customer_key) f USING (customer_key)) t
GROUP BY age_group"""


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order number: customer, dates, line count, products, amount and units."""
    return (sales.groupBy(F.col("sls_ord_num").alias("order_number"))
                 .agg(F.min("sls_cust_id").alias("customer_id"),
                      F.min("sls_order_dt").alias("order_date"),
                      F.max("sls_ship_dt").alias("ship_date"),
                      F.count(F.lit(1)).alias("lines"),
                      F.count_distinct("sls_prd_key").alias("distinct_products"),
                      F.sum("sls_sales").alias("total_amount"),
                      F.sum("sls_quantity").alias("total_quantity")))


ORDER_SUMMARY_SQL = """
SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date,
       max(sls_ship_dt) AS ship_date, count(*) AS lines, count(DISTINCT sls_prd_key) AS distinct_products,
       CAST(sum(sls_sales) AS BIGINT) AS total_amount, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM clean_sales GROUP BY sls_ord_num"""


def shipping_performance_by_month(sales: DataFrame) -> DataFrame:
    """Days to ship, late lines and lines shipped before ordering, per order month."""
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    shipped = sales.where(o.isNotNull() & s.isNotNull())
    return (shipped.groupBy(month_start(o).alias("month"))
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.avg(F.datediff(s, o)).cast("double").alias("avg_days_to_ship"),
                        F.count(F.when(d.isNotNull() & (s > d), 1)).alias("late_lines"),
                        F.count(F.when(s < o, 1)).alias("early_shipped_lines")))


SHIPPING_PERFORMANCE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
       avg(datediff('day', sls_order_dt, sls_ship_dt)) AS avg_days_to_ship,
       count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt) AS late_lines,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_shipped_lines
FROM clean_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1"""


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers of each first-order month cohort active in each later month.

    Lines are reduced to distinct (customer, month) pairs first, so even the
    largest customer contributes at most one row per month to later steps.
    """
    active = (sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
                   .select(F.col("sls_cust_id").alias("customer"),
                           month_start(F.col("sls_order_dt")).alias("month"))
                   .distinct())
    cohorts = active.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (active.join(cohorts, "customer")
                      .groupBy("cohort_month",
                               calendar_months(F.col("cohort_month"), F.col("month"))
                               .alias("months_since"))
                      .agg(F.count(F.lit(1)).alias("active_customers")))
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size")


COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT sls_cust_id AS customer, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month
                FROM clean_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
     cohorts AS (SELECT customer, min(month) AS cohort_month FROM active GROUP BY customer),
     sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(*) AS active_customers, max(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (customer) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2"""


def product_pairs_in_orders(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Orders containing each unordered pair of different products, for pairs in >= min_orders.

    Each order's products are reduced to distinct (order, product) rows first; the
    pairs of one order come from a self-join on the order number, which adaptive
    execution splits when one order is unusually large.
    """
    items = (sales.where(F.col("sls_prd_key").isNotNull())
                  .select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product"))
                  .distinct())
    a = items.select("order", F.col("product").alias("product_a"))
    b = items.select("order", F.col("product").alias("product_b"))
    pairs = a.join(b, "order").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
                 .where(F.col("orders") >= min_orders))


PRODUCT_PAIRS_IN_ORDERS_SQL = """
WITH items AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM clean_sales WHERE sls_prd_key IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.o = b.o AND a.p < b.p
GROUP BY 1, 2 HAVING count(*) >= 2"""


def product_cost_history(products: DataFrame) -> DataFrame:
    """Cost change between consecutive versions of each product."""
    # Exact repeats share start and id; the rebuilt end date orders them the way the
    # validity rule did (earlier copies end the day before they start).
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first(),
             F.col("prd_end_dt").asc_nulls_last(), F.col("prd_cost").asc_nulls_first(),
             F.col("prd_nm").asc_nulls_first(), F.col("prd_line").asc_nulls_first()]
    ordered = sequence_in_groups(products, ["cat_id", "prd_key"], order, values=["prd_cost"])
    return ordered.select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt", "prd_cost",
        F.col("_seq").alias("version"), F.col("_prev_prd_cost").alias("previous_cost"),
        (F.col("prd_cost") - F.col("_prev_prd_cost")).alias("cost_change"))


PRODUCT_COST_HISTORY_SQL = """
SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt, prd_cost,
       CAST(row_number() OVER w AS INTEGER) AS version, lag(prd_cost) OVER w AS previous_cost,
       prd_cost - lag(prd_cost) OVER w AS cost_change
FROM clean_products
WINDOW w AS (PARTITION BY cat_id, prd_key
             ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_end_dt ASC NULLS LAST)"""


def new_customers_by_month(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """New CRM customers per month of record creation, and how many of them ever ordered."""
    ordering = (sales.where(F.col("sls_cust_id").isNotNull())
                     .select(F.col("sls_cust_id").alias("_ordered_id")).distinct())
    created = customers.where(F.col("cst_create_date").isNotNull())
    joined = created.join(ordering, F.col("cst_id") == F.col("_ordered_id"), "left")
    return (joined.groupBy(month_start(F.col("cst_create_date")).alias("month"))
                  .agg(F.count(F.lit(1)).alias("new_customers"),
                       F.count("_ordered_id").alias("ordering_customers")))


NEW_CUSTOMERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', c.cst_create_date) AS DATE) AS month, count(*) AS new_customers,
       count(o.id) AS ordering_customers
FROM clean_customers c
LEFT JOIN (SELECT DISTINCT sls_cust_id AS id FROM clean_sales WHERE sls_cust_id IS NOT NULL) o ON c.cst_id = o.id
WHERE c.cst_create_date IS NOT NULL GROUP BY 1"""


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and a HyperLogLog estimate of distinct customers per month."""
    rows = fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    return (rows.groupBy(month_start(F.col("order_date")).alias("month"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.approx_count_distinct("customer_key", rsd).cast("double")
                      .alias("approx_customers")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile order value per order year from a quantile sketch.

    The rank error of the sketch is at most 1 / ``accuracy`` of the year's orders.
    """
    valued = orders.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = (valued.groupBy(F.year("order_date").cast("int").alias("order_year"))
                 .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")))
    return agg.select("order_year", "orders",
                      *[F.col("_q")[i].cast("long").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Product numbers carrying at least ``share`` of all sales lines, with their line counts.

    The sales are read once. Each partition ships one count per product, however hot it is; the
    total is the sum of the counts.
    """
    counts = sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("est_lines"))
    checkpoint_dir(sales.sparkSession)
    counts = counts.checkpoint()
    total = counts.agg(F.sum("est_lines"))
    return counts.where(F.col("sls_prd_key").isNotNull() & (F.col("est_lines") >= F.lit(share) * total.scalar()))


HEAVY_HITTER_PRODUCTS_SQL = """
SELECT sls_prd_key, count(*) AS est_lines FROM clean_sales WHERE sls_prd_key IS NOT NULL
GROUP BY sls_prd_key HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean_sales)"""


def sales_by_product_line_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per product line and order year; unknown products form a NULL line.

    The fact is aggregated per (year, product key) before it meets the dimension.
    """
    per_product = (_dated(fact).groupBy(F.year("order_date").cast("int").alias("order_year"),
                                        "product_key")
                               .agg(F.sum("sales_amount").alias("s"),
                                    F.sum("quantity").alias("q")))
    lines = products.select("product_key", "product_line")
    joined = left_lookup(per_product, lines.withColumnRenamed("product_key", "_pk_key"),
                         F.col("product_key") == F.col("_pk_key"))
    return (joined.groupBy("order_year", "product_line")
                  .agg(F.sum("s").alias("total_sales"), F.sum("q").alias("total_quantity"),
                       F.count("product_key").alias("products")))


SALES_BY_PRODUCT_LINE_YEAR_SQL = """
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_line,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.product_key) AS products
FROM fact_sales_current f LEFT JOIN dim_products_current p USING (product_key)
WHERE f.order_date IS NOT NULL GROUP BY 1, 2"""


def customer_gender_country_mix(customers: DataFrame) -> DataFrame:
    """Customers and dimension rows per (country, gender)."""
    return (customers.groupBy("country", "gender")
                     .agg(F.count_distinct("customer_id").alias("customers"),
                          F.count(F.lit(1)).alias("dimension_rows")))


CUSTOMER_GENDER_COUNTRY_MIX_SQL = """
SELECT country, gender, count(DISTINCT customer_id) AS customers, count(*) AS dimension_rows
FROM dim_customer GROUP BY 1, 2"""


def first_order_lag(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Days from CRM record creation to first order, per customer who ordered."""
    first = (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
                  .groupBy(F.col("sls_cust_id").alias("cst_id"))
                  .agg(F.min("sls_order_dt").alias("first_order_date")))
    return (customers.select("cst_id", "cst_create_date").join(first, "cst_id")
                     .select("cst_id", "cst_create_date", "first_order_date",
                             F.datediff("first_order_date", "cst_create_date").cast("int")
                              .alias("lag_days")))


FIRST_ORDER_LAG_SQL = """
SELECT c.cst_id, c.cst_create_date, f.first_order_date,
       CAST(datediff('day', c.cst_create_date, f.first_order_date) AS INTEGER) AS lag_days
FROM clean_customers c
JOIN (SELECT sls_cust_id, min(sls_order_dt) AS first_order_date FROM clean_sales
      WHERE sls_order_dt IS NOT NULL GROUP BY sls_cust_id) f ON c.cst_id = f.sls_cust_id"""


def _customer_totals(fact: DataFrame) -> DataFrame:
    """Per customer key: orders, sales, units, products and first/last order date."""
    rows = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    return (rows.groupBy("customer_key")
                .agg(F.count_distinct("order_number").alias("total_orders"),
                     F.sum("sales_amount").alias("total_sales"),
                     F.sum("quantity").alias("total_quantity"),
                     F.count_distinct("product_key").alias("total_products"),
                     F.min("order_date").alias("first_order_date"),
                     F.max("order_date").alias("last_order_date")))


def customer_report(fact: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Per-customer behaviour: orders, revenue, units, products, recency, lifespan and spend."""
    as_of_date = _as_of_date(as_of)
    totals = _customer_totals(fact)
    dim = customers.select("customer_key", "customer_number", "first_name", "last_name",
                           "birth_date")
    lifespan = calendar_months(F.col("first_order_date"), F.col("last_order_date"))
    out = totals.join(dim, "customer_key", "left").select(
        "customer_key", "customer_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        completed_years(F.col("birth_date"), as_of_date).alias("age"),
        "total_orders", "total_sales", "total_quantity", "total_products",
        "first_order_date", "last_order_date",
        lifespan.alias("lifespan_months"),
        calendar_months(F.col("last_order_date"), as_of_date).alias("recency_months"),
        F.try_divide(F.col("total_sales").cast("double"), F.col("total_orders"))
         .alias("avg_order_value"),
        F.when(lifespan == 0, F.col("total_sales").cast("double"))
         .otherwise(F.try_divide(F.col("total_sales").cast("double"), lifespan))
         .alias("avg_monthly_spend"))
    return out


_CUSTOMER_TOTALS_SQL = """
customer_totals AS (
  SELECT customer_key, count(DISTINCT order_number) AS total_orders,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         count(DISTINCT product_key) AS total_products, min(order_date) AS first_order_date,
         max(order_date) AS last_order_date,
         CAST((year(max(order_date)) - year(min(order_date))) * 12
              + month(max(order_date)) - month(min(order_date)) AS INTEGER) AS lifespan_months
  FROM fact_sales_current WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_key)"""

CUSTOMER_REPORT_SQL = f"""
WITH {_CUSTOMER_TOTALS_SQL}
SELECT t.customer_key, d.customer_number, d.first_name || ' ' || d.last_name AS customer_name,
       CAST({_completed_years_sql('d.birth_date', 'current_date')} AS INTEGER) AS age,
       t.total_orders, t.total_sales, t.total_quantity, t.total_products, t.first_order_date,
       t.last_order_date, t.lifespan_months,
       CAST((year(current_date) - year(t.last_order_date)) * 12 + month(current_date)
            - month(t.last_order_date) AS INTEGER) AS recency_months,
       CAST(t.total_sales AS DOUBLE) / nullif(t.total_orders, 0) AS avg_order_value,
       CASE WHEN t.lifespan_months = 0 THEN CAST(t.total_sales AS DOUBLE)
            ELSE CAST(t.total_sales AS DOUBLE) / t.lifespan_months END AS avg_monthly_spend
FROM customer_totals t LEFT JOIN dim_customer d USING (customer_key)"""


def customer_segments(fact: DataFrame, min_months: int = 12,
                      spend_limit: int = 5000) -> DataFrame:
    """Ordering customers labelled VIP, Regular or New, with counts and sales per label."""
    totals = _customer_totals(fact)
    lifespan = calendar_months(F.col("first_order_date"), F.col("last_order_date"))
    seg = (F.when((lifespan >= min_months) & (F.col("total_sales") > spend_limit), "VIP")
            .when((lifespan >= min_months) & (F.col("total_sales") <= spend_limit), "Regular")
            .otherwise("New"))
    return (totals.groupBy(seg.alias("segment"))
                  .agg(F.count(F.lit(1)).alias("customers"),
                       F.sum("total_sales").alias("total_sales")))


CUSTOMER_SEGMENTS_SQL = f"""
WITH {_CUSTOMER_TOTALS_SQL}
SELECT CASE WHEN lifespan_months >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan_months >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS segment,
       count(*) AS customers, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM customer_totals GROUP BY 1"""


def _product_totals(fact: DataFrame, bought: DataFrame | None = None) -> DataFrame:
    """Per product key: orders, customers, sales, units, first and last sale and mean price.

    Customers are counted in ``bought``, by default the fact itself. Counting them apart from the
    orders spares Spark a copy of every line for each of the two distinct counts.
    """
    def dated(lines: DataFrame) -> DataFrame:
        return lines.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())

    price = F.when((F.col("quantity") > 0) & F.col("sales_amount").isNotNull(),
                   F.col("sales_amount") / F.col("quantity"))
    totals = (dated(fact).groupBy("product_key")
              .agg(F.count_distinct("order_number").alias("total_orders"),
                   F.sum("sales_amount").alias("total_sales"),
                   F.sum("quantity").alias("total_quantity"),
                   F.min("order_date").alias("first_sale_date"),
                   F.max("order_date").alias("last_sale_date"),
                   F.avg(price).cast("double").alias("avg_selling_price")))
    customers = (dated(fact if bought is None else bought).groupBy(F.col("product_key").alias("_bought"))
                 .agg(F.count_distinct("customer_key").alias("_customers")))
    return totals.join(customers, F.col("product_key") == F.col("_bought"), "left").select(
        *totals.columns, F.coalesce("_customers", F.lit(0)).cast("long").alias("total_customers"))


def _describe_products(totals: DataFrame, products: DataFrame, as_of) -> DataFrame:
    dim = products.select("product_key", "product_name", "category", "subcategory", "cost")
    return totals.join(dim, "product_key", "left").select(
        "product_key", "product_name", "category", "subcategory", "cost", "total_orders",
        "total_customers", "total_sales", "total_quantity", "first_sale_date", "last_sale_date",
        calendar_months(F.col("first_sale_date"), F.col("last_sale_date")).alias("lifespan_months"),
        calendar_months(F.col("last_sale_date"), _as_of_date(as_of)).alias("recency_months"),
        "avg_selling_price")


def product_report(fact: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """Per-product performance: orders, customers, revenue, units, price, recency and lifespan."""
    return _describe_products(_product_totals(fact), products, as_of)


def product_report_of_lines(lines: DataFrame, products: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """``product_report`` of lines keyed by product number and customer id.

    Lines are summed per product number before they meet ``products``, whose numbers don't repeat.
    Only product numbers and customer ids meet ``customers``, as unknown customers don't count.
    """
    known = customers.select(F.col("customer_id").alias("_known"))
    bought = left_lookup(lines.select("product_key", "customer_key", "order_date"), known,
                         F.col("customer_key") == F.col("_known")).where(F.col("_known").isNotNull())
    totals = _product_totals(lines, bought).withColumnRenamed("product_key", "_number")
    keys = products.select(compare_key(F.col("product_number")).alias("_number"), "product_key")
    return _describe_products(totals.join(keys, "_number"), products, as_of)


_PRODUCT_TOTALS_SQL = """
product_totals AS (
  SELECT product_key, count(DISTINCT order_number) AS total_orders,
         count(DISTINCT customer_key) AS total_customers,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
         avg(CASE WHEN quantity > 0 AND sales_amount IS NOT NULL
                  THEN CAST(sales_amount AS DOUBLE) / quantity END) AS avg_selling_price
  FROM fact_sales_current WHERE product_key IS NOT NULL AND order_date IS NOT NULL
  GROUP BY product_key)"""

PRODUCT_REPORT_SQL = f"""
WITH {_PRODUCT_TOTALS_SQL}
SELECT t.product_key, p.product_name, p.category, p.subcategory, p.cost, t.total_orders,
       t.total_customers, t.total_sales, t.total_quantity, t.first_sale_date, t.last_sale_date,
       CAST((year(t.last_sale_date) - year(t.first_sale_date)) * 12 + month(t.last_sale_date)
            - month(t.first_sale_date) AS INTEGER) AS lifespan_months,
       CAST((year(current_date) - year(t.last_sale_date)) * 12 + month(current_date)
            - month(t.last_sale_date) AS INTEGER) AS recency_months,
       t.avg_selling_price
FROM product_totals t LEFT JOIN dim_products_current p USING (product_key)"""


def product_revenue_segments(fact: DataFrame, high_limit: int, low_limit: int) -> DataFrame:
    """Sold products labelled High-Performer, Mid-Range or Low-Performer by total revenue."""
    if low_limit > high_limit:
        raise ValueError("low_limit must not exceed high_limit")
    totals = _product_totals(fact)
    ts = F.col("total_sales")
    seg = (F.when(ts > high_limit, "High-Performer")
            .when((ts >= low_limit) & (ts <= high_limit), "Mid-Range")
            .otherwise("Low-Performer"))
    return (totals.groupBy(seg.alias("segment"))
                  .agg(F.count(F.lit(1)).alias("products"), F.sum(ts).alias("total_sales")))


PRODUCT_REVENUE_SEGMENTS_SQL = f"""
WITH {_PRODUCT_TOTALS_SQL}
SELECT CASE WHEN total_sales > 50000 THEN 'High-Performer'
            WHEN total_sales >= 10000 AND total_sales <= 50000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS segment,
       count(*) AS products, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM product_totals GROUP BY 1"""


def sales_trend_by_month(fact: DataFrame) -> DataFrame:
    """Revenue, distinct customers, units and orders per calendar month with sales."""
    return (_dated(fact).groupBy(month_start(F.col("order_date")).alias("month"))
                        .agg(F.sum("sales_amount").alias("total_sales"),
                             F.count_distinct("customer_key").alias("total_customers"),
                             F.sum("quantity").alias("total_quantity"),
                             F.count_distinct("order_number").alias("total_orders")))


SALES_TREND_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS total_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders
FROM fact_sales_current WHERE order_date IS NOT NULL GROUP BY 1"""


def yearly_sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, units and customers per order year and customer country.

    Sales are aggregated per (year, customer key) before the country lookup, so
    the join sees one row per customer and year however many lines they have.
    """
    per_customer = (_dated(fact).groupBy(F.year("order_date").cast("int").alias("order_year"),
                                         "customer_key")
                                .agg(F.sum("sales_amount").alias("s"),
                                     F.sum("quantity").alias("q")))
    countries = customers.select(F.col("customer_key").alias("_ck"), "country")
    joined = left_lookup(per_customer, countries, F.col("customer_key") == F.col("_ck"))
    return (joined.groupBy("order_year", "country")
                  .agg(F.sum("s").alias("total_sales"), F.sum("q").alias("total_quantity"),
                       F.count("customer_key").alias("customers")))


YEARLY_SALES_BY_COUNTRY_SQL = """
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, d.country,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.customer_key) AS customers
FROM fact_sales_current f LEFT JOIN dim_customer d USING (customer_key)
WHERE f.order_date IS NOT NULL GROUP BY 1, 2"""


def running_total_sales(fact: DataFrame) -> DataFrame:
    """Monthly revenue with its running total and a running mean of the monthly mean price.

    The running window orders the monthly rows only, at most one per calendar month.
    """
    monthly = (_dated(fact).groupBy(month_start(F.col("order_date")).alias("month"))
                           .agg(F.sum("sales_amount").alias("total_sales"),
                                F.avg("sls_price").cast("double").alias("avg_price")))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "total_sales",
                          F.sum("total_sales").over(w).alias("running_total_sales"),
                          "avg_price", F.avg("avg_price").over(w).alias("moving_avg_price"))


RUNNING_TOTAL_SALES_SQL = """
SELECT month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total_sales,
       avg_price, avg(avg_price) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS moving_avg_price
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, avg(sls_price) AS avg_price
      FROM fact_sales_current WHERE order_date IS NOT NULL GROUP BY 1) t"""


def _sign_label(c: Column, pos: str, neg: str, zero: str) -> Column:
    return F.when(c > 0, pos).when(c < 0, neg).when(c == 0, zero)


def year_over_year_product_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's yearly revenue against its average year and its previous year."""
    yearly = (fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
                  .groupBy(F.year("order_date").cast("int").alias("order_year"), "product_key")
                  .agg(F.sum("sales_amount").alias("current_sales")))
    by_product = Window.partitionBy("product_key")
    ordered = by_product.orderBy("order_year")
    prev_year = F.lag("order_year").over(ordered)
    prev_sales = F.lag("current_sales").over(ordered)
    out = yearly.select(
        "order_year", "product_key", "current_sales",
        F.avg("current_sales").over(by_product).cast("double").alias("avg_sales"),
        F.when(prev_year == F.col("order_year") - 1, prev_sales).alias("py_sales"))
    out = out.select(
        "*", (F.col("current_sales") - F.col("avg_sales")).alias("diff_avg"),
        (F.col("current_sales") - F.col("py_sales")).alias("diff_py"))
    names = products.select(F.col("product_key").alias("_pk_key"), "product_name")
    out = left_lookup(out, names, F.col("product_key") == F.col("_pk_key"))
    return out.select(
        "order_year", "product_key", "product_name", "current_sales", "avg_sales", "diff_avg",
        _sign_label(F.col("diff_avg"), "Above Avg", "Below Avg", "Avg").alias("avg_change"),
        "py_sales", "diff_py",
        _sign_label(F.col("diff_py"), "Increase", "Decrease", "No Change").alias("py_change"))


YEAR_OVER_YEAR_PRODUCT_SALES_SQL = """
WITH yearly AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_key,
         CAST(sum(sales_amount) AS BIGINT) AS current_sales
  FROM fact_sales_current WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
t AS (
  SELECT y.*, avg(y.current_sales) OVER (PARTITION BY y.product_key) AS avg_sales, p.current_sales AS py_sales
  FROM yearly y LEFT JOIN yearly p ON p.product_key = y.product_key AND p.order_year = y.order_year - 1)
SELECT t.order_year, t.product_key, d.product_name, t.current_sales, t.avg_sales,
       t.current_sales - t.avg_sales AS diff_avg,
       CASE WHEN t.current_sales - t.avg_sales > 0 THEN 'Above Avg'
            WHEN t.current_sales - t.avg_sales < 0 THEN 'Below Avg'
            WHEN t.current_sales - t.avg_sales = 0 THEN 'Avg' END AS avg_change,
       t.py_sales, t.current_sales - t.py_sales AS diff_py,
       CASE WHEN t.current_sales - t.py_sales > 0 THEN 'Increase'
            WHEN t.current_sales - t.py_sales < 0 THEN 'Decrease'
            WHEN t.current_sales - t.py_sales = 0 THEN 'No Change' END AS py_change
FROM t LEFT JOIN dim_products_current d USING (product_key)"""


def category_share_of_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and its percentage of all revenue."""
    per_product = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("s"))
    cats = products.select(F.col("product_key").alias("_pk_key"), "category")
    joined = left_lookup(per_product, cats, F.col("product_key") == F.col("_pk_key"))
    per_cat = joined.groupBy("category").agg(F.sum("s").alias("total_sales"))
    everything = Window.partitionBy()
    return per_cat.select(
        "category", "total_sales",
        (F.lit(100.0) * F.col("total_sales") / F.sum("total_sales").over(everything))
        .alias("share_pct"))


CATEGORY_SHARE_OF_SALES_SQL = """
SELECT category, total_sales, 100.0 * total_sales / sum(total_sales) OVER () AS share_pct
FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales_current f LEFT JOIN dim_products_current p USING (product_key)
      GROUP BY p.category) t"""


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failing")).select(F.lit(name).alias("check_name"),
                                                             "failing")


def gold_integrity_check(dim_customer: DataFrame, dim_products: DataFrame, fact: DataFrame,
                         sales: DataFrame) -> DataFrame:
    """Five checks of the star schema: repeated keys, unconnected fact rows, extra fact rows."""
    def repeated(dim, key, name):
        return _count_rows(dim.groupBy(key).count().where(F.col("count") > 1), name)

    def unconnected(key, dim, name):
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = per_key.join(dim.select(key).distinct(), key, "left_anti")
        return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failing")) \
                      .select(F.lit(name).alias("check_name"), "failing")

    extra = fact.agg(F.count(F.lit(1)).alias("f")).select(
        F.lit("fact_rows_extra").alias("check_name"),
        (F.col("f") - sales.agg(F.count(F.lit(1))).scalar()).alias("failing"))
    checks = (repeated(dim_customer, "customer_key", "customer_key_repeated")
              .unionByName(repeated(dim_products, "product_key", "product_key_repeated"))
              .unionByName(unconnected("customer_key", dim_customer, "fact_without_customer"))
              .unionByName(unconnected("product_key", dim_products, "fact_without_product"))
              .unionByName(extra))
    return checks.select("check_name", F.col("failing").cast("long").alias("failing"),
                         (F.col("failing") == 0).alias("passed"))


GOLD_INTEGRITY_CHECK_SQL = """
SELECT check_name, failing, failing = 0 AS passed FROM (
  SELECT 'customer_key_repeated' AS check_name,
         (SELECT count(*) FROM (SELECT customer_key FROM dim_customer GROUP BY 1 HAVING count(*) > 1)) AS failing
  UNION ALL SELECT 'product_key_repeated',
         (SELECT count(*) FROM (SELECT product_key FROM dim_products GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_without_customer',
         (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS
            (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key))
  UNION ALL SELECT 'fact_without_product',
         (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS
            (SELECT 1 FROM dim_products d WHERE d.product_key = f.product_key))
  UNION ALL SELECT 'fact_rows_extra',
         (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM clean_sales)) t"""


def _measures(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One aggregate pass over ``df``, returned as (measure, value) rows."""
    agg = df.agg(*[c.cast("double").alias(n) for n, c in measures.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(n).alias("value")) for n in measures])
    ).alias("m")).select("m.*")


def key_business_metrics(fact: DataFrame, products: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Headline measures: revenue, units, mean price, orders, lines, products and customers."""
    fact_measures = _measures(fact, {
        "total_sales": F.sum("sales_amount"),
        "total_quantity": F.sum("quantity"),
        "avg_price": F.avg("sls_price"),
        "total_orders": F.count_distinct("order_number"),
        "sales_lines": F.count(F.lit(1)),
        "ordering_customers": F.count_distinct("customer_key")})
    product_measures = _measures(products, {"total_products": F.count(F.lit(1))})
    customer_measures = _measures(customers, {"total_customers": F.count_distinct("customer_id")})
    return fact_measures.unionByName(product_measures).unionByName(customer_measures)


KEY_BUSINESS_METRICS_SQL = """
SELECT 'total_sales' AS measure, CAST(sum(sales_amount) AS DOUBLE) AS value FROM fact_sales_current
UNION ALL SELECT 'total_quantity', CAST(sum(quantity) AS DOUBLE) FROM fact_sales_current
UNION ALL SELECT 'avg_price', avg(sls_price) FROM fact_sales_current
UNION ALL SELECT 'total_orders', count(DISTINCT order_number) FROM fact_sales_current
UNION ALL SELECT 'sales_lines', count(*) FROM fact_sales_current
UNION ALL SELECT 'total_products', count(*) FROM dim_products_current
UNION ALL SELECT 'total_customers', count(DISTINCT customer_id) FROM dim_customer
UNION ALL SELECT 'ordering_customers', count(DISTINCT customer_key) FROM fact_sales_current"""


def data_span_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """First and last order date, the span in months, oldest and youngest birth date."""
    births = customers.agg(F.min("birth_date").alias("o"), F.max("birth_date").alias("y"))
    span = fact.agg(F.min("order_date").alias("first_order_date"),
                    F.max("order_date").alias("last_order_date"))
    return span.select(
        "first_order_date", "last_order_date",
        calendar_months(F.col("first_order_date"), F.col("last_order_date"))
        .alias("order_span_months"),
        births.select("o").scalar().alias("oldest_birth_date"),
        births.select("y").scalar().alias("youngest_birth_date"))


DATA_SPAN_SUMMARY_SQL = """
SELECT f.first_order_date, f.last_order_date,
       CAST((year(f.last_order_date) - year(f.first_order_date)) * 12 + month(f.last_order_date)
            - month(f.first_order_date) AS INTEGER) AS order_span_months,
       (SELECT min(birth_date) FROM dim_customer) AS oldest_birth_date,
       (SELECT max(birth_date) FROM dim_customer) AS youngest_birth_date
FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM fact_sales_current) f"""


def sales_rollup_country_category(fact: DataFrame) -> DataFrame:
    """Revenue, units and orders by year, country and category with rollup subtotals.

    ``fact`` carries the country and category of each line. ``grouping_level`` is 0 for
    (year, country, category), 1 per (year, country), 2 per year and 3 for the grand total,
    so a real NULL is told from a rolled-up one.
    """
    per_order = (fact.groupBy(F.year("order_date").cast("int").alias("order_year"),
                              "country", "category", "order_number")
                     .agg(F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q")))
    # An order counts once in each group of a level: at its first row there, in the order of the
    # groups. Counts then add up like sums, and no order numbers are shuffled for the subtotals.
    w = Window.partitionBy("order_number").orderBy("order_year", "country", "category")
    marked = per_order.withColumn("_last", F.lag(F.struct("order_year", "country")).over(w))
    known, first = F.col("order_number").isNotNull(), F.col("_last").isNull()
    new_year = first | ~F.col("_last.order_year").eqNullSafe(F.col("order_year"))
    new_country = new_year | ~F.col("_last.country").eqNullSafe(F.col("country"))
    rolled = (marked.select("order_year", "country", "category", "s", "q", known.alias("_in_0"),
                            (known & new_country).alias("_in_1"), (known & new_year).alias("_in_2"),
                            (known & first).alias("_in_3"))
                    .rollup("order_year", "country", "category")
                    .agg(F.grouping_id().alias("_gid"),
                         F.sum("s").alias("total_sales"),
                         F.sum("q").alias("total_quantity"),
                         *[F.count_if(f"_in_{i}").alias(f"_orders_{i}") for i in range(4)]))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
              .when(F.col("_gid") == 3, 2).otherwise(3))
    orders = F.array(*[F.col(f"_orders_{i}") for i in range(4)])[level]
    return rolled.select(level.cast("int").alias("grouping_level"), "order_year", "country",
                         "category", "total_sales", "total_quantity", orders.alias("orders"))


SALES_ROLLUP_COUNTRY_CATEGORY_SQL = """
SELECT CAST(CASE grouping(order_year, country, category) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
         AS grouping_level,
       order_year, country, category, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS orders
FROM (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.country, p.category, f.sales_amount,
             f.quantity, f.order_number
      FROM fact_sales_current f LEFT JOIN dim_customer c USING (customer_key)
      LEFT JOIN dim_products_current p USING (product_key)) t
GROUP BY ROLLUP (order_year, country, category)"""


def repeat_purchase_gaps(fact: DataFrame) -> DataFrame:
    """Per repeat customer: distinct order dates and the gaps between consecutive dates.

    Lines are reduced to distinct (customer, date) pairs before the per-customer
    window, so a customer's window holds at most one row per calendar day.
    """
    days = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                .select("customer_key", "order_date").distinct())
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.select("customer_key", "order_date",
                       F.datediff("order_date", F.lag("order_date").over(w)).alias("gap"))
    agg = (gaps.groupBy("customer_key")
               .agg(F.count(F.lit(1)).alias("order_dates"),
                    F.min("order_date").alias("first_order_date"),
                    F.max("order_date").alias("last_order_date"),
                    F.min("gap").cast("int").alias("min_gap_days"),
                    F.max("gap").cast("int").alias("max_gap_days"))
               .where(F.col("order_dates") >= 2))
    return agg.withColumn(
        "avg_gap_days",
        F.datediff("last_order_date", "first_order_date") / (F.col("order_dates") - 1))


REPEAT_PURCHASE_GAPS_SQL = """
WITH days AS (SELECT DISTINCT customer_key, order_date FROM fact_sales_current
              WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
gaps AS (SELECT customer_key, order_date,
                datediff('day', lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date), order_date) AS gap
         FROM days)
SELECT customer_key, count(*) AS order_dates, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(datediff('day', min(order_date), max(order_date)) AS DOUBLE) / (count(*) - 1) AS avg_gap_days
FROM gaps GROUP BY customer_key HAVING count(*) >= 2"""


def monthly_sales_forecast(monthly: DataFrame, horizon: int = 3,
                           history_months: int | None = None) -> DataFrame:
    """Forecast the next ``horizon`` months of revenue per category from a linear trend.

    ``monthly`` is the monthly revenue per category; sales without a category are a
    category of their own. All forecasts begin after the last month with any sales.
    For each category a least-squares line is fitted over its whole history, or over
    the last ``history_months`` months before that, from sums computed in one
    aggregation; a category with a single month is forecast flat. Rows: category,
    month, forecast_revenue, history_months (months used), slope_per_month.
    """
    idx = (F.year("month") * 12 + F.month("month") - 1).cast("long")
    series = (monthly.where(F.col("revenue").isNotNull())
                     .groupBy("category", "month").agg(F.sum("revenue").alias("revenue"))
                     .select("category", idx.alias("x"), F.col("revenue").cast("double").alias("y")))
    last = series.agg(F.max("x")).scalar()
    if history_months is not None:
        series = series.where(F.col("x") > last - history_months)
    fit = series.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
             .otherwise(F.lit(0.0))
    fit = fit.select("category", "n", last.alias("last_x"), slope.alias("slope"),
                     (F.col("sy") / F.col("n")).alias("mean_y"),
                     (F.col("sx") / F.col("n")).alias("mean_x"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    x = F.col("last_x") + F.col("h")
    month = F.make_date((x / 12).cast("int"), (x % 12 + 1).cast("int"), F.lit(1))
    forecast = F.col("mean_y") + F.col("slope") * (x - F.col("mean_x"))
    return ahead.select("category", month.alias("month"),
                        F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"),
                        F.col("n").cast("int").alias("history_months"),
                        F.col("slope").alias("slope_per_month"))


def product_margin_by_month(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Revenue, cost and margin per month and product, costed at the version in force.

    ``sales`` and ``versions`` are cleansed sales lines and product versions. Sales are summed
    per product and day before they meet the versions, so a popular product sends few rows.
    Sales whose product has no version on the order date count as ``uncosted_revenue``.
    """
    daily = (sales.where(F.col("sls_order_dt").isNotNull())
                  .groupBy(compare_key(F.col("sls_prd_key")).alias("product_number"), "sls_order_dt")
                  .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("revenue"),
                       F.coalesce(F.sum("sls_quantity"), F.lit(0)).alias("units")))
    spans = versions.select(compare_key(F.col("prd_key")).alias("_key"),
                            "prd_start_dt", "prd_end_dt", "prd_id", "prd_cost")
    in_force = ((F.col("product_number") == F.col("_key")) & (F.col("prd_start_dt") <= F.col("sls_order_dt"))
                & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt"))))
    version = F.when(F.col("_key").isNotNull(), F.struct("prd_start_dt", "prd_id", "prd_cost"))
    costed = (daily.join(spans, in_force, "left")
                   .groupBy("product_number", "sls_order_dt", "revenue", "units")
                   .agg(F.max(version).alias("version")))
    uncosted = F.when(F.col("version").isNull(), F.col("revenue")).otherwise(F.lit(0))
    cost = F.coalesce(F.col("units") * F.col("version.prd_cost"), F.lit(0))
    return (costed.groupBy(month_start(F.col("sls_order_dt")).alias("month"), "product_number")
                  .agg(F.sum("revenue").alias("revenue"), F.sum(uncosted).alias("uncosted_revenue"),
                       F.sum(cost).cast("long").alias("cost"))
                  .withColumn("margin", F.col("revenue") - F.col("uncosted_revenue") - F.col("cost")))


# Jobs over the raw tables under ``source_dir``.

def product_margin_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return product_margin_by_month(star.clean_sales, star.silver("crm_prd_info"))


def top_products_by_revenue_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return top_products_by_revenue(star.fact_sales_current, star.dim_products_current, k)


def top_customers_by_revenue_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return top_customers_by_revenue(star.fact_sales_current, star.dim_customer, k)


def product_cost_ranges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_cost_ranges(StarSchema(spark, source_dir).current_products)


def customer_age_groups_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return customer_age_groups(star.fact_sales_current, star.dim_customer, as_of)


def order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_summary(StarSchema(spark, source_dir).clean_sales)


def shipping_performance_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_performance_by_month(StarSchema(spark, source_dir).clean_sales)


def cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(StarSchema(spark, source_dir).clean_sales)


def product_pairs_in_orders_job(spark: SparkSession, source_dir: str,
                                min_orders: int = 2) -> DataFrame:
    return product_pairs_in_orders(StarSchema(spark, source_dir).clean_sales, min_orders)


def product_cost_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_cost_history(StarSchema(spark, source_dir).silver("crm_prd_info"))


def new_customers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return new_customers_by_month(star.silver("crm_cust_info"), star.clean_sales)


def approx_distinct_customers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(StarSchema(spark, source_dir).sales_by_number_and_id)


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_quantiles(order_summary(StarSchema(spark, source_dir).clean_sales))


def heavy_hitter_products_job(spark: SparkSession, source_dir: str,
                              share: float = 0.01) -> DataFrame:
    return heavy_hitter_products(StarSchema(spark, source_dir).clean_sales, share)


def monthly_sales_forecast_job(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    star = StarSchema(spark, source_dir)
    monthly = monthly_revenue_by_category(star.clean_sales, star.current_products)
    return monthly_sales_forecast(monthly, horizon)


def sales_by_product_line_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    sales = fact_sales_current(yearly_lines(star.clean_sales, "sls_prd_key"), star.products_by_number, star.customers_by_id)
    return sales_by_product_line_year(sales, star.products_by_number)


def customer_gender_country_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_gender_country_mix(StarSchema(spark, source_dir).dim_customer)


def first_order_lag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return first_order_lag(star.silver("crm_cust_info"), star.clean_sales)


def customer_report_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return customer_report(star.fact_sales_current, star.dim_customer, as_of)


def customer_segments_job(spark: SparkSession, source_dir: str, min_months: int = 12,
                          spend_limit: int = 5000) -> DataFrame:
    return customer_segments(StarSchema(spark, source_dir).sales_by_number_and_id, min_months,
                             spend_limit)


def product_report_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    star = StarSchema(spark, source_dir)
    star._prefetch("dim_products_current", "customers_by_id")
    return product_report_of_lines(sales_by_source_keys(star.clean_sales), star.dim_products_current,
                                   star.customers_by_id, as_of)


def product_revenue_segments_job(spark: SparkSession, source_dir: str,
                                 high_limit: int = 50_000, low_limit: int = 10_000) -> DataFrame:
    return product_revenue_segments(StarSchema(spark, source_dir).sales_by_number_and_id,
                                    high_limit, low_limit)


def sales_trend_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_trend_by_month(StarSchema(spark, source_dir).sales_by_number_and_id)


def yearly_sales_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    sales = fact_sales_current(yearly_lines(star.clean_sales), star.products_by_number, star.customers_by_id)
    return yearly_sales_by_country(sales, star.customers_by_id)


def running_total_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_total_sales(StarSchema(spark, source_dir).sales_by_number_and_id)


def year_over_year_product_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return year_over_year_product_sales(star.fact_sales_current, star.dim_products_current)


def category_share_of_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return category_share_of_sales(star.sales_by_number_and_id, star.products_by_number)


def check_published_gold(wh: Warehouse) -> DataFrame:
    """The five checks over the star schema and the silver sales that a warehouse holds.

    Sales added by extract files count in both.
    """
    return gold_integrity_check(wh.read("gold", "dim_customer"), wh.read("gold", "dim_products"),
                                incremental.fact_with_increments(wh), incremental.silver_sales_with_increments(wh))


def gold_integrity_check_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Check the star schema that a refresh of these sources publishes, in a store of its own."""
    wh = Warehouse(spark, f"{refresh.warehouse_for(spark, source_dir, warehouse).root}/checked")
    refresh.refresh_warehouse(spark, source_dir, wh)
    return check_published_gold(wh)


def key_business_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return key_business_metrics(star.fact_sales_current, star.dim_products_current,
                                star.dim_customer)


def data_span_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    customers = customer_rows(star.silver("crm_cust_info"), star.silver("erp_cust_az12"), star.silver("erp_loc_a101"))
    return data_span_summary(star.clean_sales.select(F.col("sls_order_dt").alias("order_date")), customers)


def sales_rollup_country_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    return sales_rollup_country_category(fact_sales_current(
        star.clean_sales, star.products_by_number, star.customers_by_id, ["category"], ["country"]))


def repeat_purchase_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_purchase_gaps(StarSchema(spark, source_dir).fact_sales_current)
