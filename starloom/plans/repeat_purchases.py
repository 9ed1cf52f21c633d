"""Which customers will order again soon, from how often they ordered so far.

Orders are taken to arrive at a steady rate per customer, with rates that vary between
customers by a gamma distribution. Its two parameters follow from the mean and variance of
the order counts, so the model needs one pass over the sales and no training loop. The more
orders a customer placed, the higher the probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import silver
from starloom.session import checkpoint_dir
from starloom.sources.raw import read_source

# Least share of the mean by which the variance of the order counts exceeds it. Equal rates for
# all customers would give everyone the same probability.
LEAST_EXCESS = 0.01


def predict_repeat_purchases(sales: DataFrame, cutoff: dt.date = dt.date(2014, 10, 1),
                             horizon_days: int = 92) -> DataFrame:
    """Probability that each customer with an order before ``cutoff`` orders in the days from it on.

    ``sales`` are cleansed sales lines; those without a customer or an order date don't count.
    Returns customer_id, buys_again (whether the customer did order) and probability, which
    depends on earlier sales only.
    """
    checkpoint_dir(sales.sparkSession)
    day, start = F.col("sls_order_dt"), F.lit(cutoff)
    customers = (sales.where(F.col("sls_cust_id").isNotNull() & (day < F.date_add(start, horizon_days)))
                      .groupBy(F.col("sls_cust_id").alias("customer_id"))
                      .agg(F.min(day).alias("first_day"), F.coalesce(F.bool_or(day >= start), F.lit(False)).alias("buys_again"),
                           F.count_distinct(F.when(day < start, F.col("sls_ord_num"))).alias("orders"))
                      .where(F.col("first_day") < start)
                      .checkpoint())
    # Exact sums, so that the order in which tasks finish changes no probability.
    orders = F.col("orders").cast("decimal(18,0)")
    n, total, squares, first = customers.agg(F.count("*"), F.sum(orders), F.sum(orders * orders), F.min("first_day")).first()
    if not total:
        return customers.select("customer_id", "buys_again", F.lit(0.0).alias("probability"))
    mean = float(total) / n
    excess = max(float(squares) / n - mean * mean - mean, LEAST_EXCESS * mean)
    shape, days = mean * mean / excess, (cutoff - first).days
    rate = days * mean / excess
    no_order = F.pow(F.lit((rate + days) / (rate + days + horizon_days)), F.col("orders") + F.lit(shape))
    return customers.select("customer_id", "buys_again", (1 - no_order).alias("probability"))


def repeat_purchase_prediction_job(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2014, 10, 1),
                                   horizon_days: int = 92) -> DataFrame:
    sales = silver.clean_sales(read_source(spark, source_dir, "crm_sales_details"))
    return predict_repeat_purchases(sales, cutoff, horizon_days)
