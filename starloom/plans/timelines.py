"""How long customers stay active, and how many orders are open on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans import gold, reports


def customer_lifetime_curve(sales: DataFrame, end_date: dt.date | str = "2014-12-31", gap_days: int = 180) -> DataFrame:
    """Share of customers that stay active longer than each lifetime: a Kaplan-Meier estimate.

    A customer without an order in the last ``gap_days`` days before ``end_date`` is lost; the
    lifetime runs from the first to the last order date. The others are still active, and all that
    is known of their lifetime is that it has lasted until ``end_date``. They count among the
    customers at risk up to then, which keeps the estimate from treating them as lost.
    """
    end = F.lit(str(end_date)).cast("date")
    spans = (sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") <= end))
             .groupBy("sls_cust_id").agg(F.min("sls_order_dt").alias("first"), F.max("sls_order_dt").alias("last")))
    lost = F.datediff(end, "last") > gap_days
    lifetimes = (spans.select(F.datediff(F.when(lost, F.col("last")).otherwise(end), "first").alias("lifetime_days"),
                              lost.cast("long").alias("lost"))
                 .groupBy("lifetime_days").agg(F.count("*").alias("customers"), F.sum("lost").alias("lost")))
    # One row per different number of days, so these windows stay small however many customers there are.
    longer = Window.orderBy(F.desc("lifetime_days"))
    at_risk = lifetimes.withColumn("at_risk", F.sum("customers").over(longer)).where(F.col("lost") > 0)
    shorter = Window.orderBy("lifetime_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = F.collect_list(1 - F.col("lost") / F.col("at_risk")).over(shorter)
    return at_risk.select("lifetime_days", "at_risk", "lost",
                          F.aggregate(factors, F.lit(1.0), lambda product, factor: product * factor).alias("surviving"))


def customer_lifetime_curve_job(spark: SparkSession, source_dir: str, end_date: dt.date | str = "2014-12-31",
                                gap_days: int = 180) -> DataFrame:
    return customer_lifetime_curve(gold.StarSchema(spark, source_dir).clean_sales, end_date, gap_days)


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Orders placed, shipped and still open on each day, and what the open ones are worth.

    ``orders`` has one row per order, as ``order_summary`` returns it. Each order is an event on the
    day it is placed and another on the day it is shipped. Events are summed per day first, so the
    running totals go over one row per day of the calendar.
    """
    known = orders.where(F.col("order_number").isNotNull() & F.col("order_date").isNotNull()
                         & (F.col("ship_date").isNull() | (F.col("ship_date") >= F.col("order_date"))))
    amount = F.coalesce(F.col("total_amount"), F.lit(0)).cast("long")

    def event(day: str, placed: int, shipped: int):
        return F.struct(F.col(day).alias("day"), F.lit(placed).cast("long").alias("placed"),
                        F.lit(shipped).cast("long").alias("shipped"), (amount * (placed - shipped)).alias("change"))

    events = (known.select(F.inline(F.array(event("order_date", 1, 0), event("ship_date", 0, 1))))
              .where(F.col("day").isNotNull()).groupBy("day")
              .agg(*[F.sum(c).alias(c) for c in ("placed", "shipped", "change")]))
    calendar = (events.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(events, "day", "left").fillna(0, ["placed", "shipped", "change"]).select(
        "day", "placed", "shipped", F.sum(F.col("placed") - F.col("shipped")).over(so_far).alias("open_orders"),
        F.sum("change").over(so_far).alias("open_amount"))


def open_orders_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_orders_by_day(reports.order_summary_job(spark, source_dir))
