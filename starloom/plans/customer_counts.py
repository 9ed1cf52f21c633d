"""Estimate how many customers ordered in any span of days, from one small summary per day.

Distinct counts of days don't add up, since customers come back. A HyperLogLog sketch per day
does: the union of the sketches of a span estimates its distinct customers. Once the sketches
are stored, no question needs the sales again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import gold, refresh
from starloom.sources.warehouse import Warehouse

SUMMARIES = "daily_customer_sketches"
#: 2 ** 14 registers give a standard error of 0.8%, so an error of 5% is out of reach.
REGISTER_BITS = 14


def store_daily_summaries(wh: Warehouse, sales: DataFrame) -> None:
    """Replace the stored summaries by one per order date of ``sales``."""
    known = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    wh.replace("gold", SUMMARIES, known.groupBy(F.col("sls_order_dt").alias("day"))
               .agg(F.hll_sketch_agg("sls_cust_id", F.lit(REGISTER_BITS)).alias("customers")))


def trailing_years(summaries: DataFrame) -> DataFrame:
    """For each month with sales the twelve months that end with it."""
    months = summaries.select(F.trunc("day", "month").alias("month")).distinct()
    return months.select(F.add_months("month", -11).alias("first_day"), F.last_day("month").alias("last_day"))


def distinct_customers(wh: Warehouse, spans: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated distinct customers of each span, its first and last day included.

    Reads the stored summaries alone. A span without sales has 0 customers. By default the spans
    are the trailing years of all months with sales.
    """
    summaries = wh.read("gold", SUMMARIES)
    asked = trailing_years(summaries) if spans is None else wh.spark.createDataFrame(
        sorted(set(spans)), "first_day date, last_day date")
    # Both sides are short: one row per day of the calendar, and the list of spans.
    counted = (summaries.join(F.broadcast(asked), F.col("day").between(F.col("first_day"), F.col("last_day")))
               .groupBy("first_day", "last_day")
               .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers")))
    return asked.join(counted, ["first_day", "last_day"], "left").fillna(0.0, ["approx_customers"])


def distinct_customers_any_span_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                                    spans: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    wh = refresh.warehouse_for(spark, source_dir, warehouse)
    store_daily_summaries(wh, gold.StarSchema(spark, source_dir).clean_sales)
    return distinct_customers(wh, spans)
