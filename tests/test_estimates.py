"""Queries without exact SQL: checked against brute-force answers and their own laws."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from starloom.plans import incremental, refresh, reports
from starloom.plans.gold import StarSchema
from starloom.sources.raw import read_extract_lines
from starloom.sources.warehouse import Warehouse


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    star = StarSchema(spark, os.path.join(data_dir, "sf0.01"))
    fact = star.fact_sales_current
    approx = {r.month: r for r in reports.approx_distinct_customers_by_month(fact).collect()}
    exact = (fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
                 .groupBy(F.trunc("order_date", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count_distinct("customer_key").alias("n")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        assert approx[r.month].lines == r.lines
        assert abs(approx[r.month].approx_customers - r.n) <= 0.05 * r.n


def test_approx_quantiles_within_one_percent_rank(spark, data_dir):
    sales = StarSchema(spark, os.path.join(data_dir, "sf0.01")).clean_sales
    orders = reports.order_summary(sales)
    got = {r.order_year: r for r in reports.approx_order_value_quantiles(orders).collect()}
    values = (orders.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
                    .select(F.year("order_date").alias("y"), "total_amount").toPandas())
    assert set(got) == set(values.y.unique())
    for year, group in values.groupby("y"):
        v = np.sort(group.total_amount.to_numpy())
        n = len(v)
        assert got[year].orders == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = getattr(got[year], col)
            # ranks (1-based) that the returned value occupies among the sorted values
            lo, hi = np.searchsorted(v, est, "left") + 1, np.searchsorted(v, est, "right")
            assert hi >= lo, "estimate must be one of the year's order values"
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_heavy_hitters_against_exact_counts(spark, data_dir):
    sales = StarSchema(spark, os.path.join(data_dir, "sf0.01")).clean_sales
    n = sales.count()
    got = {r.sls_prd_key: r.est_lines for r in reports.heavy_hitter_products(sales, 0.01).collect()}
    exact = {r.sls_prd_key: r["count"] for r in
             sales.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").count().collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.9 * 0.01 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_forecast_follows_least_squares_trend(spark):
    months = [dt.date(2013, m, 1) for m in range(1, 13)]
    revenue = [100 + 10 * i + (5 if i % 2 else -5) for i in range(12)]
    monthly = spark.createDataFrame(
        [(m, "Bikes", r) for m, r in zip(months, revenue)] + [(dt.date(2013, 6, 1), None, 40)],
        "month date, category string, revenue bigint")
    out = {(r.category, r.month): r for r in reports.monthly_sales_forecast(monthly, 2).collect()}
    slope, intercept = np.polyfit(np.arange(12), np.array(revenue, float), 1)
    for h, month in ((12, dt.date(2014, 1, 1)), (13, dt.date(2014, 2, 1))):
        row = out[("Bikes", month)]
        assert abs(row.forecast_revenue - (intercept + slope * h)) < 1e-6
        assert row.history_months == 12
    # Sales without a category are forecast too, from the last month of all sales on.
    assert {m: r.forecast_revenue for (c, m), r in out.items() if c is None} == {
        dt.date(2014, 1, 1): 40, dt.date(2014, 2, 1): 40}


def test_incremental_gold_refresh_keeps_keys_and_adds_each_file_once(spark, data_dir, tmp_path):
    small = os.path.join(data_dir, "sf0.01")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    as_of = dt.datetime(2024, 6, 30, 8, 0, 0)
    refresh.refresh_warehouse(spark, small, wh, as_of)
    natural = ("customer_id", "country", "birth_date", "gender")

    def keys_by_customer():
        # Two rows of a customer may agree in all of these, so each has a set of keys.
        found = {}
        for key, *values in wh.read("gold", "dim_customer").select("customer_key", *natural).collect():
            found.setdefault(tuple(values), set()).add(key)
        return found

    before = keys_by_customer()
    lines = read_extract_lines(spark, small)
    incremental.append_sales_files(wh, lines, as_of)
    incremental.upsert_customer_files(wh, spark.read.parquet(f"{small}/crm_cust_info.parquet"),
                                      lines, as_of)
    first = {r.table_name: r for r in incremental.refresh_gold_incrementally(wh).collect()}
    after = wh.read("gold", "dim_customer")
    keys = [r.customer_key for r in after.select("customer_key").collect()]
    assert len(keys) == len(set(keys))
    kept = keys_by_customer()
    assert all(v <= kept[k] for k, v in before.items() if k in kept)
    increments = wh.read_appended("silver", incremental.SALES_INCREMENTS,
                                  incremental.INCREMENTAL_SALES_SCHEMA).count()
    assert first["fact_sales"].rows_added >= increments
    again = {r.table_name: r for r in incremental.refresh_gold_incrementally(wh).collect()}
    assert again["fact_sales"].rows_added == 0
    assert again["fact_sales"].rows_after == first["fact_sales"].rows_after


def test_customer_upsert_merging_again_changes_nothing(spark, data_dir, tmp_path):
    small = os.path.join(data_dir, "sf0.001")
    raw = spark.read.parquet(f"{small}/crm_cust_info.parquet")
    lines = read_extract_lines(spark, small)
    as_of = dt.datetime(2024, 6, 30, 8, 0, 0)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = sorted((tuple(r) for r in incremental.upsert_customer_files(wh, raw, lines, as_of)
                    .collect()), key=str)
    # a fresh store instance sees the recorded merges and skips every file
    again = incremental.upsert_customer_files(Warehouse(spark, str(tmp_path / "wh")), raw,
                                              lines, as_of)
    assert sorted((tuple(r) for r in again.collect()), key=str) == first
    # merging each file on its own into a new store gives the same table
    names = incremental.files_in_order(lines, "cust_info_", skip_resends=False)
    other = Warehouse(spark, str(tmp_path / "one_by_one"))
    for name in names:
        incremental.upsert_customer_files(other, raw, lines.where(F.col("file_name") == name),
                                          as_of)
    assert sorted((tuple(r) for r in other.read("silver", "crm_cust_info").collect()),
                  key=str) == first
