"""Publishing the star schema, strict loads and reports on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import gold, incremental, refresh, reports
from starloom.sources.warehouse import Warehouse
from starloom.session import sizing_conf

DAY = dt.date


def test_failed_fact_leaves_the_published_schema(spark, data_dir, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh.refresh_warehouse(spark, f"{data_dir}/sf0.001", wh, "2024-06-30T08:00:00")
    before = {t: wh.path("gold", t) for t in refresh.GOLD_TABLES}

    def broken(*_):
        raise RuntimeError("first line\n" + "x" * 3000)

    monkeypatch.setattr(gold, "fact_sales", broken)
    with pytest.raises(RuntimeError):
        refresh.refresh_warehouse(spark, f"{data_dir}/sf0.001", wh, "2024-07-01T08:00:00")
    assert {t: Warehouse(spark, wh.root).path("gold", t) for t in refresh.GOLD_TABLES} == before
    errors = [r.error for r in wh.audit().where("status = 'failed'").collect()]
    assert errors == ["first line\n" + "x" * 3000]


def test_catalog_names_follow_each_refresh(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh.refresh_warehouse(spark, f"{data_dir}/sf0.001", wh)
    refresh.create_layers(wh, prefix="follow_")
    small = spark.sql("SELECT count(*) FROM follow_gold.fact_sales").first()[0]
    refresh.refresh_warehouse(spark, f"{data_dir}/sf0.01", wh)
    assert spark.sql("SELECT count(*) FROM follow_gold.fact_sales").first()[0] == \
        wh.read("gold", "fact_sales").count() > small


def test_top_k_keeps_ties_and_large_k(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([9, 7, 7, 5, *range(-3000, 0)])], "id int, v int")
    assert sorted(tuple(r) for r in reports._rank_top(rows, "v", 2).collect()) == [(0, 9, 1), (1, 7, 2), (2, 7, 2)]
    assert reports._rank_top(rows, "v", 2000).count() == 2000
    assert reports._rank_top(rows.where("v > 100"), "v", 2).count() == 0


def test_margin_uses_the_version_in_force(spark):
    sales = spark.createDataFrame(
        [("p-1 ", DAY(2013, 1, 5), 100, 2), ("P-1", DAY(2013, 1, 5), 100, 2), ("P-1", DAY(2013, 1, 20), 50, None),
         ("P-1", DAY(2012, 1, 1), 30, 1), (None, DAY(2013, 1, 1), None, 4), ("P-1", None, 999, 9)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    versions = spark.createDataFrame(
        [("P-1", DAY(2013, 1, 1), DAY(2013, 1, 9), 1, 10), ("P-1", DAY(2013, 1, 1), DAY(2013, 1, 9), 2, 20),
         ("P-1", DAY(2013, 1, 10), None, 3, 30)],
        "prd_key string, prd_start_dt date, prd_end_dt date, prd_id bigint, prd_cost int")
    assert {tuple(r) for r in reports.product_margin_by_month(sales, versions).collect()} == {
        (DAY(2013, 1, 1), "P-1", 250, 0, 80, 170), (DAY(2012, 1, 1), "P-1", 30, 30, 0, 0),
        (DAY(2013, 1, 1), None, 0, 0, 0, 0)}


def test_current_customers_keep_the_smallest_key(spark):
    rows = spark.createDataFrame([(3, 7, "b"), (2, 7, "a"), (5, 8, "c")], "customer_key long, customer_id long, country string")
    assert sorted(gold.dim_customer_current(rows).select(rows.columns).collect()) == [(2, 7, "a"), (5, 8, "c")]


def test_partitions_follow_the_input_without_bound():
    assert sizing_conf(10 ** 14)["spark.sql.shuffle.partitions"] == str(-(-10 ** 14 // (128 * 1024 * 1024)))


def test_published_names_show_delivered_sales(spark, data_dir, tmp_path):
    small, wh = f"{data_dir}/sf0.001", Warehouse(spark, str(tmp_path / "wh"))
    refresh.refresh_warehouse(spark, small, wh)
    names = refresh.publish_gold_views(wh, "with_deliveries")

    def shown(table):
        return spark.table(names[table]).count()

    before = shown("fact_sales")
    report = {r.table_name: r for r in incremental.incremental_fact_refresh_job(spark, small, wh.root).collect()}
    assert report["fact_sales"].rows_added > 0
    assert shown("fact_sales") == before + report["fact_sales"].rows_added
    assert shown("dim_customer") == report["dim_customer"].rows_after
    delivered = {r.check_name: r.failing for r in reports.check_published_gold(Warehouse(spark, wh.root)).collect()}
    assert delivered["customer_key_repeated"] == 0 and delivered["fact_rows_extra"] > 0
    # A full refresh replaces the fact, and sales added to the old one no longer belong to it.
    refresh.refresh_warehouse(spark, small, wh)
    assert shown("fact_sales") == before == wh.read("gold", "fact_sales").count()
