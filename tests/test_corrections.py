"""Files withdrawn and customers erased leave the warehouse as if they had never been there."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import incremental, refresh, withdrawals
from starloom.sources.raw import read_extract_lines, read_source
from starloom.sources.warehouse import Warehouse

AS_OF = dt.datetime(2024, 6, 30, 8, 0, 0)


def _same(left, right) -> bool:
    left, right = (df.drop("dwh_create_date") for df in (left, right))
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_withdrawn_files_leave_no_trace(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    lines, raw = read_extract_lines(spark, folder), read_source(spark, folder, "crm_cust_info")
    # Sent again under the name of a resend, whatever files the folder holds.
    original = incremental.files_in_order(lines, "sales_details_")[0]
    again = lines.where(F.col("file_name") == original).withColumn(
        "file_name", F.lit(original.replace(".csv", "_resend.csv")))
    lines = lines.where(~F.col("file_name").startswith(original.removesuffix(".csv"))).unionByName(
        again).unionByName(lines.where(F.col("file_name") == original))
    files = withdrawals.suspicious_files(lines)
    assert original in files and files[-1].startswith("cust_info_")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh.refresh_warehouse(spark, folder, wh, AS_OF)
    got = {r.table_name: r for r in withdrawals.withdraw_files(wh, raw, lines, [*files, "never_came.csv"], AS_OF).collect()}

    clean, rest = Warehouse(spark, str(tmp_path / "clean")), lines.where(~F.col("file_name").isin(files))
    sales = incremental.incremental_sales_load(clean, read_source(spark, folder, "crm_sales_details"), rest, AS_OF)
    assert _same(incremental.silver_sales_with_increments(wh), sales)
    assert _same(wh.read("silver", "crm_cust_info"), incremental.merged_customers(raw, rest, AS_OF))
    assert got["crm_sales_details"].added > 0 and got["crm_cust_info"].removed > 0
    for r in got.values():
        assert r.rows_after == r.rows_before - r.removed + r.added

    # The published fact has the same sales, and later loads and refreshes bring nothing back.
    fact = incremental.fact_with_increments(wh)
    by_order = fact.groupBy("order_number").agg(F.countDistinct("sales_amount", "order_date").alias("n"))
    assert by_order.select("order_number").exceptAll(sales.select(F.col("sls_ord_num").alias("order_number")).distinct()).isEmpty()
    rows = fact.count()
    assert incremental.append_sales_files(wh, lines, AS_OF) == []
    assert {r.rows_added for r in incremental.refresh_gold_incrementally(wh).collect()} == {0}
    assert incremental.fact_with_increments(wh).count() == rows
    repeated = withdrawals.withdraw_files(wh, raw, lines, files, AS_OF).collect()
    assert [(r.rows_before, r.removed, r.added) for r in repeated] == [(r.rows_after, 0, 0) for r in got.values()]
