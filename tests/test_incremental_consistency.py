"""Full refreshes and incremental loads that follow each other leave one consistent warehouse."""

from __future__ import annotations

import datetime as dt

from starloom.plans import incremental, refresh
from starloom.sources.raw import read_extract_lines, read_source
from starloom.sources.warehouse import Warehouse

AS_OF = dt.datetime(2024, 6, 30, 8, 0, 0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_refreshes_and_increments_agree(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    lines, raw = read_extract_lines(spark, folder), read_source(spark, folder, "crm_cust_info")
    merged = _rows(incremental.upsert_customer_files(Warehouse(spark, str(tmp_path / "once")), raw, lines, AS_OF))
    for _ in range(2):
        wh = Warehouse(spark, str(tmp_path / "wh"))
        refresh.refresh_warehouse(spark, folder, wh, AS_OF)
        incremental.append_sales_files(wh, lines, AS_OF)
        assert _rows(incremental.upsert_customer_files(wh, raw, lines, AS_OF)) == merged
        added = {r.table_name: r.rows_added for r in incremental.refresh_gold_incrementally(wh).collect()}
        assert added["fact_sales"] > 0
        fact, customers = incremental.fact_with_increments(wh), wh.read("gold", "dim_customer")
        sold = fact.where("customer_key IS NOT NULL")
        assert sold.join(customers, "customer_key", "left_anti").count() == 0
        sales = incremental.silver_sales_with_increments(wh)
        named = sold.join(customers, "customer_key").selectExpr("order_number", "customer_id")
        assert named.subtract(sales.select("sls_ord_num", "sls_cust_id")).count() == 0


def test_customer_keys_survive_changed_attributes(spark):
    columns = ("customer_id long, customer_number string, first_name string, last_name string, country string, "
               "martial_status string, gender string, birth_date date, create_date date")

    def row(customer, country, gender):
        return customer, f"C{customer}", "A", "B", country, "n/a", gender, None, None

    old = spark.createDataFrame([(1, *row(1, "X", "F")), (2, *row(1, "Y", "F")), (3, *row(2, "X", "M")), (4, *row(3, "X", "M"))],
                                "customer_key long, " + columns)
    new = spark.createDataFrame([row(1, "Y", "F"), row(1, "Z", "F"), row(2, "X", "F"), row(4, "X", "M")], columns)
    found = incremental.refresh_customer_dimension(old, new)
    assert {(r.customer_key, r.customer_id, r.country, r.gender) for r in found.collect()} == {
        (2, 1, "Y", "F"), (1, 1, "Z", "F"), (3, 2, "X", "F"), (4, 3, "X", "M"), (5, 4, "X", "M")}
