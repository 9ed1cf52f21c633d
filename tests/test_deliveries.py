"""Later deliveries: recovered lines, changed customers, the current fact, views and predictions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import current_fact, gold, incremental, refresh, repeat_purchases, reports
from starloom.sources import extracts
from starloom.sources.raw import read_extract_lines, read_product_updates
from starloom.sources.warehouse import Warehouse

AS_OF = dt.datetime(2024, 6, 30, 8, 0, 0)
DAY = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_quoted_and_padded_lines_are_recovered_once(spark, tmp_path):
    # made-up extract lines with every kind of quoting
    sales, customers = "sales_details_20240105_000001.csv", "cust_info_20240105_000002.csv"
    end = ",7,20240101,20240103,20240110,10,1,10"
    texts = {2: 'SO1,"AB,2"' + end + "\r", 3: ' SO2 , "say ""hi"", now " ' + end, 4: 'SO3,"AB" x, ' + end[1:],
             5: 'SO4,"open, ' + end[1:], 6: "SO5,AB, 7 ,20240101,,20240110,10,1,10", 7: "SO6,A\"B\", x" + end, 8: "head",
             9: 'SO7,"",7,20240101,20240103,20240110,"10",1, 10', 10: "SO8,AB" + end, 11: '"' + '""' * 20000 + '"' + ",AB" + end + ","}
    lines = spark.createDataFrame(
        [(sales, 1, "head"), *[(sales, n, t) for n, t in texts.items()],
         (customers, 1, "head"), (customers, 2, '5,CU5,"Lee, Ann",B,S,F, 2024-01-05 '), (customers, 3, "5,CU5,A,B,S,F,2024-02-30")],
        "file_name string, line_no bigint, line string")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    tail = ["7", "20240101", "20240103", "20240110", "10", "1", "10"]
    for _ in range(2):
        got = {(r.file_name, r.line_no): r.fields for r in extracts.recover_quarantined_lines(wh, lines).collect()}
        assert got == {
            (sales, 2): ["SO1", "AB,2", *tail], (sales, 3): ["SO2", 'say "hi", now ', *tail], (sales, 4): None,
            (sales, 5): None, (sales, 6): ["SO5", "AB", "7", "20240101", None, "20240110", "10", "1", "10"],
            (sales, 7): None, (sales, 9): ["SO7", None, *tail], (sales, 11): None,
            (customers, 2): ["5", "CU5", "Lee, Ann", "B", "S", "F", "2024-01-05"], (customers, 3): None}
        typed = wh.read("bronze", extracts.EXTRACT_TABLES["sales"])
        assert sorted(r.line_no for r in typed.collect()) == [2, 3, 6, 9, 10]
        assert [r.cst_firstname for r in wh.read("bronze", extracts.EXTRACT_TABLES["customers"]).collect()] == ["Lee, Ann"]
        assert {r.line_no for r in wh.read("bronze", extracts.QUARANTINE_TABLE).collect()} == {3, 4, 5, 7, 8, 11}


def test_current_fact_keeps_its_keys(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    wh, star = Warehouse(spark, str(tmp_path / "wh")), gold.StarSchema(spark, folder, AS_OF)
    lines, updates = read_extract_lines(spark, folder), read_product_updates(spark, folder)
    current_fact.start_current_star(wh, star)
    assert _rows(current_fact.current_fact(wh)) == _rows(star.fact_sales_current)
    layer = current_fact.LAYER
    old_products, old_customers = wh.read(layer, "dim_products"), wh.read(layer, "dim_customer")

    # products arrive first, then all files: known keys stay, and new ones follow the highest
    current_fact.take_in_deliveries(wh, star, updates, lines.limit(0))
    current_fact.take_in_deliveries(wh, star, updates, lines)
    fact, version = _rows(current_fact.current_fact(wh)), wh.path(layer, "fact_sales")
    products, customers = wh.read(layer, "dim_products"), wh.read(layer, "dim_customer")
    number = F.upper(F.rtrim("product_number"))
    assert _rows(old_products.select(number, "product_key").subtract(products.select(number, "product_key"))) == []
    assert _rows(old_customers.select("customer_id", "customer_key").subtract(customers.select("customer_id", "customer_key"))) == []
    known, top = {r.customer_key for r in old_customers.collect()}, star.dim_customer.agg(F.max("customer_key")).first()[0]
    added = sorted((r.customer_id, r.customer_key) for r in customers.collect() if r.customer_key not in known)
    assert [key for _, key in added] == list(range(top + 1, top + 1 + len(added))) and added

    all_sales = incremental.incremental_sales_load(Warehouse(spark, str(tmp_path / "sales")),
                                                   star.raw("crm_sales_details"), lines, AS_OF)
    assert fact == _rows(gold.fact_sales_current(all_sales, products, customers))
    current_fact.take_in_deliveries(wh, star, updates, lines)
    assert Warehouse(spark, wh.root).path(layer, "fact_sales") == version


def test_views_follow_finished_refreshes_only(spark, data_dir, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh.refresh_warehouse(spark, f"{data_dir}/sf0.001", wh)
    names = refresh.publish_gold_views(wh, "views_test")
    small = {t: spark.table(n).count() for t, n in names.items()}
    assert spark.table(names["fact_sales"]).columns == list(gold.FACT_COLUMNS)
    with monkeypatch.context() as broken:
        broken.setattr(gold, "fact_sales", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_warehouse(spark, f"{data_dir}/sf0.01", wh)
    assert {t: spark.table(n).count() for t, n in names.items()} == small
    refresh.refresh_warehouse(spark, f"{data_dir}/sf0.01", wh)
    assert all(spark.table(n).count() == wh.read("gold", t).count() > small[t] for t, n in names.items())


def test_integrity_check_finds_a_broken_warehouse(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh.refresh_warehouse(spark, f"{data_dir}/sf0.001", wh)
    before = {r.check_name: r.failing for r in reports.check_published_gold(wh).collect()}
    customers = wh.read("gold", "dim_customer")
    sold = wh.read("gold", "fact_sales").where("customer_key = 1").count()
    wh.replace("gold", "dim_customer", customers.where("customer_key > 1").unionByName(customers.where("customer_key = 2")))
    after = {r.check_name: r.failing for r in reports.check_published_gold(wh).collect()}
    assert after == before | {"customer_key_repeated": 1, "fact_without_customer": before["fact_without_customer"] + sold}


def test_repeat_purchases_follow_earlier_orders_only(spark):
    def order(customer, number, day):
        return customer, number, day
    early = [order(1, f"A{i}", DAY(2014, 1, 1 + i)) for i in range(9)] + [order(2, "B", DAY(2014, 2, 1)), order(2, "B", DAY(2014, 2, 1)),
             order(3, None, DAY(2014, 3, 1)), order(None, "C", DAY(2014, 3, 1)), order(4, "D", None)]
    late = [order(2, "E", DAY(2014, 10, 1)), order(1, "F", DAY(2015, 1, 1)), order(5, "G", DAY(2014, 11, 1))]
    schema = "sls_cust_id bigint, sls_ord_num string, sls_order_dt date"
    got = {r.customer_id: r for r in repeat_purchases.predict_repeat_purchases(spark.createDataFrame(early + late, schema)).collect()}
    assert {c: r.buys_again for c, r in got.items()} == {1: False, 2: True, 3: False}
    assert 1 > got[1].probability > got[2].probability > got[3].probability > 0
    without = repeat_purchases.predict_repeat_purchases(spark.createDataFrame(early, schema)).collect()
    assert {r.customer_id: r.probability for r in without} == {c: r.probability for c, r in got.items()}
    assert repeat_purchases.predict_repeat_purchases(spark.createDataFrame([], schema)).count() == 0
    assert [r.probability for r in repeat_purchases.predict_repeat_purchases(spark.createDataFrame(early[11:12], schema)).collect()] == [0.0]
