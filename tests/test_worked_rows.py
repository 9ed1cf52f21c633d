"""Cleansing steps, quality counts and customer merges on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import incremental, quality
from starloom.schemas import BRONZE, EXTRACT_LINES
from starloom.sources.warehouse import Warehouse

AS_OF = dt.datetime(2024, 6, 30, 8, 0, 0)
D, T = dt.date, dt.datetime

# Raw table: (raw rows, cleansed rows without the load time).
STEPS = {
    "crm_cust_info": ([
        (1, "CU1", " Ann ", "\tLee", "s ", "f", D(2020, 1, 1)),
        (1, "CU1", "Anne", "Lee", "M", "Female", D(2021, 1, 1)),
        (1, "CU1", "Anna", "Lee", None, "F", None),
        (2, "CU2", None, " Kim", "X", "", D(2020, 5, 5)),
        (2, "CU1", "Bo", "Kim", "m", " M", D(2020, 5, 5)),
        (None, "CU3", "No", "Id", "S", "M", D(2020, 1, 1)),
    ], [
        (1, "CU1", "Anne", "Lee", "Married", "n/a", D(2021, 1, 1)),
        (2, "CU1", "Bo", "Kim", "Married", "Male", D(2020, 5, 5)),
    ]),
    "crm_prd_info": ([
        (1, "AB-CD-P-1", "one", None, "r ", T(2011, 1, 1), T(2010, 1, 1)),
        (2, "AB-CD-P-1", "one", 5, "M", T(2012, 3, 1), None),
        (3, "AB-CX-P-1", "one", 6, "T", T(2013, 1, 1), None),
        (4, "AB-CD", None, -1, " ", None, None),
    ], [
        (1, "AB_CD", "P-1", "one", 0, "Road", D(2011, 1, 1), D(2012, 2, 29)),
        (2, "AB_CD", "P-1", "one", 5, "Mountain", D(2012, 3, 1), None),
        (3, "AB_CX", "P-1", "one", 6, "Touring", D(2013, 1, 1), None),
        (4, "AB_CD", "", None, -1, "n/a", None, None),
    ]),
    "crm_sales_details": ([
        ("SO1", "P", 1, 20130105, 0, 1234, 100, 2, 50),
        ("SO2", "P", 1, 20130230, 20130106, None, None, 3, -7),
        ("SO3", "P", None, None, 20130106, 20130110, 100, 3, None),
        ("SO4", "P", 1, 20130105, 20130106, 20130110, -5, 0, 0),
        ("SO4", "P", 1, 20130105, 20130106, 20130110, -5, 0, 0),
    ], [
        ("SO1", "P", 1, D(2013, 1, 5), None, None, 100, 2, 50),
        ("SO2", "P", 1, None, D(2013, 1, 6), None, 21, 3, None),
        ("SO3", "P", None, None, D(2013, 1, 6), D(2013, 1, 10), 100, 3, 33),
        ("SO4", "P", 1, D(2013, 1, 5), D(2013, 1, 6), D(2013, 1, 10), 0, 0, None),
        ("SO4", "P", 1, D(2013, 1, 5), D(2013, 1, 6), D(2013, 1, 10), 0, 0, None),
    ]),
    "erp_cust_az12": ([
        ("NASCU1", D(1980, 1, 1), " female"), ("nasCU2", D(2024, 7, 1), "m"), ("CU3", None, "U"),
    ], [
        ("CU1", D(1980, 1, 1), "Female"), ("CU2", None, "Male"), ("CU3", None, "n/a"),
    ]),
    "erp_loc_a101": ([
        ("CU-1", "DE "), ("CU1", "Germany"), ("CU1", "USA"), ("CU-2", " "), ("CU-2", None), ("cu3", "France"),
    ], [
        ("CU1", "Germany"), ("CU1", "United States"), ("CU2", "n/a"), ("cu3", "France"),
    ]),
    "erp_px_cat_g1v2": ([("AB_CD", "Bikes", None, "Yes ")], [("AB_CD", "Bikes", None, "Yes ")]),
}


def _sales(spark):
    return spark.createDataFrame(STEPS["crm_sales_details"][0], BRONZE["crm_sales_details"])


def test_rule_violations(spark):
    assert {r.rule: r.rows for r in quality.sales_rule_violations(_sales(spark)).collect()} == {
        "order_date_invalid": 2, "ship_date_invalid": 1, "due_date_invalid": 2, "ship_before_order": 0,
        "ship_after_due": 0, "amount_missing": 3, "amount_mismatch": 0, "price_missing": 4, "quantity_not_positive": 2}


def test_repair_impact(spark):
    assert {tuple(r) for r in quality.repair_impact_report(_sales(spark)).collect()} == {
        ("amount_replaced", 3, -10, 21), ("price_replaced", 4, -7, 33), ("order_date_nulled", 1, None, None),
        ("ship_date_nulled", 1, None, None), ("due_date_nulled", 1, None, None)}


def test_newest_customer_record_wins_a_merge(spark, tmp_path):
    header = ",".join(BRONZE["crm_cust_info"].fieldNames())
    files = {
        "cust_info_20240101_000001.csv": ["1,CU1,Early,File,S,F,2021-01-01", "3,CU3,New,One,S,M,"],
        "cust_info_20240102_000001.csv": ["1,CU1,Same,Day,M,M,2021-01-01", "2,CU1,Too,Old,S,F,2019-01-01",
                                          "3,CU3,Newer, One ,M,M,"],
    }
    lines = spark.createDataFrame([(name, i, line) for name, own in files.items()
                                   for i, line in enumerate([header, *own], 1)], EXTRACT_LINES)
    raw = spark.createDataFrame(STEPS["crm_cust_info"][0], BRONZE["crm_cust_info"])
    merged = incremental.upsert_customer_files(Warehouse(spark, str(tmp_path)), raw, lines, AS_OF)
    assert sorted(tuple(r)[:-1] for r in merged.collect()) == [
        (1, "CU1", "Same", "Day", "Married", "Male", D(2021, 1, 1)),
        (2, "CU1", "Bo", "Kim", "Married", "Male", D(2020, 5, 5)),
        (3, "CU3", "Newer", "One", "Married", "Male", None)]
