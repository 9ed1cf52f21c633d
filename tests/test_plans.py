"""Physical plans: built-in expressions only, pruned scans, no full-table single-task steps."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from starloom.plans import  reports
from starloom.plans.gold import StarSchema, fact_sales_current, sales_by_source_keys
from starloom.schemas import EXTRACT_LINES
from starloom.session import TASK_INPUT
from starloom.sources import extracts
from starloom.streaming.extracts import daily_partials
from starloom.streaming.overdue import late_orders

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _cleansed(table):
    def job(spark, source_dir):
        return StarSchema(spark, source_dir).silver(table)
    job.__name__ = table
    return job


def test_flagship_reads_only_needed_columns(spark, small):
    df = reports.monthly_revenue_by_category_job(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    assert "sls_ship_dt" not in plan and "sls_due_dt" not in plan and "sls_cust_id" not in plan


def test_fact_lookups_are_broadcast_after_the_size_check(spark, small):
    star = StarSchema(spark, small)
    plan = _plan(star.fact_sales_current)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_single_partition_steps_only_after_aggregation(spark, small):
    # The running total orders monthly rows; the exchange sits above the monthly aggregate.
    plan = _plan(reports.running_total_sales_job(spark, small))
    single = plan.index("SinglePartition")
    assert "HashAggregate" in plan[single:]


def test_reports_without_product_or_customer_columns_join_neither(spark, data_dir):
    report = reports.running_total_sales_job(spark, os.path.join(data_dir, "sf0.001"))
    assert "Join LeftOuter" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_rollup_looks_each_line_up_once_per_dimension(spark, small):
    plan = reports.sales_rollup_country_category_job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2


def test_rollup_counts_an_order_once_in_each_group(spark):
    day = dt.date(2014, 1, 1)
    fact = spark.createDataFrame(
        [("A", day, "France", "Bikes", 5, 1), ("A", day, "France", None, 5, 1), ("A", day, None, "Bikes", 5, 1),
         ("A", None, None, None, 5, 1), ("B", day, "France", "Bikes", 5, 1), (None, day, "France", "Bikes", 5, 1)],
        "order_number string, order_date date, country string, category string, sales_amount int, quantity int")
    orders = {tuple(r)[:4]: r.orders for r in reports.sales_rollup_country_category(fact).collect()}
    assert orders == {
        (0, 2014, "France", "Bikes"): 2, (0, 2014, "France", None): 1, (0, 2014, None, "Bikes"): 1, (0, None, None, None): 1,
        (1, 2014, "France", None): 2, (1, 2014, None, None): 1, (1, None, None, None): 1,
        (2, 2014, None, None): 2, (2, None, None, None): 1, (3, None, None, None): 2}


def test_yearly_sales_are_summed_before_they_meet_the_customers(spark, small):
    plan = reports.yearly_sales_by_country_job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftOuter.*\n\W*:- Aggregate", plan)


def test_product_line_sales_are_summed_before_they_meet_the_products(spark, small):
    plan = reports.sales_by_product_line_year_job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"Join LeftOuter.*\n\W*:- (\w+)", plan)) == {"Aggregate"}


def test_product_report_copies_no_line_for_its_distinct_counts(spark, small):
    plan = reports.product_report_job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_product_report_of_lines_equals_the_report_of_the_fact(spark):
    day = dt.date(2014, 1, 1)
    sales = spark.createDataFrame(
        [("A", "p1 ", 1, day, 10, 2), ("A", "P1", 2, day, 5, 1), ("B", "P1", 9, day, 7, 0), (None, "P1", None, day, None, 1),
         ("C", "P1", 1, None, 90, 1), ("D", "P2", 9, day, 4, 1), ("E", "P3", 1, day, 3, 1), ("F", None, 1, day, 3, 1)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_sales int, sls_quantity int"
    ).selectExpr("*", "sls_order_dt AS sls_ship_dt", "sls_order_dt AS sls_due_dt", "sls_sales AS sls_price")
    products = spark.createDataFrame([(1, "P1", "one", "Bikes", "Road", 3), (2, "P2", "two", None, None, None), (3, "P4", "four", None, None, 1)],
                                     "product_key long, product_number string, product_name string, category string, subcategory string, cost int")
    customers = spark.createDataFrame([(1, 11), (2, 12)], "customer_id long, customer_key long")
    whole = reports.product_report(fact_sales_current(sales, products, customers), products, day).collect()
    summed = reports.product_report_of_lines(sales_by_source_keys(sales), products, customers, day).collect()
    assert sorted(summed) == sorted(whole)
    assert {r.product_key: (r.total_orders, r.total_customers, r.total_sales) for r in summed} == {1: (2, 2, 22), 2: (1, 0, 4)}


def test_tasks_read_bounded_pieces_of_files_and_shuffles():
    pieces = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert all(int(TASK_INPUT[p].removesuffix("m")) <= 32 for p in pieces)


@pytest.fixture
def lines(spark, tmp_path):
    rows = [("sales_details_20140101_000000.csv", 2, "SO1,P1,1,20140101,20140102,20140103,5,1,5")]  # made-up order
    spark.createDataFrame(rows, EXTRACT_LINES).write.parquet(str(tmp_path / "lines"))
    return spark.read.parquet(str(tmp_path / "lines"))


@pytest.mark.parametrize("parse", [
    lambda lines: daily_partials(extracts.cleansed_extract_sales(lines)), extracts.quarantine_malformed_lines,
    lambda lines: late_orders(extracts.cleansed_extract_sales(lines)), extracts.ingest_customer_csv,
], ids=["daily_totals", "quarantine", "late_orders", "customers"])
def test_extract_lines_are_split_once(lines, parse):
    plan = parse(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


@pytest.mark.parametrize("parse", [extracts.ingest_sales_csv, extracts.ingest_customer_csv], ids=["sales", "customers"])
def test_line_rules_test_all_integer_fields_of_a_type_at_once(lines, parse):
    # One pattern match per field makes the generated code too long to be compiled.
    plan = parse(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 5
