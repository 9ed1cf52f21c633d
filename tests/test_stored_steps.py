"""Each cleansing step and gold table is stored where other jobs read it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import refresh
from starloom.sources.warehouse import Warehouse

AS_OF = dt.datetime(2024, 6, 30, 8, 0, 0)
CLEANSING = {"crm_cust_info": refresh.clean_customers_job, "crm_prd_info": refresh.clean_products_job,
             "crm_sales_details": refresh.clean_sales_job, "erp_cust_az12": refresh.clean_demographics_job,
             "erp_loc_a101": refresh.clean_locations_job, "erp_px_cat_g1v2": refresh.clean_categories_job}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("table", CLEANSING)
def test_a_cleansing_step_replaces_its_silver_table(spark, small, tmp_path, table):
    root = str(tmp_path)
    CLEANSING[table](spark, small, root, AS_OF - dt.timedelta(days=1))
    rows = CLEANSING[table](spark, small, root, AS_OF)
    stored = Warehouse(spark, root).read("silver", table)
    assert stored.count() == rows.count() > 0
    assert [r[0] for r in stored.select("dwh_create_date").distinct().collect()] == [AS_OF]
    assert rows.exceptAll(stored).count() == 0


def test_the_fact_always_fits_the_stored_dimensions(spark, small, tmp_path):
    root, wh = str(tmp_path), Warehouse(spark, str(tmp_path))
    refresh.dim_customer_job(spark, small, root)
    assert wh.exists("gold", "dim_customer") and not Warehouse(spark, root).exists("gold", "fact_sales")
    fact = refresh.fact_sales_job(spark, small, root)
    assert fact.count() == Warehouse(spark, root).read("gold", "fact_sales").count() > 0
    # Another customer shifts the keys of all after it, so the fact has to follow.
    other = str(tmp_path / "source")
    for name in os.listdir(small):
        if name.startswith(("crm_", "erp_")):
            spark.read.parquet(f"{small}/{name}").write.parquet(f"{other}/{name}")
    first = spark.read.parquet(f"{small}/crm_cust_info.parquet").limit(1).withColumn("cst_id", F.lit(-1).cast("long"))
    first.write.mode("append").parquet(f"{other}/crm_cust_info.parquet")
    dim = refresh.dim_customer_job(spark, other, root)
    assert dim.filter("customer_key = 1").first().customer_id in (None, -1)
    fact = Warehouse(spark, root).read("gold", "fact_sales")
    joined = fact.join(dim, "customer_key").join(
        spark.read.parquet(f"{small}/crm_sales_details.parquet"), F.col("sls_ord_num") == F.col("order_number"))
    assert joined.filter("sls_cust_id <> customer_id").join(
        spark.read.parquet(f"{small}/crm_sales_details.parquet").groupBy("sls_ord_num").agg(
            F.count_distinct("sls_cust_id").alias("n")).filter("n = 1"), "sls_ord_num").count() == 0
