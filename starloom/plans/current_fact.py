"""The stored sales fact in current mode, kept up to date as deliveries arrive.

Product and customer keys never change once given, so a stored sale is never written again
unless it still lacks a key. Each refresh adds one part to the fact: the new sales, and the
earlier sales without a product or customer, looked up anew. Both dimensions, the fact part and
the list of deliveries taken in are published with one commit, so a refresh that stops halfway
leaves no trace and its rerun takes in the same deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import compare_key
from starloom.operators.keys import surrogate_keys
from starloom.plans import gold, incremental, silver
from starloom.plans.refresh import warehouse_for
from starloom.schemas import SILVER
from starloom.session import checkpoint_dir
from starloom.sources import extracts
from starloom.sources.raw import read_extract_lines, read_product_updates
from starloom.sources.warehouse import Warehouse, new_run_id, publish_together

LAYER = "current"
SALES_COLUMNS = SILVER["crm_sales_details"].fieldNames()[:-1]
PRODUCT_ORDER = ("start_date", "product_number", "product_id")


def _highest_keys(products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row with the highest product and customer key given so far (0 if none)."""
    return products.agg(F.coalesce(F.max("product_key"), F.lit(0)).alias("product_key")).withColumn(
        "customer_key", F.coalesce(customers.agg(F.max("customer_key")).scalar(), F.lit(0)))


def start_current_star(wh: Warehouse, star: gold.StarSchema) -> None:
    """Store the current-mode star schema of the full sources, before any later delivery."""
    _publish(wh, {
        "deliveries": lambda written: wh.spark.createDataFrame([], "delivery string"),
        "dim_products": lambda written: star.dim_products_current,
        "dim_customer": lambda written: gold.dim_customer_current(star.dim_customer),
        "highest_keys": lambda written: _highest_keys(star.dim_products_current, star.dim_customer),
        "fact_sales": lambda written: gold.with_dimension_keys(
            star.clean_sales.select(SALES_COLUMNS), written("dim_products"), written("dim_customer")),
    })


def _publish(wh: Warehouse, builds: dict) -> None:
    audit: list[tuple] = []
    try:
        publish_together(wh, LAYER, builds, new_run_id(), audit)
    finally:
        wh.append_audit(audit)


def list_deliveries(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Names of the deliveries at hand: extract files, and the product versions by their content.

    A resent file counts only if its original is missing.
    """
    files = lines.select(F.col("file_name").alias("delivery")).distinct().where(
        extracts.extract_kind(F.col("delivery")).isNotNull())
    resent = files.select(F.regexp_replace("delivery", r"\.csv$", extracts.RESEND_SUFFIX).alias("delivery"))
    content = updates.agg(F.concat_ws("-", F.lit("product_versions"), F.count("*"),
                                      F.bit_xor(F.xxhash64(*updates.columns))).alias("delivery"))
    return files.join(resent, "delivery", "left_anti").unionByName(content)


def with_stable_keys(rows: DataFrame, old: DataFrame, key: str, same: Column, order, highest: int) -> DataFrame:
    """Dimension rows in which every known member keeps its ``key``.

    ``same`` identifies a member and is unique in ``rows`` and in ``old``. New members are
    numbered after ``highest`` in ``order``. A member that ``rows`` lacks keeps its old row.
    """
    checkpoint_dir(rows.sparkSession)
    columns = old.columns
    known = old.select(same.alias("_known"), key)
    keyed = rows.withColumn("_same", same).join(known, F.col("_same").eqNullSafe(F.col("_known")), "left") \
                .select(columns).checkpoint()
    fresh = surrogate_keys(keyed.where(F.col(key).isNull()).drop(key),
                           [F.col(c).asc_nulls_first() for c in order], key)
    gone = old.join(keyed.select(key), key, "left_anti")
    return (keyed.where(F.col(key).isNotNull())
                 .unionByName(fresh.withColumn(key, F.col(key) + F.lit(highest)))
                 .unionByName(gone))


def take_in_deliveries(wh: Warehouse, star: gold.StarSchema, updates: DataFrame, lines: DataFrame) -> None:
    """Bring the stored star schema up to date with all deliveries that it has not taken in yet."""
    pending = list_deliveries(lines, updates).join(
        wh.read_parts(LAYER, "deliveries"), "delivery", "left_anti")
    if pending.isEmpty():
        return
    highest = wh.read(LAYER, "highest_keys").first()
    old_products, old_customers = wh.read(LAYER, "dim_products"), wh.read(LAYER, "dim_customer")
    without_key = wh.read(LAYER, "fact_sales").where("product_key IS NULL OR customer_key IS NULL")

    def products(written):
        versions = silver.clean_products(star.raw("crm_prd_info").unionByName(updates), star.as_of)
        rows = gold.current_product_rows(versions, star.silver("erp_px_cat_g1v2"))
        return with_stable_keys(rows, old_products, "product_key", compare_key(F.col("product_number")),
                                PRODUCT_ORDER, highest.product_key)

    def customers(written):
        merged = incremental.merged_customers(star.raw("crm_cust_info"), lines, star.as_of)
        rows = gold.current_customer_rows(merged, star.silver("erp_cust_az12"), star.silver("erp_loc_a101"))
        return with_stable_keys(rows, old_customers, "customer_key", F.col("customer_id"),
                                ("customer_id",), highest.customer_key)

    def sales(written):
        arrived = lines.join(written("deliveries"), F.col("file_name") == F.col("delivery"), "left_semi")
        new = silver.cleanse_sales_columns(extracts.ingest_sales_csv(arrived))
        return gold.with_dimension_keys(without_key.select(SALES_COLUMNS).unionByName(new.select(SALES_COLUMNS)),
                                        written("dim_products"), written("dim_customer"))

    def keys(written):
        given = _highest_keys(written("dim_products"), written("dim_customer"))
        return given.select(*[F.greatest(F.col(k), F.lit(highest[k])).alias(k) for k in given.columns])

    _publish(wh, {"deliveries": lambda written: pending, "dim_products": products, "dim_customer": customers,
                  "highest_keys": keys, "fact_sales": sales})


def current_fact(wh: Warehouse) -> DataFrame:
    """The stored fact, one row per sales line.

    Lines without a key count only in the newest part, since each part looks them up again.
    """
    newest = wh.current(LAYER, "fact_sales")["version"]
    parts = wh.read_parts(LAYER, "fact_sales")
    has_keys = F.col("product_key").isNotNull() & F.col("customer_key").isNotNull()
    return gold.fact_columns(parts.where(has_keys | (F.col("v") == newest)))


def fact_sales_current_refresh_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                                   as_of=None) -> DataFrame:
    """Store the star schema in current mode if it is missing, take in all deliveries, return the fact."""
    wh = warehouse_for(spark, source_dir, warehouse)
    star = gold.StarSchema(spark, source_dir, as_of)
    if not wh.exists(LAYER, "fact_sales"):
        start_current_star(wh, star)
    take_in_deliveries(wh, star, read_product_updates(spark, source_dir), read_extract_lines(spark, source_dir))
    return current_fact(wh)
