"""Take wrongly delivered extract files back out of the warehouse.

Afterwards silver sales, silver customers and the star schema are as if the files had never
come. A sales file's lines carry its name, so recording the withdrawal is enough to leave them
out. Customers keep only their winning record; those who owe it to a withdrawn file are decided
again among the records that are left, and no other customer is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import incremental, refresh, silver
from starloom.sources import extracts
from starloom.sources.raw import read_extract_lines, read_source
from starloom.sources.warehouse import Warehouse, new_run_id


def suspicious_files(lines: DataFrame) -> list[str]:
    """Sales files that were sent again as a resend, and the newest customer file."""
    sales = set(incremental.files_in_order(lines, extracts.SALES_PREFIX, skip_resends=False))
    customers = incremental.files_in_order(lines, extracts.CUSTOMER_PREFIX, skip_resends=False)
    resent = [n for n in sorted(sales) if n.removesuffix(".csv") + extracts.RESEND_SUFFIX in sales]
    return resent + customers[-1:]


def _decide_customers_again(wh: Warehouse, raw_customers: DataFrame, lines: DataFrame, files: list[str],
                            as_of) -> tuple[int, int]:
    """Replace customers whose record came from one of ``files``; returns rows (removed, added)."""
    state, before = wh.read("silver", incremental.CUSTOMER_STATE), wh.read("silver", "crm_cust_info")
    from_files = F.coalesce(F.col("file_name").isin(files), F.lit(False))
    ids = state.where(from_files).select("cst_id")
    if ids.isEmpty():
        return 0, 0
    left = incremental.initial_candidates(raw_customers.join(ids, "cst_id", "left_semi")).unionByName(
        incremental.file_candidates(lines.where(~F.col("file_name").isin(files))).join(ids, "cst_id", "left_semi"))
    winners = state.where(~from_files).unionByName(incremental.best_per_id(left).select(*state.columns))
    incremental.publish_customers(wh, winners, as_of, wh.current("silver", incremental.CUSTOMER_STATE)["run_id"])
    old, new = (df.join(ids, "cst_id", "left_semi").drop("dwh_create_date")
                for df in (before, wh.read("silver", "crm_cust_info")))
    return old.exceptAll(new).count(), new.exceptAll(old).count()


def withdraw_files(wh: Warehouse, raw_customers: DataFrame, lines: DataFrame, files: list[str],
                   as_of=None) -> DataFrame:
    """Withdraw extract files from stored silver and gold; later loads skip them.

    Files in ``lines`` that aren't loaded yet are taken in first. A resent file counts once its
    original is withdrawn. Names that never came are ignored, and withdrawing a file again
    changes nothing. An interrupted withdrawal is completed by repeating it.

    Returns ``table_name``, ``rows_before``, ``rows_after``, and the rows ``removed`` and
    ``added``, where a changed customer counts as one of each.
    """
    as_of = silver.resolve_as_of(as_of)
    incremental.append_sales_files(wh, lines, as_of)
    customers_before = incremental.upsert_customer_files(wh, raw_customers, lines, as_of).count()
    files = [r[0] for r in lines.where(F.col("file_name").isin(files)).select("file_name").distinct().collect()]
    sales = incremental.silver_sales_with_increments(wh)
    sales_before, sales_removed = sales.agg(
        F.count("*"), F.count_if(F.coalesce(F.col("source_file").isin(files), F.lit(False)))).first()

    changed = _decide_customers_again(wh, raw_customers, incremental.without_withdrawn(wh, lines), files, as_of)
    new = sorted(set(files) - wh.committed_keys("silver", incremental.WITHDRAWN))
    if new:
        wh.append_new("silver", incremental.WITHDRAWN,
                      wh.spark.createDataFrame([(n,) for n in new], "file_name string"), new)
    resent = incremental.append_sales_files(wh, lines, as_of)
    if files:
        refresh.republish_gold(wh)
    return wh.spark.createDataFrame(
        [("crm_sales_details", sales_before, incremental.silver_sales_with_increments(wh).count(),
          sales_removed, sum(rows for _, rows in resent)),
         ("crm_cust_info", customers_before, wh.read("silver", "crm_cust_info").count(), *changed)],
        "table_name string, rows_before bigint, rows_after bigint, removed bigint, added bigint")


def withdraw_extract_files_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                               files: list[str] | None = None, as_of=None) -> DataFrame:
    """Withdraw ``files``, by default the suspicious ones.

    Without ``warehouse`` this is a trial in a new store, and other jobs keep the files.
    """
    wh = Warehouse(spark, warehouse or f"{refresh.warehouse_for(spark, source_dir).root}/withdrawal-{new_run_id()}")
    as_of, lines = silver.resolve_as_of(as_of), read_extract_lines(spark, source_dir)
    if not all(wh.exists("silver", table) for table in silver.SILVER_STEPS):
        refresh.load_bronze(spark, source_dir, wh)
        refresh.load_silver(spark, wh, as_of)
    return withdraw_files(wh, read_source(spark, source_dir, "crm_cust_info"), lines,
                          suspicious_files(lines) if files is None else files, as_of)
