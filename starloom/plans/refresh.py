"""Warehouse refresh jobs: raw sources to bronze, bronze to silver, silver to gold.

Every table is replaced through the versioned store, so a failed or stopped load
leaves the table with its previous content, and a rerun replaces every table
again. Each attempted table load adds one row to the persistent load audit
(layer, table, rows written, seconds, status, error); a failure is recorded
before it is raised.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import gold, incremental, silver
from starloom.schemas import BRONZE, GOLD, SILVER, SOURCE_TABLES
from starloom.sources.csv import read_csv_source
from starloom.sources.raw import read_source
from starloom.sources.warehouse import (
    Warehouse, new_run_id, publish_together, replace_in_order, warehouse_root,
)

GOLD_TABLES = ("dim_customer", "dim_products", "fact_sales")


class StrictDateError(ValueError):
    """Raised by the strict sales load when 8-digit dates are not real dates."""


def warehouse_for(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """The store for one set of raw sources.

    Without an explicit ``root`` each source folder gets its own store under the
    session's warehouse folder, so loads from different sources never mix.
    """
    if root:
        return Warehouse(spark, root)
    tail = "_".join(p for p in source_dir.rstrip("/").split("/")[-2:] if p)
    slug = re.sub(r"[^A-Za-z0-9_.-]", "_", tail)
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:8]
    return Warehouse(spark, f"{warehouse_root(spark)}/{slug}-{digest}")


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


SOURCE_READERS = {"parquet": read_source, "csv": read_csv_source}

# Tables of each layer, for naming them in the session catalog.
LAYER_TABLES = {"bronze": list(SOURCE_TABLES), "silver": list(SOURCE_TABLES),
                "gold": list(GOLD_TABLES)}


def create_layers(wh: Warehouse, reset: bool = False, prefix: str = "") -> list[str]:
    """Create the three layers as catalog databases; with ``reset`` every table is
    replaced by an empty one of its schema (earlier versions stay on disk).
    Returns the tables registered in the catalog."""
    if reset:
        schemas = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
        for layer, names in LAYER_TABLES.items():
            for name in names:
                wh.define(layer, name, schemas[layer][name])
    for layer in LAYER_TABLES:
        wh.create_database(f"{prefix}{layer}")
    return wh.register(LAYER_TABLES, prefix)


def run_bronze(spark: SparkSession, source_dir: str, wh: Warehouse, run_id: str,
               audit: list[tuple], source_format: str = "parquet") -> list[tuple[str, int]]:
    """Replace the six bronze tables by copies of the raw sources, in order; stop at a failure.

    ``source_format`` is ``parquet`` (``<dir>/<table>.parquet``) or ``csv``
    (``<dir>/<table>.csv`` extracts with a header line, bound by position).
    """
    reader = SOURCE_READERS[source_format]
    builds = {name: (lambda n=name: reader(spark, source_dir, n)) for name in SOURCE_TABLES}
    return replace_in_order(wh, "bronze", builds, run_id, audit)


def refresh_from(wh: Warehouse, raw: dict[str, DataFrame], as_of) -> list[tuple[str, str, int]]:
    """Full refresh from raw tables given as DataFrames; returns (layer, table, rows) of each table."""
    def body(run_id, audit):
        builds = {name: (lambda n=name: raw[n]) for name in SOURCE_TABLES}
        return ([("bronze", *t) for t in replace_in_order(wh, "bronze", builds, run_id, audit)]
                + [("silver", *t) for t in run_silver(wh, as_of, run_id, audit)]
                + [("gold", *t) for t in run_gold(wh, run_id, audit)])

    return audited(wh, body)[1]


def check_strict_dates(bronze_sales: DataFrame) -> None:
    """Raise when any 8-digit sales date is not a real date, naming the first offending column."""
    bad = silver.invalid_sales_dates(bronze_sales)
    found = {r["column_name"] for r in bad.select("column_name").distinct().collect()}
    for column in silver.SALES_DATE_COLUMNS:
        if column in found:
            raise StrictDateError(f"impossible yyyyMMdd dates in {column}")


def run_silver(wh: Warehouse, as_of, run_id: str, audit: list[tuple],
               strict_dates: bool = False) -> list[tuple[str, int]]:
    """Replace the six silver tables from bronze, all stamped with one load time."""
    def build(name):
        bronze = wh.read("bronze", name)
        if name == "crm_sales_details" and strict_dates:
            check_strict_dates(bronze)
        return silver.SILVER_STEPS[name](bronze, as_of)

    builds = {name: (lambda n=name: build(n)) for name in silver.SILVER_STEPS}
    return replace_in_order(wh, "silver", builds, run_id, audit)


def run_gold(wh: Warehouse, run_id: str, audit: list[tuple], tables: tuple[str, ...] = GOLD_TABLES,
             cleansed: dict[str, DataFrame] | None = None, before_commit=None) -> list[tuple[str, int]]:
    """Write both dimensions and the fact built from them, then publish all three at once.

    A failure in any of them leaves the whole published star schema as it was. ``tables`` may
    name a single dimension. The input is stored silver, unless ``cleansed`` gives other tables.
    """
    s = cleansed or {n: wh.read("silver", n) for n in silver.SILVER_STEPS}
    builds = {
        "dim_customer": lambda written: gold.dim_customer(s["crm_cust_info"], s["erp_cust_az12"],
                                                          s["erp_loc_a101"]),
        "dim_products": lambda written: gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
        "fact_sales": lambda written: gold.fact_sales(s["crm_sales_details"], written("dim_products"),
                                                      written("dim_customer")),
    }
    return publish_together(wh, "gold", {t: builds[t] for t in tables}, run_id, audit, before_commit)


def republish_gold(wh: Warehouse) -> None:
    """Build the star schema anew from stored silver, the sales of extract files included.

    These files are recorded for the new fact before it becomes current, so an incremental
    refresh won't add them again.
    """
    sales = incremental.silver_sales_with_increments(wh)
    files = [r[0] for r in incremental.sales_increments(wh).select("source_file").distinct().collect()]
    cleansed = {n: wh.read("silver", n) for n in silver.SILVER_STEPS} | {"crm_sales_details": sales}

    def record_files(versions: dict[str, str]) -> None:
        if files:
            none = wh.spark.createDataFrame([], GOLD["fact_sales"])
            wh.append_new("gold", incremental.FACT_INCREMENTS, none, [f"{versions['fact_sales']}/{n}" for n in files])

    audited(wh, lambda run_id, audit: run_gold(wh, run_id, audit, cleansed=cleansed, before_commit=record_files))


def publish_gold_views(wh: Warehouse, database: str = "sales_mart") -> dict[str, str]:
    """Give the star schema fixed SQL names that always show the latest finished refresh.

    Sales that extract files added since then are included. Publish once: the views find new
    versions by themselves. Returns the full name of each table.
    """
    wh.create_database(database)
    names = {table: f"`{database}`.`{table}`" for table in GOLD_TABLES}
    for table, name in names.items():
        wh.create_view("gold", table, name, incremental.FACT_INCREMENTS if table == "fact_sales" else None)
    return names


def audited(wh: Warehouse, body):
    """Run ``body(run_id, audit)`` and append its audit rows, also when it fails."""
    run_id, audit = new_run_id(), []
    try:
        return run_id, body(run_id, audit)
    finally:
        wh.append_audit(audit)


def load_bronze(spark: SparkSession, source_dir: str, wh: Warehouse,
                source_format: str = "parquet") -> DataFrame:
    """Refresh the six bronze tables; rows (table_name, rows_loaded)."""
    _, loaded = audited(wh, lambda run_id, audit: run_bronze(spark, source_dir, wh, run_id,
                                                              audit, source_format))
    return _report(spark, loaded, "table_name string, rows_loaded bigint")


def load_silver(spark: SparkSession, wh: Warehouse, as_of=None,
                strict_dates: bool = False) -> DataFrame:
    """Refresh the six silver tables from bronze; rows (table_name, rows_loaded)."""
    as_of = silver.resolve_as_of(as_of)
    _, loaded = audited(wh, lambda run_id, audit: run_silver(wh, as_of, run_id, audit,
                                                              strict_dates))
    return _report(spark, loaded, "table_name string, rows_loaded bigint")


def load_silver_strict(spark: SparkSession, wh: Warehouse, as_of=None) -> DataFrame:
    """Refresh silver in strict date mode and report what each table holds afterwards.

    An impossible date stops the load at the sales table: it and the tables after it keep
    their earlier rows. Returns table_name, status (ok, failed or skipped), new_rows and
    old_rows (from this load and from earlier ones) and the error.
    """
    as_of = silver.resolve_as_of(as_of)
    run_id, audit = new_run_id(), []
    try:
        run_silver(wh, as_of, run_id, audit, strict_dates=True)
    except Exception:
        if not any(status == "failed" for *_, status, _ in audit):
            raise  # not a failed table, so the report can't tell it
    finally:
        wh.append_audit(audit)
    outcome = {table: (status, error) for _, _, table, _, _, status, error in audit}
    rows = []
    for table in silver.SILVER_STEPS:
        status, error = outcome.get(table, ("skipped", None))
        is_new = F.col("dwh_create_date") == silver.load_time(as_of)
        new, total = wh.read("silver", table).agg(F.count_if(is_new), F.count("*")).first()
        rows.append((table, status, new, total - new, error))
    return _report(spark, rows, "table_name string, status string, new_rows bigint, "
                                "old_rows bigint, error string")


def load_audit_log(spark: SparkSession, source_dir: str, wh: Warehouse, as_of=None) -> DataFrame:
    """Run the bronze and silver loads under one run id; return that run's audit rows."""
    as_of = silver.resolve_as_of(as_of)

    def body(run_id, audit):
        run_bronze(spark, source_dir, wh, run_id, audit)
        run_silver(wh, as_of, run_id, audit)

    run_id, _ = audited(wh, body)
    return wh.audit().where(F.col("run_id") == run_id)


def refresh_warehouse(spark: SparkSession, source_dir: str, wh: Warehouse,
                      as_of=None, source_format: str = "parquet") -> DataFrame:
    """Full refresh: raw sources to bronze, silver and the stored star schema.

    Returns one row per table written: (layer, table_name, rows).
    """
    as_of = silver.resolve_as_of(as_of)

    def body(run_id, audit):
        out = [("bronze", n, r) for n, r in run_bronze(spark, source_dir, wh, run_id, audit,
                                                       source_format)]
        out += [("silver", n, r) for n, r in run_silver(wh, as_of, run_id, audit)]
        out += [("gold", n, r) for n, r in run_gold(wh, run_id, audit)]
        wh.renew_names(LAYER_TABLES)
        return out

    _, written = audited(wh, body)
    return _report(spark, written, "layer string, table_name string, rows bigint")


def resume_failed_refresh(spark: SparkSession, source_dir: str, wh: Warehouse,
                          as_of=None) -> DataFrame:
    """Rerun a refresh after a stop or error; every table ends as after one clean run.

    A stopped run never committed a partial table, so a full rerun with the same
    inputs and ``as_of`` replaces each table with exactly the content of one
    uninterrupted run.
    """
    return refresh_warehouse(spark, source_dir, wh, as_of)


# Jobs over the raw tables under ``source_dir``, writing to the session's warehouse.

def _store_cleansed(spark: SparkSession, source_dir: str, table: str, warehouse: str | None,
                    as_of) -> DataFrame:
    """Replace one silver table by its cleansed raw table; returns the stored rows."""
    wh, as_of = warehouse_for(spark, source_dir, warehouse), silver.resolve_as_of(as_of)
    build = {table: lambda: silver.SILVER_STEPS[table](read_source(spark, source_dir, table), as_of)}
    audited(wh, lambda run_id, audit: replace_in_order(wh, "silver", build, run_id, audit))
    return wh.read("silver", table)


def clean_customers_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                        as_of=None) -> DataFrame:
    return _store_cleansed(spark, source_dir, "crm_cust_info", warehouse, as_of)


def clean_products_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                       as_of=None) -> DataFrame:
    return _store_cleansed(spark, source_dir, "crm_prd_info", warehouse, as_of)


def clean_sales_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                    as_of=None) -> DataFrame:
    return _store_cleansed(spark, source_dir, "crm_sales_details", warehouse, as_of)


def clean_demographics_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                           as_of=None) -> DataFrame:
    return _store_cleansed(spark, source_dir, "erp_cust_az12", warehouse, as_of)


def clean_locations_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                        as_of=None) -> DataFrame:
    return _store_cleansed(spark, source_dir, "erp_loc_a101", warehouse, as_of)


def clean_categories_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                         as_of=None) -> DataFrame:
    return _store_cleansed(spark, source_dir, "erp_px_cat_g1v2", warehouse, as_of)


def _publish(spark: SparkSession, source_dir: str, table: str, warehouse: str | None, as_of) -> DataFrame:
    """Publish a gold table built from the raw sources; returns the stored rows.

    Sales refer to the keys of both dimensions, so once a fact is published, the three tables
    are only ever replaced together.
    """
    wh, star = warehouse_for(spark, source_dir, warehouse), gold.StarSchema(spark, source_dir, as_of)
    alone = table != "fact_sales" and not wh.exists("gold", "fact_sales")
    cleansed = {n: star.silver(n) for n in silver.SILVER_STEPS}
    audited(wh, lambda run_id, audit: run_gold(wh, run_id, audit, (table,) if alone else GOLD_TABLES, cleansed))
    return wh.read("gold", table)


def dim_customer_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                     as_of=None) -> DataFrame:
    return _publish(spark, source_dir, "dim_customer", warehouse, as_of)


def dim_products_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                     as_of=None) -> DataFrame:
    return _publish(spark, source_dir, "dim_products", warehouse, as_of)


def fact_sales_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                   as_of=None) -> DataFrame:
    return _publish(spark, source_dir, "fact_sales", warehouse, as_of)


def load_bronze_job(spark: SparkSession, source_dir: str, warehouse: str | None = None
                    ) -> DataFrame:
    return load_bronze(spark, source_dir, warehouse_for(spark, source_dir, warehouse))


def load_silver_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                    as_of=None) -> DataFrame:
    wh = warehouse_for(spark, source_dir, warehouse)
    if not all(wh.exists("bronze", n) for n in SOURCE_TABLES):
        load_bronze(spark, source_dir, wh)
    return load_silver(spark, wh, as_of)


def load_silver_strict_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                           as_of=None) -> DataFrame:
    """Load silver as of the day before, then again in strict date mode, in a store of its own."""
    wh = Warehouse(spark, f"{warehouse_for(spark, source_dir, warehouse).root}/strict")
    as_of = silver.resolve_as_of(as_of)
    load_bronze(spark, source_dir, wh)
    load_silver(spark, wh, as_of - dt.timedelta(days=1))
    return load_silver_strict(spark, wh, as_of)


def load_audit_log_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                       as_of=None) -> DataFrame:
    return load_audit_log(spark, source_dir, warehouse_for(spark, source_dir, warehouse), as_of)


def refresh_warehouse_job(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                          as_of=None) -> DataFrame:
    return refresh_warehouse(spark, source_dir, warehouse_for(spark, source_dir, warehouse), as_of)


def resume_failed_refresh_job(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None, as_of=None) -> DataFrame:
    return resume_failed_refresh(spark, source_dir, warehouse_for(spark, source_dir, warehouse),
                                 as_of)


# Row counts the refresh jobs report, in DuckDB SQL over the raw, cleansed and gold tables.
LOAD_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_loaded FROM {n}" for n in SOURCE_TABLES)

_SILVER_NAMES = dict(zip(silver.SILVER_STEPS, (
    "clean_customers", "clean_products", "clean_sales", "clean_demographics",
    "clean_locations", "clean_categories")))

LOAD_SILVER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_loaded FROM {c}" for n, c in _SILVER_NAMES.items())

REFRESH_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{n}' AS table_name, count(*) AS rows FROM {n}"
     for n in SOURCE_TABLES]
    + [f"SELECT 'silver', '{n}', count(*) FROM {c}" for n, c in _SILVER_NAMES.items()]
    + [f"SELECT 'gold', '{n}', count(*) FROM {n}" for n in GOLD_TABLES])
