"""Incremental loads from extract files: sales appends and customer upserts.

Sales extract files are appended to silver sales one file at a time, in file-name
order, each exactly once: a file's rows are written to a new part and the file
name is committed to the table's ledger only after the write, so a rerun skips
it and a restart after a stop resumes at the first file not recorded. A resend
(``..._resend.csv``) is skipped when its original was received.

Customer extract files are merged into silver customers: per customer id the
newest record wins (NULL dates last); on equal dates a file line beats a raw CRM
row, a later file beats an earlier one and a later line an earlier line. The
winner is a maximum over a total order, so merging files one at a time, all at
once, or again gives the same table; the merge is one partial aggregation per
customer id, so no customer's candidates pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.dedup import latest_per_key
from starloom.operators.history import sequence_in_groups
from starloom.operators.keys import surrogate_keys
from starloom.plans import gold, silver
from starloom.schemas import BRONZE, SILVER
from starloom.session import checkpoint_dir
from starloom.sources import extracts
from starloom.sources.raw import read_extract_lines, read_source
from starloom.sources.warehouse import TableLoad, Warehouse, new_run_id

SALES_INCREMENTS = "crm_sales_increments"
CUSTOMER_STATE = "customer_candidates"
CUSTOMER_MERGES = "customer_merges"
QUARANTINE = "quarantine_increments"
WITHDRAWN = "withdrawn_files"

INCREMENTAL_SALES_SCHEMA = T.StructType(
    list(SILVER["crm_sales_details"].fields) + [T.StructField("source_file", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
_MERGE_LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def files_in_order(lines: DataFrame, prefix: str, skip_resends: bool = True) -> list[str]:
    """Extract file names with ``prefix`` in name order, without resends of received files.

    Only the distinct file names reach the driver.
    """
    names = sorted(r["file_name"] for r in
                   lines.where(F.col("file_name").startswith(prefix))
                        .select("file_name").distinct().collect())
    if not skip_resends:
        return names
    present = set(names)
    suffix = extracts.RESEND_SUFFIX
    return [n for n in names
            if not (n.endswith(suffix) and n[: -len(suffix)] + ".csv" in present)]


def without_withdrawn(wh: Warehouse, rows: DataFrame, column: str = "file_name") -> DataFrame:
    """Rows whose file hasn't been withdrawn; ``column`` names the file and is never NULL."""
    withdrawn = wh.committed_keys("silver", WITHDRAWN)
    return rows.where(~F.col(column).isin(sorted(withdrawn))) if withdrawn else rows


def ensure_silver_sales(wh: Warehouse, raw_sales: DataFrame, as_of) -> None:
    """Build silver sales from the raw sales lines when the store has none yet."""
    if not wh.exists("silver", "crm_sales_details"):
        wh.replace("silver", "crm_sales_details", silver.clean_sales(raw_sales, as_of))


def _quarantine_files(wh: Warehouse, lines: DataFrame, files: list[str], prefix: str) -> None:
    """Keep the malformed lines of files whose lines are not in quarantine yet."""
    kept = wh.committed_keys("bronze", QUARANTINE)
    new = [n for n in files if prefix + n not in kept]
    if new:
        wh.append_new("bronze", QUARANTINE, extracts.quarantine_malformed_lines(lines.where(F.col("file_name").isin(new))),
                      [prefix + n for n in new])


def append_sales_files(wh: Warehouse, lines: DataFrame, as_of=None) -> list[tuple[str, int]]:
    """Append every sales file not yet recorded, all with one write; returns (file, rows) appended."""
    run_id, audit = new_run_id(), []
    lines = without_withdrawn(wh, lines)
    recorded = wh.committed_keys("silver", SALES_INCREMENTS)
    files = [n for n in files_in_order(lines, extracts.SALES_PREFIX) if n not in recorded]
    if not files:
        return []
    new = lines.where(F.col("file_name").isin(files))
    try:
        with TableLoad(run_id, "silver", SALES_INCREMENTS, audit) as load:
            _quarantine_files(wh, lines, files, "sales/")
            rows = extracts.cleansed_extract_sales(new).select(
                *SILVER["crm_sales_details"].fieldNames()[:-1],
                silver.load_time(silver.resolve_as_of(as_of)).alias("dwh_create_date"),
                F.col("file_name").alias("source_file"))
            load.rows = wh.append_new("silver", SALES_INCREMENTS, rows, files)
        appended = wh.read_appended("silver", SALES_INCREMENTS, INCREMENTAL_SALES_SCHEMA, keys=files)
        counts = {r.source_file: r["count"] for r in appended.groupBy("source_file").count().collect()}
        done = [(name, counts.get(name, 0)) for name in files]
        audit[:] = [(run_id, "silver", f"crm_sales_details/{name}", n, audit[0][4], "ok", None) for name, n in done]
    finally:
        wh.append_audit(audit)
    return done


def sales_increments(wh: Warehouse) -> DataFrame:
    """The cleansed lines of every appended sales file that hasn't been withdrawn."""
    appended = wh.read_appended("silver", SALES_INCREMENTS, INCREMENTAL_SALES_SCHEMA)
    return without_withdrawn(wh, appended, "source_file")


def silver_sales_with_increments(wh: Warehouse) -> DataFrame:
    """Silver sales: the full load (source_file NULL) and every appended file."""
    base = wh.read("silver", "crm_sales_details").withColumn(
        "source_file", F.lit(None).cast("string"))
    return base.unionByName(sales_increments(wh))


def incremental_sales_load(wh: Warehouse, raw_sales: DataFrame, lines: DataFrame,
                           as_of=None) -> DataFrame:
    """Append new sales extract files to silver sales; returns the resulting table."""
    ensure_silver_sales(wh, raw_sales, as_of)
    append_sales_files(wh, lines, as_of)
    return silver_sales_with_increments(wh)


# --- customers --------------------------------------------------------------

_RAW_CUSTOMER_COLUMNS = BRONZE["crm_cust_info"].fieldNames()


def _candidate_rank() -> Column:
    """Total order of customer candidates; the maximum wins."""
    return F.struct(
        F.col("cst_create_date").isNotNull().alias("dated"), F.col("cst_create_date"),
        F.col("is_file"), F.col("file_name"), F.col("line_no"),
        *[F.col(c) for c in _RAW_CUSTOMER_COLUMNS if c not in ("cst_id", "cst_create_date")])


def initial_candidates(raw_customers: DataFrame) -> DataFrame:
    """One raw CRM row per customer id by the cleansing tie rule, as merge candidates."""
    latest = latest_per_key(raw_customers.where(F.col("cst_id").isNotNull()), ["cst_id"],
                            silver.customer_order())
    return latest.select(*_RAW_CUSTOMER_COLUMNS, F.lit(False).alias("is_file"),
                         F.lit(None).cast("string").alias("file_name"),
                         F.lit(None).cast("long").alias("line_no"))


def file_candidates(lines: DataFrame) -> DataFrame:
    """Well-formed customer extract lines with an id, as merge candidates."""
    parsed = extracts.ingest_customer_csv(lines).where(F.col("cst_id").isNotNull())
    return parsed.select(*_RAW_CUSTOMER_COLUMNS, F.lit(True).alias("is_file"), "file_name",
                         "line_no")


def best_per_id(candidates: DataFrame) -> DataFrame:
    """The winning candidate per customer id (one partial aggregation)."""
    cols = [c for c in candidates.columns if c != "cst_id"]
    best = candidates.groupBy("cst_id").agg(F.max(
        F.struct(_candidate_rank().alias("rank"), *[F.col(c) for c in cols])).alias("b"))
    return best.select("cst_id", *[F.col(f"b.{c}").alias(c) for c in cols])


def merge_candidates(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Best candidate per customer id among the current winners and the incoming rows.

    Only customers named by the incoming rows are merged again; every other current
    row passes through a left-anti filter against those ids (broadcast when the
    batch is small), so a merge does not regroup the whole customer table.
    """
    fresh = best_per_id(incoming.select(*current.columns))
    ids = fresh.select("cst_id")
    untouched = current.join(ids, "cst_id", "left_anti")
    touched = current.join(ids, "cst_id", "left_semi")
    merged = best_per_id(touched.unionByName(fresh))
    return untouched.unionByName(merged.select(*current.columns))


def cleanse_candidates(candidates: DataFrame, as_of) -> DataFrame:
    """Silver customers from the winning candidates."""
    return silver.stamp(silver.cleanse_customer_columns(candidates), "crm_cust_info", as_of)


def merged_customers(raw_customers: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Silver customers after all customer extract files."""
    return cleanse_candidates(best_per_id(initial_candidates(raw_customers).unionByName(file_candidates(lines))), as_of)


def publish_customers(wh: Warehouse, winners: DataFrame, as_of, base: str) -> int:
    """Store winning candidates and the silver customers made of them together; returns the customers."""
    staged = {CUSTOMER_STATE: wh.stage("silver", CUSTOMER_STATE, winners)}
    written = wh.spark.read.parquet(f"{wh.table_dir('silver', CUSTOMER_STATE)}/v={staged[CUSTOMER_STATE][0]}")
    staged["crm_cust_info"] = wh.stage("silver", "crm_cust_info", cleanse_candidates(written, as_of))
    wh.commit_together("silver", staged, base)
    return staged["crm_cust_info"][1]


def upsert_customer_files(wh: Warehouse, raw_customers: DataFrame, lines: DataFrame,
                          as_of=None) -> DataFrame:
    """Merge every customer file not yet recorded into silver customers; returns the table.

    Merges publish the winning candidates and the customers together, under one id. If the
    customers carry another id, a full load has replaced them since: they are built anew from
    the raw rows and all files.
    """
    as_of, lines = silver.resolve_as_of(as_of), without_withdrawn(wh, lines)
    run_id, audit = new_run_id(), []
    state, published = (wh.current("silver", t) for t in (CUSTOMER_STATE, "crm_cust_info"))
    anew = not (state and published and state["run_id"] == published["run_id"])
    base = run_id if anew else state["run_id"]
    recorded = wh.committed_keys("silver", CUSTOMER_MERGES)
    pending = [n for n in files_in_order(lines, extracts.CUSTOMER_PREFIX, skip_resends=False)
               if f"{base}/{n}" not in recorded]
    if not pending and not anew:
        return wh.read("silver", "crm_cust_info")
    incoming = file_candidates(lines.where(F.col("file_name").isin(pending)))
    try:
        _quarantine_files(wh, lines, pending, "customers/")
        with TableLoad(run_id, "silver", "crm_cust_info", audit) as load:
            winners = best_per_id(initial_candidates(raw_customers).unionByName(incoming)) if anew \
                else merge_candidates(wh.read("silver", CUSTOMER_STATE), incoming)
            load.rows = publish_customers(wh, winners, as_of, base)
        if pending:
            wh.append_new("silver", CUSTOMER_MERGES, wh.spark.createDataFrame([(n,) for n in pending], _MERGE_LEDGER_SCHEMA),
                          [f"{base}/{n}" for n in pending])
    finally:
        wh.append_audit(audit)
    return wh.read("silver", "crm_cust_info")


def customer_changes(raw_customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers that the extract files add to silver customers or change, with their new values.

    Only customers named in a file can differ, so the others are filtered out first. A newer
    record with the same values is no change. Replacing or adding these rows by ``cst_id`` turns
    the customers before the files into those after them.
    """
    incoming = file_candidates(lines)
    before = initial_candidates(raw_customers.join(incoming.select("cst_id").distinct(), "cst_id", "left_semi"))
    after = silver.cleanse_customer_columns(best_per_id(before.unionByName(incoming)))
    values = [c for c in _RAW_CUSTOMER_COLUMNS if c != "cst_id"]
    old = silver.cleanse_customer_columns(before).select(
        "cst_id", F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in values])
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in values]))
    compared = after.join(old, "cst_id", "left").withColumn("changed_columns", F.when(F.col("known"), differing))
    return compared.where(F.col("known").isNull() | (F.size("changed_columns") > 0)).select(
        "cst_id", F.when(F.col("known"), "updated").otherwise("inserted").alias("change"),
        "changed_columns", *values)


# Jobs over the raw tables under ``source_dir``.

def customer_change_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_changes(read_source(spark, source_dir, "crm_cust_info"), read_extract_lines(spark, source_dir))


def incremental_sales_load_job(spark: SparkSession, source_dir: str,
                               warehouse: str | None = None, as_of=None) -> DataFrame:
    from starloom.plans.refresh import warehouse_for
    wh = warehouse_for(spark, source_dir, warehouse)
    return incremental_sales_load(wh, read_source(spark, source_dir, "crm_sales_details"),
                                  read_extract_lines(spark, source_dir), as_of)


def upsert_customers_from_extracts_job(spark: SparkSession, source_dir: str,
                                       warehouse: str | None = None, as_of=None) -> DataFrame:
    from starloom.plans.refresh import warehouse_for
    wh = warehouse_for(spark, source_dir, warehouse)
    return upsert_customer_files(wh, read_source(spark, source_dir, "crm_cust_info"),
                                 read_extract_lines(spark, source_dir), as_of)


def late_extract_lines_job(spark: SparkSession, source_dir: str,
                           max_delay_days: int = 30) -> DataFrame:
    lines = read_extract_lines(spark, source_dir)
    return extracts.late_extract_lines(extracts.cleansed_extract_sales(lines), max_delay_days)


# DuckDB SQL of the incremental results over the raw tables and two cleansed ones: ``clean_sales``
# and ``cleansed_extract_sales``. ``params`` has the load time ``as_of``.
LATE_EXTRACT_LINES_SQL = """
SELECT file_name, line_no, sls_ord_num, sls_order_dt AS order_date, file_date,
       CAST(datediff('day', sls_order_dt, file_date) AS INTEGER) AS days_late
FROM (SELECT *, CAST(strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS file_date
      FROM cleansed_extract_sales WHERE sls_order_dt IS NOT NULL) t
WHERE datediff('day', sls_order_dt, file_date) > 30"""

INCREMENTAL_SALES_LOAD_SQL = """WITH sales_files AS (
  SELECT DISTINCT file_name FROM extract_lines WHERE starts_with(file_name, 'sales_details_')),
loaded_files AS (
  SELECT f.file_name FROM sales_files f
  WHERE NOT (ends_with(f.file_name, '_resend.csv') AND EXISTS (
    SELECT 1 FROM sales_files o WHERE o.file_name = substring(f.file_name, 1, length(f.file_name) - 11) || '.csv')))
SELECT *, CAST(NULL AS VARCHAR) AS source_file FROM clean_sales
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, (SELECT as_of FROM params), file_name
FROM cleansed_extract_sales WHERE file_name IN (SELECT file_name FROM loaded_files)"""


# --- gold refresh after incremental merges ------------------------------------

FACT_INCREMENTS = "fact_sales_increments"
_CUSTOMER_NATURAL_KEY = ("customer_id", "country", "birth_date", "gender")


def _ordinal_within(df: DataFrame, keys) -> DataFrame:
    """Number identical natural keys 1..k so repeated dimension rows pair one to one."""
    order = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return sequence_in_groups(df, keys, order).withColumnRenamed("_seq", "_ord")


def refresh_customer_dimension(old_dim: DataFrame, rows: DataFrame) -> DataFrame:
    """Customer dimension rows with stable keys, so that stored sales keep their customer.

    A row that agrees with an old one in the natural key keeps its key. Then the other rows of a
    customer take over that customer's other keys, as when a gender or country changed. Rows
    left over are numbered after the largest existing key in the dimension's order. A key that
    no row takes over stays with its old row, because stored sales may refer to it.
    """
    keys = list(_CUSTOMER_NATURAL_KEY)
    same = _with_keys(_ordinal_within(rows, keys),
                      _ordinal_within(old_dim.select(*keys, "customer_key"), keys), keys)
    spare = old_dim.join(same.select("customer_key"), "customer_key", "left_anti")
    changed = same.where(F.col("customer_key").isNull()).drop("customer_key")
    moved = _with_keys(_ordinal_within(changed, ["customer_id"]),
                       _ordinal_within(spare.select("customer_id", "customer_key"), ["customer_id"]),
                       ["customer_id"])
    kept = same.unionByName(moved).where(F.col("customer_key").isNotNull())
    left = spare.join(moved.select("customer_key"), "customer_key", "left_anti")
    fresh = moved.where(F.col("customer_key").isNull()).drop("customer_key")
    top = old_dim.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    order = [F.col(c).asc_nulls_first() for c in (*keys, "customer_number", "first_name",
                                                  "last_name", "martial_status", "create_date")]
    numbered = surrogate_keys(fresh, order, "customer_key")
    numbered = numbered.withColumn("customer_key", F.col("customer_key") + F.lit(top))
    return kept.unionByName(numbered).unionByName(left).select(*gold.DIM_CUSTOMER_COLUMNS)


def _with_keys(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` with the key of the old row that shares ``keys`` and ``_ord``, if any."""
    old = old.select("customer_key", *[F.col(k).alias(f"_old_{k}") for k in (*keys, "_ord")])
    cond = [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in (*keys, "_ord")]
    checkpoint_dir(new.sparkSession)
    return new.join(old, cond, "left").select(*[c for c in new.columns if c != "_ord"], "customer_key").checkpoint()


def refresh_gold_incrementally(wh: Warehouse) -> DataFrame:
    """Bring the stored star schema up to date after incremental loads, without a rebuild.

    The customer dimension keeps every existing key and numbers only new rows; the
    product dimension, which incremental loads do not touch, stays as stored; fact
    rows are added only for sales files appended since the last refresh, each file
    exactly once. Returns (table_name, rows_before, rows_added, rows_after).
    """
    run_id, audit = new_run_id(), []
    try:
        old_dim = wh.read("gold", "dim_customer")
        before_dim = old_dim.count()
        rows = gold.customer_rows(wh.read("silver", "crm_cust_info"),
                                  wh.read("silver", "erp_cust_az12"),
                                  wh.read("silver", "erp_loc_a101"))
        with TableLoad(run_id, "gold", "dim_customer", audit) as load:
            staged = wh.stage("gold", "dim_customer", refresh_customer_dimension(old_dim, rows))
            wh.commit_together("gold", {"dim_customer": staged}, run_id)
            load.rows = staged[1]
        after_dim = load.rows
        products, customers = wh.read("gold", "dim_products"), wh.read("gold", "dim_customer")
        before_fact = fact_with_increments(wh).count()
        applied, base = wh.committed_keys("gold", FACT_INCREMENTS), _fact_base(wh)
        increments = sales_increments(wh)
        files = sorted(r[0] for r in increments.select("source_file").distinct().collect())
        new, added = [n for n in files if base + n not in applied], 0
        if new:
            with TableLoad(run_id, "gold", "fact_sales", audit) as load:
                sales = increments.where(F.col("source_file").isin(new))
                load.rows = added = wh.append_new("gold", FACT_INCREMENTS, gold.fact_sales(sales, products, customers),
                                                  [base + n for n in new])
    finally:
        wh.append_audit(audit)
    return wh.spark.createDataFrame(
        [("dim_customer", before_dim, after_dim - before_dim, after_dim),
         ("fact_sales", before_fact, added, before_fact + added)],
        "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def _fact_base(wh: Warehouse) -> str:
    """Start of the keys of fact increments that belong to the stored full fact.

    A full refresh numbers customers anew, so increments of an earlier fact don't fit the new one.
    """
    return f"{wh.current('gold', 'fact_sales')['version']}/"


def fact_with_increments(wh: Warehouse) -> DataFrame:
    """The stored fact and every fact increment added since the last full refresh."""
    base = wh.read("gold", "fact_sales")
    return base.unionByName(wh.read_appended("gold", FACT_INCREMENTS, base.schema, _fact_base(wh)))


def incremental_fact_refresh_job(spark: SparkSession, source_dir: str,
                                 warehouse: str | None = None, as_of=None) -> DataFrame:
    """Full refresh once if needed, merge the extract files, then refresh gold incrementally."""
    from starloom.plans.refresh import LAYER_TABLES, refresh_warehouse, warehouse_for
    wh = warehouse_for(spark, source_dir, warehouse)
    if not all(wh.exists(layer, table) for layer in ("gold", "silver") for table in LAYER_TABLES[layer]):
        refresh_warehouse(spark, source_dir, wh, as_of)
    lines = read_extract_lines(spark, source_dir)
    append_sales_files(wh, lines, as_of)
    upsert_customer_files(wh, read_source(spark, source_dir, "crm_cust_info"), lines, as_of)
    return refresh_gold_incrementally(wh)
