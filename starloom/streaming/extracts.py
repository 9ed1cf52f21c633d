"""Structured Streaming over arriving extract files.

Extract files land in a folder as Parquet files of raw lines (file_name, line_no,
line); a file stream picks them up as they arrive. Each micro-batch is parsed
and cleansed with the same rules as the batch jobs inside ``foreachBatch``, which
sees whole files, so a line can be checked against its own file's header.

Every sink is exactly-once: a micro-batch's output is appended to the versioned
store under a key made of the stream's checkpoint and the batch id, and a key
already committed is skipped. When a stopped stream restarts from its
checkpoint, Spark replays the unfinished batch with the same id and the same
files, so no line is skipped or repeated.

* ``start_sales_stream`` keeps every well-formed sales line (resends included),
  cleansed, and quarantines malformed lines with their reason.
* ``start_daily_sales_stream`` keeps per-day partial totals per micro-batch; the
  running daily totals are their sum, so late lines count in their own order
  date's row however late they arrive, and nothing is dropped for lateness.
* ``start_customer_stream`` merges customer files into silver customers; the
  merge is a maximum over a total order, so the result does not depend on how
  the stream is cut into batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.plans import incremental, silver
from starloom.schemas import EXTRACT_LINES
from starloom.sources import extracts
from starloom.sources.warehouse import Warehouse

STREAM_SALES = "stream_sales_lines"
STREAM_QUARANTINE = "stream_quarantine_lines"
DAILY_PARTIALS = "stream_daily_sales_partials"

#: Files that one micro-batch takes at most. Each batch commits its tables once, so a backlog of
#: many small files costs little more than its lines; results don't depend on this.
FILES_PER_BATCH = 100

STREAM_SALES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [f for f in silver.SILVER["crm_sales_details"].fields if f.name != "dwh_create_date"])
DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("lines", T.LongType()),
    T.StructField("sales_amount", T.LongType()), T.StructField("quantity", T.LongType())])


def extract_line_stream(spark: SparkSession, landing_dir: str, prefix: str | None = None,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of raw extract lines from Parquet files arriving under ``landing_dir``."""
    stream = (spark.readStream.schema(EXTRACT_LINES)
                   .option("maxFilesPerTrigger", max_files_per_trigger)
                   .parquet(landing_dir))
    if prefix:
        stream = stream.where(F.col("file_name").startswith(prefix))
    return stream


def _batch_key(checkpoint_dir: str, batch_id: int) -> str:
    return f"{hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:12]}-{batch_id:012d}"


def _start(lines: DataFrame, checkpoint_dir: str, handle, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (lines.writeStream.queryName(name)
                   .option("checkpointLocation", checkpoint_dir)
                   .foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_sales_stream(lines: DataFrame, wh: Warehouse, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Parse, validate and cleanse each arriving sales line; quarantine malformed ones."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(checkpoint_dir, batch_id)
        sales = batch.where(F.col("file_name").startswith(extracts.SALES_PREFIX))
        wh.append("bronze", STREAM_QUARANTINE, extracts.quarantine_malformed_lines(sales), key)
        wh.append("silver", STREAM_SALES, extracts.cleansed_extract_sales(sales), key)

    return _start(lines, checkpoint_dir, handle, available_now, "stream_sales_extracts")


def streamed_sales(wh: Warehouse) -> DataFrame:
    """Every cleansed sales line received by the sales stream so far."""
    return wh.read_appended("silver", STREAM_SALES, STREAM_SALES_SCHEMA)


def streamed_quarantine(wh: Warehouse) -> DataFrame:
    return wh.read_appended("bronze", STREAM_QUARANTINE, incremental.QUARANTINE_SCHEMA)


def daily_partials(cleansed: DataFrame) -> DataFrame:
    """Per-order-date line count, amount and units of some cleansed sales lines."""
    return (cleansed.where(F.col("sls_order_dt").isNotNull())
                    .groupBy(F.col("sls_order_dt").alias("order_date"))
                    .agg(F.count(F.lit(1)).alias("lines"),
                         F.sum("sls_sales").alias("sales_amount"),
                         F.sum("sls_quantity").alias("quantity")))


def start_daily_sales_stream(lines: DataFrame, wh: Warehouse, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Maintain running daily sales totals from arriving sales files, late lines included."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        sales = batch.where(F.col("file_name").startswith(extracts.SALES_PREFIX))
        wh.append("gold", DAILY_PARTIALS, daily_partials(extracts.cleansed_extract_sales(sales)),
                  _batch_key(checkpoint_dir, batch_id))

    return _start(lines, checkpoint_dir, handle, available_now, "streaming_daily_sales")


def daily_sales(wh: Warehouse) -> DataFrame:
    """Running daily totals: the sum of all committed per-batch partials."""
    parts = wh.read_appended("gold", DAILY_PARTIALS, DAILY_SCHEMA)
    return parts.groupBy("order_date").agg(
        F.sum("lines").alias("lines"), F.sum("sales_amount").alias("sales_amount"),
        F.sum("quantity").alias("quantity"))


def start_customer_stream(lines: DataFrame, wh: Warehouse, raw_customers: DataFrame,
                          checkpoint_dir: str, as_of=None,
                          available_now: bool = True) -> StreamingQuery:
    """Merge arriving customer files into silver customers as they arrive."""
    as_of = silver.resolve_as_of(as_of)
    if not wh.exists("silver", incremental.CUSTOMER_STATE):
        wh.replace("silver", incremental.CUSTOMER_STATE,
                   incremental.initial_candidates(raw_customers))

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(checkpoint_dir, batch_id)
        customers = batch.where(F.col("file_name").startswith(extracts.CUSTOMER_PREFIX))
        wh.append("bronze", STREAM_QUARANTINE,
                  extracts.quarantine_malformed_lines(customers), f"customers-{key}")
        state = incremental.merge_candidates(wh.read("silver", incremental.CUSTOMER_STATE),
                                             incremental.file_candidates(customers))
        wh.replace("silver", incremental.CUSTOMER_STATE, state, key)
        wh.replace("silver", "crm_cust_info",
                   incremental.cleanse_candidates(wh.read("silver", incremental.CUSTOMER_STATE),
                                                  as_of), key)

    return _start(lines, checkpoint_dir, handle, available_now, "stream_customer_extracts")


def streamed_customers(wh: Warehouse, as_of=None) -> DataFrame:
    """Silver customers after the merged stream so far."""
    if not wh.exists("silver", "crm_cust_info"):
        return incremental.cleanse_candidates(wh.read("silver", incremental.CUSTOMER_STATE),
                                              as_of)
    return wh.read("silver", "crm_cust_info")


# DuckDB SQL of the final stream results over ``cleansed_extract_sales``, the cleansed lines of all
# files at once: the streams must equal it however they are cut into batches.
STREAM_SALES_EXTRACTS_SQL = "SELECT * FROM cleansed_extract_sales"

STREAMING_DAILY_SALES_SQL = """
SELECT sls_order_dt AS order_date, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity
FROM cleansed_extract_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1"""
