"""Raise an alert for every order that wasn't shipped by its due date, while sales files arrive.

The clock is the date in the names of the files that have arrived. Orders with a late line wait
in a stored table until the clock passes their due date. Each micro-batch reads the waiting
orders and the new files only, appends the alerts that are due and replaces the waiting orders.
Both are committed under the batch's key, alerts first, so a stopped batch can be run again: it
finds its own alerts and raises none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom import session
from starloom.sources import extracts
from starloom.sources.warehouse import Warehouse
from starloom.streaming.extracts import _batch_key, _start

WAITING = "orders_awaiting_shipment"
ALERTS = "overdue_shipment_alerts"
FILE_DATES = "sales_file_dates"

_ALERT_SCHEMA = "order_number string, alert_date date, due_date date"


def late_orders(sales: DataFrame) -> DataFrame:
    """Orders with a line that is late, and the first date on which the clock can tell.

    A line is late if it has a due date and no ship date up to then. That shows once the clock has
    passed the due date, and not before the line's own file. Of several late lines the first to
    show counts.
    """
    late = sales.where(F.col("sls_due_dt").isNotNull() & F.col("sls_ord_num").isNotNull()
                       & (F.col("sls_ship_dt").isNull() | (F.col("sls_ship_dt") > F.col("sls_due_dt"))))
    shows = F.greatest(extracts.file_date(F.col("file_name")), F.date_add("sls_due_dt", 1))
    return _first_to_show(late.select(F.col("sls_ord_num").alias("order_number"), shows.alias("shows"),
                                      F.col("sls_due_dt").alias("due_date")))


def _first_to_show(late: DataFrame) -> DataFrame:
    first = late.groupBy("order_number").agg(F.min(F.struct("shows", "due_date")).alias("first"))
    return first.select("order_number", "first.*")


def start_overdue_stream(lines: DataFrame, wh: Warehouse, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Watch arriving sales files, in file-name order, for orders that become overdue."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(checkpoint_dir, batch_id)
        waiting = wh.current("gold", WAITING)
        if waiting and waiting["run_id"] == key:
            return  # the batch was finished before the stream stopped
        files = batch.where(F.col("file_name").startswith(extracts.SALES_PREFIX))
        dates = files.select(extracts.file_date(F.col("file_name")).alias("date")).distinct()
        wh.append("gold", FILE_DATES, dates, key)
        # One date per day on which files came. Waiting orders show after all earlier ones.
        clock = [r.date for r in wh.read_appended("gold", FILE_DATES, dates.schema).distinct().orderBy("date").collect()]
        orders = late_orders(extracts.cleansed_extract_sales(files))
        if waiting:
            orders = _first_to_show(orders.unionByName(wh.read("gold", WAITING)))
        alerted = overdue_shipments(wh).select("order_number")
        reached = F.filter(F.array(*map(F.lit, clock)).cast("array<date>"), lambda day: day >= F.col("shows"))
        judged = orders.join(alerted, "order_number", "left_anti").withColumn("alert_date", F.array_min(reached)).checkpoint()
        wh.append("gold", ALERTS, judged.where(F.col("alert_date").isNotNull())
                  .select("order_number", "alert_date", "due_date"), key)
        wh.replace("gold", WAITING, judged.where(F.col("alert_date").isNull()).drop("alert_date"), key)

    session.checkpoint_dir(wh.spark)
    return _start(lines, checkpoint_dir, handle, available_now, "overdue_shipments_stream")


def overdue_shipments(wh: Warehouse) -> DataFrame:
    """All alerts raised so far, one per order."""
    schema = wh.spark.createDataFrame([], _ALERT_SCHEMA).schema
    return wh.read_appended("gold", ALERTS, schema)
