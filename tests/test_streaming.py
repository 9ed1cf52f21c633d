"""Streams: the result does not depend on batch sizes, and a restart neither skips nor repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starloom.schemas import BRONZE, EXTRACT_LINES
from starloom.sources.raw import read_extract_lines
from starloom.sources.warehouse import Warehouse
from starloom.streaming import extracts as streams


def _stage(spark, data_dir, tmp_path, prefix):
    lines = read_extract_lines(spark, os.path.join(data_dir, "sf0.001")) \
        .where(F.col("file_name").startswith(prefix))
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for i, n in enumerate(names):
        lines.where(F.col("file_name") == n).write.parquet(str(tmp_path / "landing" / f"{i:04d}"))
    return str(tmp_path / "landing" / "*"), len(names)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_sales_stream_same_result_for_any_batching_and_restart(spark, data_dir, tmp_path):
    landing, files = _stage(spark, data_dir, tmp_path, "sales_details_")
    one = Warehouse(spark, str(tmp_path / "one"))
    streams.start_sales_stream(streams.extract_line_stream(spark, landing, max_files_per_trigger=1),
                               one, str(tmp_path / "ck1")).awaitTermination()
    all_at_once = Warehouse(spark, str(tmp_path / "all"))
    streams.start_sales_stream(streams.extract_line_stream(spark, landing, max_files_per_trigger=100),
                               all_at_once, str(tmp_path / "ck2")).awaitTermination()
    assert _rows(streams.streamed_sales(one)) == _rows(streams.streamed_sales(all_at_once))
    # Restarting from the same checkpoint finds nothing new and adds nothing.
    before = _rows(streams.streamed_sales(one))
    streams.start_sales_stream(streams.extract_line_stream(spark, landing), one,
                               str(tmp_path / "ck1")).awaitTermination()
    assert _rows(streams.streamed_sales(one)) == before


def test_replayed_batch_is_not_counted_twice(spark, data_dir, tmp_path):
    landing, _ = _stage(spark, data_dir, tmp_path, "sales_details_")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ck = str(tmp_path / "ck")
    streams.start_daily_sales_stream(streams.extract_line_stream(spark, landing), wh, ck) \
        .awaitTermination()
    totals = _rows(streams.daily_sales(wh))
    # A batch replayed after a crash arrives with a batch id that is already committed.
    batch = read_extract_lines(spark, os.path.join(data_dir, "sf0.001")) \
        .where(F.col("file_name").startswith("sales_details_"))
    from starloom.sources import extracts
    assert wh.append("gold", streams.DAILY_PARTIALS,
                     streams.daily_partials(extracts.cleansed_extract_sales(batch)),
                     streams._batch_key(ck, 0)) is None
    assert _rows(streams.daily_sales(wh)) == totals


def test_customer_stream_equals_batch_upsert(spark, data_dir, tmp_path):
    from starloom.plans import incremental
    from starloom.sources.raw import read_source
    small = os.path.join(data_dir, "sf0.001")
    landing, _ = _stage(spark, data_dir, tmp_path, "cust_info_")
    raw = read_source(spark, small, "crm_cust_info")
    as_of = "2024-06-30T08:00:00"
    wh = Warehouse(spark, str(tmp_path / "stream"))
    streams.start_customer_stream(streams.extract_line_stream(spark, landing), wh, raw,
                                  str(tmp_path / "ck"), as_of).awaitTermination()
    batch = incremental.upsert_customer_files(Warehouse(spark, str(tmp_path / "batch")), raw,
                                              read_extract_lines(spark, small), as_of)
    assert _rows(streams.streamed_customers(wh, as_of)) == _rows(batch)


def test_sales_backlog_of_small_files_is_one_batch(spark, data_dir, tmp_path):
    landing, files = _stage(spark, data_dir, tmp_path, "sales_details_")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    streams.start_sales_stream(streams.extract_line_stream(spark, landing), wh, str(tmp_path / "ck")).awaitTermination()
    assert len(wh.committed_keys("silver", streams.STREAM_SALES)) == 1 < files


def test_daily_totals_of_a_backlog_are_one_batch(spark, data_dir, tmp_path):
    landing, files = _stage(spark, data_dir, tmp_path, "sales_details_")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    streams.start_daily_sales_stream(streams.extract_line_stream(spark, landing), wh, str(tmp_path / "ck")).awaitTermination()
    assert len(wh.committed_keys("gold", streams.DAILY_PARTIALS)) == 1 < files


def test_customer_backlog_is_merged_once(spark, tmp_path):
    header = "cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gndr,cst_create_date"
    for i in range(3):  # made-up customers
        rows = [(f"cust_info_2014010{i + 1}_{i:06d}.csv", n, line) for n, line in enumerate([header, f"{i},C{i},A,B,M,F,2014-01-01"], 1)]
        spark.createDataFrame(rows, EXTRACT_LINES).coalesce(1).write.parquet(str(tmp_path / "landing" / str(i)))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    streams.start_customer_stream(streams.extract_line_stream(spark, str(tmp_path / "landing" / "*")), wh,
                                  spark.createDataFrame([], BRONZE["crm_cust_info"]), str(tmp_path / "ck")).awaitTermination()
    assert len(wh.committed_keys("silver", "crm_cust_info")) == 1
    assert {r.cst_id for r in streams.streamed_customers(wh).collect()} == {0, 1, 2}
