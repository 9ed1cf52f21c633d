"""Refresh jobs: full replacement, reruns, failed loads that keep old tables, the audit."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from starloom.plans import refresh
from starloom.schemas import SOURCE_TABLES
from starloom.sources.warehouse import Warehouse

AS_OF = dt.datetime(2024, 6, 30, 8, 0, 0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _counts(wh, layer):
    return {t: wh.read(layer, t).count() for t in SOURCE_TABLES}


@pytest.fixture()
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_reruns_replace_and_never_accumulate(spark, small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = _rows(refresh.refresh_warehouse(spark, small, wh, AS_OF))
    tables = {(l, t): _rows(wh.read(l, t)) for l, t, _ in first}
    second = _rows(refresh.refresh_warehouse(spark, small, wh, AS_OF))
    assert first == second and len(first) == 15
    assert {(l, t): _rows(wh.read(l, t)) for l, t, _ in second} == tables
    audit = wh.audit()
    assert audit.count() == 30 and audit.where(F.col("status") != "ok").count() == 0


def test_failed_bronze_load_keeps_old_tables_and_is_audited(spark, small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh.load_bronze(spark, small, wh)
    before = _counts(wh, "bronze")
    broken = tmp_path / "broken"
    broken.mkdir()
    for t in SOURCE_TABLES:
        if t != "erp_cust_az12":
            shutil.copytree(os.path.join(small, f"{t}.parquet"), broken / f"{t}.parquet") \
                if os.path.isdir(os.path.join(small, f"{t}.parquet")) else \
                shutil.copy(os.path.join(small, f"{t}.parquet"), broken / f"{t}.parquet")
    with pytest.raises(Exception):
        refresh.load_bronze(spark, str(broken), wh)
    assert _counts(wh, "bronze") == before
    audit = wh.audit().orderBy("run_id").collect()
    failed = [r for r in audit if r.status == "failed"]
    assert len(failed) == 1 and failed[0].table_name == "erp_cust_az12"
    assert failed[0].rows_written is None and failed[0].error
    tried = [r.table_name for r in audit if r.run_id == failed[0].run_id]
    assert tried == list(SOURCE_TABLES[:4])


def test_resume_after_a_stop_equals_one_clean_run(spark, small, tmp_path):
    clean = Warehouse(spark, str(tmp_path / "clean"))
    refresh.refresh_warehouse(spark, small, clean, AS_OF)
    stopped = Warehouse(spark, str(tmp_path / "stopped"))
    refresh.refresh_warehouse(spark, small, stopped, AS_OF)
    # A later run that dies inside a table write: its files exist but are never committed.
    half = spark.read.parquet(small + "/crm_sales_details.parquet").limit(10)
    half.write.parquet(stopped.table_dir("bronze", "crm_sales_details") + "/v=99999999-partial")
    assert stopped.read("bronze", "crm_sales_details").count() == \
        clean.read("bronze", "crm_sales_details").count()
    out = _rows(refresh.resume_failed_refresh(spark, small, stopped, AS_OF))
    assert out == _rows(refresh.refresh_warehouse(spark, small, clean, AS_OF))
    for layer, table, _ in out:
        assert _rows(stopped.read(layer, table)) == _rows(clean.read(layer, table))


def test_load_audit_log_rows(spark, small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    out = refresh.load_audit_log(spark, small, wh, AS_OF).collect()
    assert len(out) == 12 and {r.status for r in out} == {"ok"}
    assert len({r.run_id for r in out}) == 1
    refresh.load_audit_log(spark, small, wh, AS_OF)
    assert wh.audit().count() == 24
