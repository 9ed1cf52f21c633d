"""Parsing of extract lines: well-formed rows, quarantine reasons, per-file audit."""

from __future__ import annotations

import datetime as dt

from starloom.sources import extracts

SALES_HEADER = ("sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
                "sls_sales,sls_quantity,sls_price")
CUST_HEADER = ("cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gndr,"
               "cst_create_date")

# Made-up extract files for the test: one sales file with CRLF endings, its resend,
# and one customer file, with every kind of defect the parser must catch.
SALES = "sales_details_20240105_000001.csv"
RESEND = "sales_details_20240105_000001_resend.csv"
CUST = "cust_info_20240105_000002.csv"
LINES = [
    (SALES, 1, SALES_HEADER + "\r"),
    (SALES, 2, "SO1,AB-1, 7,20240101,20240103,20240110,10,1,10\r"),
    (SALES, 3, "SO1,AB-1,7,20240101,20240103,20240110,10,1,10\r"),
    (SALES, 4, "SO2,\"AB,2\",7,20240101,20240103,20240110,10,1,10\r"),
    (SALES, 5, SALES_HEADER + "\r"),
    (SALES, 6, "SO3,AB-3,,,0,1234,,,\r"),
    (SALES, 7, "SO4,AB-4,7,20240101,20240103,20240110,1.5,1,10\r"),
    (SALES, 8, "SO5,AB-5,99999999999,20240101,20240103,20240110,99999999999,1,10\r"),
    (SALES, 9, "\r"),
    (SALES, 10, ""),
    (RESEND, 1, SALES_HEADER),
    (RESEND, 2, "SO1,AB-1,7,20240101,20240103,20240110,10,1,10"),
    (CUST, 1, CUST_HEADER),
    (CUST, 2, "11,CU11, Ann ,Lee,S,F,2024-01-02"),
    (CUST, 3, "12,CU12,Bo,Kim,M,M,2024-02-30"),
    (CUST, 4, "13,CU13,Cy,Ng,M,M,2024-1-05"),
    (CUST, 5, "x14,CU14,Di,Oz,M,M,2024-01-05"),
    (CUST, 6, "15,CU15,Ed,Po,M,M,"),
    (CUST, 7, "16,CU16,Ed,Po,M,M,2024-01-05,extra"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_quarantine_reasons(spark):
    got = {(r.file_name, r.line_no): r.reason
           for r in extracts.quarantine_malformed_lines(_lines(spark)).collect()}
    assert got == {(SALES, 2): "bad_integer", (SALES, 4): "field_count", (SALES, 5): "header",
                   (SALES, 7): "bad_integer", (SALES, 8): "bad_integer",
                   (CUST, 3): "bad_date", (CUST, 4): "bad_date", (CUST, 5): "bad_integer",
                   (CUST, 7): "field_count"}


def test_well_formed_rows_keep_text_and_nulls(spark):
    sales = {(r.file_name, r.line_no): r for r in extracts.ingest_sales_csv(_lines(spark)).collect()}
    assert set(sales) == {(SALES, 3), (SALES, 6), (RESEND, 2)}
    blank = sales[(SALES, 6)]
    assert (blank.sls_cust_id, blank.sls_order_dt, blank.sls_ship_dt, blank.sls_due_dt,
            blank.sls_sales) == (None, None, 0, 1234, None)
    cust = {r.line_no: r for r in extracts.ingest_customer_csv(_lines(spark)).collect()}
    assert set(cust) == {2, 6}
    assert cust[2].cst_firstname == " Ann " and cust[2].cst_create_date == dt.date(2024, 1, 2)
    assert cust[6].cst_create_date is None


def test_every_data_line_is_loaded_or_quarantined_once(spark):
    lines = _lines(spark)
    loaded = {(r.file_name, r.line_no) for r in extracts.ingest_sales_csv(lines).collect()} | \
             {(r.file_name, r.line_no) for r in extracts.ingest_customer_csv(lines).collect()}
    bad = {(r.file_name, r.line_no) for r in extracts.quarantine_malformed_lines(lines).collect()}
    data = {(f, n) for f, n, t in LINES if n != 1 and t.rstrip("\r") != ""}
    assert not loaded & bad and loaded | bad == data


def test_file_audit(spark):
    audit = {r.file_name: r for r in extracts.extract_file_audit(_lines(spark)).collect()}
    s = audit[SALES]
    assert (s.source, s.lines, s.data_lines, s.loaded, s.rejected, s.crlf) == \
        ("sales", 10, 7, 2, 5, True)
    assert s.file_date == dt.date(2024, 1, 5) and s.resend_of is None
    assert audit[RESEND].resend_of == SALES and audit[RESEND].crlf is False
    assert audit[CUST].source == "customers" and audit[CUST].loaded == 2


def test_late_lines(spark):
    late = extracts.late_extract_lines(
        extracts.cleansed_extract_sales(_lines(spark)), max_delay_days=3).collect()
    assert sorted((r.file_name, r.line_no, r.days_late) for r in late) == \
        [(SALES, 3, 4), (RESEND, 2, 4)]
