"""Edge cases of the column functions behind the cleansing rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.functions import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, compare_key,
    decode_codes, null_future_dates, parse_int_date, prefer_source, repair_amount,
    repair_price, split_composite_key, standardize_values, strip_prefix, strip_separators,
    trim_text,
)

# (sales, quantity, price) -> (sales out, price out)
REPAIRS = [
    ((100, 2, 50), (100, 50)), ((None, 2, 50), (100, 50)), ((0, 2, 50), (100, 50)),
    ((-100, 2, 50), (100, 50)), ((90, 2, 50), (100, 50)), ((100, 2, None), (100, 50)),
    ((100, 2, -50), (100, 50)), ((90, 2, -50), (100, 45)), ((100, 2, 0), (0, 50)),
    ((100, 3, None), (100, 33)), ((-7, 2, None), (None, -3)), ((None, 2, -50), (100, None)),
    ((None, 2, None), (None, None)), ((100, 0, None), (100, None)), ((100, 0, 50), (0, 50)),
    ((100, None, 50), (100, 50)), ((100, -2, 50), (-100, 50)),
]


def test_repairs_read_raw_values(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "s int, q int, p int")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    out = df.select(repair_amount(s, q, p).alias("a"), repair_price(s, q, p).alias("b"))
    assert [tuple(r) for r in out.collect()] == [e for _, e in REPAIRS]


def _one_column(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {type_name}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_decodings(spark):
    assert _one_column(spark, ["S", " m ", "Single", None],
                       lambda c: decode_codes(c, MARITAL_STATUS)) == \
        ["Single", "Married", "n/a", "n/a"]
    assert _one_column(spark, ["f", "M ", "Male", ""], lambda c: decode_codes(c, CRM_GENDER)) == \
        ["Female", "Male", "n/a", "n/a"]
    assert _one_column(spark, [" female", "M", "Male", None],
                       lambda c: decode_codes(c, ERP_GENDER)) == \
        ["Female", "Male", "Male", "n/a"]
    assert _one_column(spark, ["M ", "r", "S ", "T", None, "\tM"],
                       lambda c: decode_codes(c, PRODUCT_LINE)) == \
        ["Mountain", "Road", "Other Sales", "Touring", "n/a", "n/a"]


def test_country_standardization(spark):
    values = ["DE ", "de", "US", "USA", "  ", None, " France ", "Canada\t"]
    assert _one_column(spark, values, lambda c: standardize_values(c, COUNTRY_ALIASES)) == \
        ["Germany", "Germany", "United States", "United States", "n/a", "n/a", "France",
         "Canada\t"]


def test_key_split(spark):
    cat = _one_column(spark, ["AB-CD-EF-1-X", "AB", None], lambda c: split_composite_key(c)[0])
    num = _one_column(spark, ["AB-CD-EF-1-X", "AB-CD", None], lambda c: split_composite_key(c)[1])
    assert cat == ["AB_CD", "AB", None]
    assert num == ["EF-1-X", "", None]


def test_prefix_and_separators(spark):
    assert _one_column(spark, ["NASCU01", "nasCU01", "NASNAS1", "NAS", " NAS1", None],
                       lambda c: strip_prefix(c, "NAS")) == \
        ["CU01", "CU01", "NAS1", "", " NAS1", None]
    assert _one_column(spark, ["CU-0-1", None], lambda c: strip_separators(c, "-")) == \
        ["CU01", None]


def test_trim_keeps_tabs_and_other_white_space(spark):
    assert _one_column(spark, ["  a  ", "\ta\t", " a ", None], trim_text) == \
        ["a", "\ta\t", " a", None]
    assert _one_column(spark, ["ab  ", " Ab", "aB\t"], compare_key) == ["AB", " AB", "AB\t"]


def test_integer_dates_lenient(spark):
    values = [20120229, 0, 2010122, 201012290, None, 20110230, -2010122]
    out = _one_column(spark, values, parse_int_date, "int")
    assert out == [dt.date(2012, 2, 29), None, None, None, None, None, None]


def test_integer_dates_strict_raises(spark):
    df = spark.createDataFrame([(20110230,)], "c int")
    with pytest.raises(PySparkException):
        df.select(parse_int_date(F.col("c"), strict=True)).collect()


def test_future_birth_dates(spark):
    as_of = F.lit("2025-01-01 10:00:00").cast("timestamp_ntz")
    values = [dt.date(2025, 1, 2), dt.date(2025, 1, 1), dt.date(1900, 1, 1), None]
    assert _one_column(spark, values, lambda c: null_future_dates(c, as_of), "date") == \
        [None, dt.date(2025, 1, 1), dt.date(1900, 1, 1), None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)],
                               "a string, b string")
    assert [r[0] for r in df.select(prefer_source(F.col("a"), F.col("b"))).collect()] == \
        ["Male", "Female", "n/a"]


def test_integer_dates_agree_with_calendar_text_parsing(spark):
    # Every value of three whole years (leap year included) and sparse values elsewhere.
    dense = spark.range(20110101, 20131232).select(F.col("id").cast("int").alias("c"))
    sparse = spark.range(10_000_000, 99_999_999, 9_973).select(F.col("id").cast("int").alias("c"))
    df = dense.union(sparse)
    s = F.col("c").cast("string")
    text = F.try_to_date(s, "yyyyMMdd")
    assert df.where(~parse_int_date(F.col("c")).eqNullSafe(text)).count() == 0
