"""CSV extracts as sources, and naming the stored layers in the catalog."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans import refresh
from starloom.schemas import BRONZE, SOURCE_TABLES
from starloom.sources.warehouse import Warehouse

AS_OF = dt.datetime(2024, 6, 30, 8, 0, 0)

# Made-up product extract for the test: CRLF line ends, an upper-case header, a quote
# character kept as text, spaces kept, empty fields read as NULL, no final line end.
PRODUCTS_CSV = ("PRD_ID,PRD_KEY,PRD_NM,PRD_COST,PRD_LINE,PRD_START_DT,PRD_END_DT\r\n"
                "1,AB-CD-P1,\"Road Bike,,R ,2011-07-01,2012-06-30\r\n"
                "2,AB-CD-P1, Road Bike ,12,R ,2012-07-01,\r\n"
                "3,XX-YY-P2,Lock,5,,2012-07-01,")


def test_bronze_from_csv_equals_bronze_from_parquet(spark, data_dir, tmp_path):
    small = os.path.join(data_dir, "sf0.001")
    csv_dir = tmp_path / "csv"
    for t in SOURCE_TABLES:
        df = spark.read.parquet(f"{small}/{t}.parquet")
        # write each table as one CSV extract file with a header, empty string for NULL
        out = tmp_path / "parts" / t
        df.coalesce(1).write.options(header="true", quote="", emptyValue="", nullValue="",
                                     ignoreLeadingWhiteSpace="false",
                                     ignoreTrailingWhiteSpace="false",
                                     timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(str(out))
        part = next(p for p in os.listdir(out) if p.endswith(".csv"))
        csv_dir.mkdir(exist_ok=True)
        (csv_dir / f"{t}.csv").write_bytes((out / part).read_bytes())
    a = Warehouse(spark, str(tmp_path / "a"))
    b = Warehouse(spark, str(tmp_path / "b"))
    refresh.load_bronze(spark, small, a)
    refresh.load_bronze(spark, str(csv_dir), b, source_format="csv")
    for t in SOURCE_TABLES:
        # an empty text and a NULL both travel as an empty field and come back as NULL
        left = a.read("bronze", t).select(*[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in BRONZE[t]])
        right = b.read("bronze", t)
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_layers_are_named_in_the_catalog(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh.refresh_warehouse(spark, os.path.join(data_dir, "sf0.001"), wh, AS_OF)
    names = refresh.create_layers(wh, prefix="t_")
    assert "t_gold.fact_sales" in names and len(names) == 15
    n = spark.sql("SELECT count(*) FROM t_gold.fact_sales").first()[0]
    assert n == wh.read("gold", "fact_sales").count()
    refresh.create_layers(wh, reset=True, prefix="t_")
    assert spark.sql("SELECT count(*) FROM t_gold.fact_sales").first()[0] == 0
