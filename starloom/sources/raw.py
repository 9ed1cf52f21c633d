"""Readers for the raw source tables and the raw extract lines.

Sources are Parquet tables named after the source table, one per directory entry
``<source_dir>/<name>.parquet``. They are read with their declared schema, never
inferred, so a drifting file fails at read time instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import BRONZE, EXTRACT_LINES


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order and cast them to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source table with its declared bronze schema."""
    return _conform(spark.read.parquet(source_path(source_dir, name)), BRONZE[name])


def read_product_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions delivered after ``crm_prd_info``, in the same columns."""
    return _conform(spark.read.parquet(source_path(source_dir, "crm_prd_updates")), BRONZE["crm_prd_info"])


def read_sources(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several raw source tables, by default all six."""
    return {n: read_source(spark, source_dir, n) for n in (names or BRONZE)}


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw lines of the CSV extract files (file_name, line_no, line)."""
    return _conform(spark.read.parquet(source_path(source_dir, "extract_lines")), EXTRACT_LINES)
