"""Reading the corpus tables and cutting lineage in the shared checkpoint folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.session import checkpoint_dir
from starloom.sources.raw import source_path

#: Rows handed to Python at once. Texts may be long, so a batch stays small.
ROWS_PER_BATCH = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the corpus, set up for operators that run Python on it.

    Texts reach Python in batches of bounded size, and Python workers look for this package
    where it is installed for the calling process.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    installed, workers = str(Path(__file__).parents[2]), spark.sparkContext.environment
    paths = workers.get("PYTHONPATH", "").split(os.pathsep)
    if installed not in paths:
        workers["PYTHONPATH"] = os.pathsep.join(filter(None, [installed, *paths]))
    return spark.read.parquet(source_path(folder, name))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that lost executors cost no rerun."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
