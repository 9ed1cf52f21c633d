"""De-duplication operators: newest row per key and distinct rows under a comparison key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (a full ordering with tie-breakers).

    Planned as a rank-1 window filter; Spark pushes the per-key limit below the
    shuffle (window group limit), so a key with many rows ships at most one row per
    input partition and a hot key cannot pile up in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def distinct_by(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Collapse rows whose comparison keys agree into one row.

    ``keys`` maps each output column to its comparison form. Each output column
    carries the smallest original spelling in code-point order among the merged
    rows. The aggregate is partial on the map side, so repeated keys are merged
    before the shuffle.
    """
    names = list(keys)
    grouped = df.groupBy(*[keys[n].alias(f"_k_{n}") for n in names])
    return grouped.agg(*[F.min(n).alias(n) for n in names]).select(*names)
