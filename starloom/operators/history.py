"""Ordered groups: position in group and neighbouring values, safe for hot keys.

Version histories need each row's position in its group and the values of the
rows just before and after it. The rows are range-partitioned by group and order,
so a large group lies in pieces in neighbouring partitions. Positions and
neighbours are found inside each piece; one summary row per piece then supplies
the rows before it and the values across its two edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir


def sequence_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       values: Sequence[str] = ()) -> DataFrame:
    """Add ``_seq`` (1-based position in the group) and ``_prev_<v>`` / ``_next_<v>``.

    ``order`` orders rows within a group; rows it does not tell apart are
    interchangeable. Previous and next values are NULL at the ends of a group.
    """
    checkpoint_dir(df.sparkSession)
    sorting = [*[F.col(k).asc_nulls_first() for k in keys], *order]
    # The checkpoint fixes the sampled range boundaries and with them the pieces.
    rows = (df.repartitionByRange(*sorting).sortWithinPartitions(*sorting)
              .select("*", F.spark_partition_id().alias("_piece"),
                      F.monotonically_increasing_id().alias("_row"))
              .checkpoint())

    neighbours = F.struct(F.lit(0).alias("_"), *values)
    across = Window.partitionBy(*keys).orderBy("_piece")
    pieces = (rows.groupBy(*keys, "_piece")
                  .agg(F.count("*").alias("n"), F.min_by(neighbours, "_row").alias("first"),
                       F.max_by(neighbours, "_row").alias("last"))
                  .select(*[F.col(c).alias(f"_of_{c}") for c in (*keys, "_piece")],
                          (F.sum("n").over(across) - F.col("n")).alias("_before"),
                          F.lag("last").over(across).alias("_left"),
                          F.lead("first").over(across).alias("_right")))
    same_piece = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*keys, "_piece")]

    inside = Window.partitionBy(*keys, "_piece").orderBy("_row")
    placed = rows.select("*", F.row_number().over(inside).alias("_place"),
                         F.lag(neighbours).over(inside).alias("_back"),
                         F.lead(neighbours).over(inside).alias("_ahead"))
    back, ahead = F.coalesce("_back", "_left"), F.coalesce("_ahead", "_right")
    return placed.join(pieces, same_piece, "left").select(
        *df.columns, (F.col("_before") + F.col("_place")).cast("int").alias("_seq"),
        *[back[v].alias(f"_prev_{v}") for v in values],
        *[ahead[v].alias(f"_next_{v}") for v in values])
