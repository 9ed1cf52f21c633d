"""Dense surrogate keys 1..N in a global order, without a single-task sort.

A plain ``row_number()`` over an unpartitioned window sends every row through
one task. Instead the rows are range-partitioned on the ordering, sorted within
each partition, and given their position inside the partition; the result is
checkpointed so the sampled range boundaries are fixed, and each partition's
offset is the number of rows in the partitions before it. Only one count per
partition reaches the driver.

When the ordering is total (ties only among identical rows), the keys depend
only on the data, never on the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row position inside the partition below it.
_POSITION_BITS = 33


def surrogate_keys(df: DataFrame, order: Sequence[Column], name: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows 1..N in ``order``; the result is checkpointed."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without an explicit count, adaptive execution merges adjacent range partitions
    # of a small input; merged ranges stay in order, so the offsets remain valid.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else \
        df.repartitionByRange(*order)
    positioned = (ranged
                    .sortWithinPartitions(*order)
                    .withColumn("_pos", F.monotonically_increasing_id())
                    .checkpoint(eager=True))
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    counts = dict(positioned.groupBy(part.alias("p")).count().collect())
    last = max(counts) if counts else -1
    sizes = [counts.get(p, 0) for p in range(last + 1)]
    offsets = [0, *accumulate(sizes)][: last + 1] or [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                          (part + 1).cast("int"))
    within = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return positioned.withColumn(name, offset + within + 1).drop("_pos")
