"""Left lookups of a dimension-like table, with a checked broadcast.

A lookup table is broadcast only after a bounded count proves it small; otherwise
the join is left to a shuffle join, where adaptive execution can still turn it
into a broadcast from measured shuffle sizes and split partitions of skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# Largest lookup side, in rows, that is broadcast. Lookup rows are narrow (a key and
# a few short attributes), so this keeps a broadcast in the tens of megabytes.
DEFAULT_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def left_lookup(left: DataFrame, right: DataFrame, condition: Column,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left outer join of ``left`` with ``right``; broadcast ``right`` only under the row bound.

    Unmatched left rows survive with NULLs, NULL keys never match, and repeated
    right keys multiply left rows.
    """
    if has_at_most(right, max_broadcast_rows):
        return left.join(right.hint("broadcast"), condition, "left")
    return left.join(right, condition, "left")
