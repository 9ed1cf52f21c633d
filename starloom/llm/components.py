"""Connected components of a graph too large for one machine.

Each round makes two passes over the links. First every node links its larger neighbours to
its smallest one, then its smaller neighbours too. Links move towards the smallest node of
their component until each node has just that one. The number of links never grows, and
only one row of sums per round reaches the calling process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import settle


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with each node's smallest neighbour, or itself if smaller, as ``least``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Node and ``component``, the smallest node that links reach, for every linked node.

    ``links`` has the columns ``a`` and ``b``, numbers of any sign. Repeated links, links in
    both directions and links from a node to itself are fine; links with a null are ignored.
    """
    links = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct())
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_smallest(both).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = _to_smallest(large)
        links = settle(small.select("a", F.col("least").alias("b"))
                       .union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .filter("a > b").distinct())
        # Same links as before the round: every node has its component's smallest node.
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                          F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
