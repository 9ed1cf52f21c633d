"""Find what customers typically buy one after the other.

A pattern is a list of product subcategories that many customers bought in this order, each on
a later day than the one before. Patterns grow by one element per pass over the customers'
histories. A pattern is only counted if leaving out any of its elements gives a frequent one.

A customer follows a pattern exactly if taking the earliest possible day for each element works
out. So a history needs one table only: the next day on which a subcategory was bought, for
every day and subcategory. It answers all patterns of a pass at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import compare_key
from starloom.operators.lookup import left_lookup
from starloom.plans import gold
from starloom.session import checkpoint_dir, share_package

#: The frequent patterns of one length: for each the place of its beginning in the list before,
#: and its last element.
Layer = tuple[np.ndarray, np.ndarray]


def next_days(days: np.ndarray, items: np.ndarray, kinds: int) -> np.ndarray:
    """Where each item is bought next: a row per day of a history, a column per kind of item.

    Row i looks from the i-th different day on, itself included, and holds 1 + the place of the
    day found. The last row stands for "never again", which leads only to itself.
    """
    different, place = np.unique(days, return_inverse=True)
    table = np.full((len(different) + 2, kinds), len(different) + 1)
    table[place, items] = place + 1
    return np.minimum.accumulate(table[::-1])[::-1]


def _count_followers(histories: DataFrame, layers: list[Layer], kinds: int) -> dict[int, int]:
    """How many customers follow each pattern of the last layer."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(layers[-1][0]), np.int64)
        for batch in batches:
            for days, items in zip(batch["days"], batch["items"], strict=True):
                table = next_days(days.values.to_numpy(), items.values.to_numpy(), kinds)
                reached = np.zeros(1, np.int64)
                for beginnings, last in layers:
                    reached = table[reached[beginnings], last]
                total += reached < len(table) - 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["pattern", "n"])

    counted = histories.mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n"))
    return dict(map(tuple, counted.collect()))


def _candidates(frequent: dict[tuple[int, ...], int], kinds: int) -> list[tuple[int, ...]]:
    """Patterns longer by one element of which every shorter part is frequent."""
    def possible(pattern):
        return all(pattern[:i] + pattern[i + 1:] in frequent for i in range(len(pattern)))

    return [longer for p in frequent for s in range(kinds) if possible(longer := (*p, s))]


def next_purchase_patterns(purchases: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Patterns of two or more items that at least ``min_share`` of all customers follow.

    ``purchases`` has ``customer``, ``day`` and ``item``; rows with a NULL are left out. Returns
    pattern, customers and follow_share, the share of those who follow the pattern without its
    last element. Only frequent patterns reach the calling process. Their number depends on the
    share and the variety of items, not on the number of customers.
    """
    spark = purchases.sparkSession
    checkpoint_dir(spark)
    share_package(spark)
    bought = purchases.select("customer", "day", "item").dropna().distinct().checkpoint()
    total = bought.select("customer").distinct().count()
    needed = max(1, math.ceil(Fraction(str(min_share)) * total))
    singles = (bought.select("customer", "item").distinct().groupBy("item").agg(F.count("*").alias("n"))
               .where(F.col("n") >= needed).orderBy("item").collect())
    names = [r.item for r in singles]
    frequent = {(i,): r.n for i, r in enumerate(singles)}
    codes = spark.createDataFrame(list(enumerate(names)), "code int, item string")
    # A history is bounded by the calendar and the frequent items, however much a customer buys.
    histories = (bought.join(F.broadcast(codes), "item").groupBy("customer")
                 .agg(F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "code"))).alias("events"))
                 .select(F.col("events.day").alias("days"), F.col("events.code").alias("items")).checkpoint())
    layers: list[Layer] = [(np.zeros(len(names), np.int64), np.arange(len(names)))]
    rows = []
    while candidates := _candidates(frequent, len(names)):
        place = {p: i for i, p in enumerate(frequent)}
        layer = np.array([place[c[:-1]] for c in candidates]), np.array([c[-1] for c in candidates])
        followers = _count_followers(histories, [*layers, layer], len(names))
        kept = [i for i in range(len(candidates)) if followers.get(i, 0) >= needed]
        rows += [([names[x] for x in candidates[i]], followers[i], followers[i] / frequent[candidates[i][:-1]]) for i in kept]
        frequent = {candidates[i]: followers[i] for i in kept}
        layers.append((layer[0][kept], layer[1][kept]))
    return spark.createDataFrame(rows, "pattern array<string>, customers bigint, follow_share double")


def next_purchase_patterns_job(spark: SparkSession, source_dir: str, min_share: float = 0.25) -> DataFrame:
    """Patterns over the subcategories that products have today."""
    star = gold.StarSchema(spark, source_dir)
    products = star.current_products.select("_pk", "subcategory").where(F.col("subcategory").isNotNull())
    sales = left_lookup(star.clean_sales, products, compare_key(F.col("sls_prd_key")) == F.col("_pk"))
    return next_purchase_patterns(sales.select(F.col("sls_cust_id").alias("customer"), F.col("sls_order_dt").alias("day"),
                                               F.col("subcategory").alias("item")), min_share)
