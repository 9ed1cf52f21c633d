"""Find sets of products that are bought together.

Sets grow by one product per pass, in code-point order. An order holds each of its sets as a
prefix and a tail: the products behind the prefix that extend it to a set which enough orders
hold. Any part of a frequent set is frequent, so two products that don't each extend a prefix
can't extend it together. Tails therefore shrink quickly, and only sets that can still be
frequent are ever counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import gold
from starloom.session import checkpoint_dir

#: Smallest sets returned; ``product_pairs_in_orders`` has the pairs.
SMALLEST = 3


def frequent_baskets(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Sets of at least three products that at least ``min_orders`` orders hold completely.

    ``sales`` has ``sls_ord_num`` and ``sls_prd_key``; lines without either are left out and
    repeated lines count once. Returns products (sorted), items and orders. There is no limit on
    the size of a set: an order's work grows with the frequent sets that it holds.
    """
    spark = sales.sparkSession
    checkpoint_dir(spark)
    lines = sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).dropna().distinct()
    sets = lines.select("order", F.array().cast("array<string>").alias("prefix"), "product")
    size, found = 1, []
    while True:
        # One row per order and set that it holds: the prefix and one more product.
        sets = sets.checkpoint()
        counts = (sets.groupBy("prefix", "product").agg(F.count("*").alias("orders"))
                  .where(F.col("orders") >= min_orders).checkpoint())
        if counts.isEmpty():
            break
        if size >= SMALLEST:
            found.append(counts)
        tails = (sets.join(counts.select("prefix", "product"), ["prefix", "product"], "left_semi")
                 .groupBy("order", "prefix").agg(F.sort_array(F.collect_list("product")).alias("tail"))
                 .where(F.size("tail") > 1))
        grown = tails.select("order", "prefix", "tail", F.posexplode("tail").alias("place", "next"))
        sets = grown.select("order", F.concat("prefix", F.array("next")).alias("prefix"),
                            F.explode(F.slice("tail", F.col("place") + 2, F.size("tail"))).alias("product"))
        size += 1
    empty = spark.createDataFrame([], "prefix array<string>, product string, orders bigint")
    return reduce(DataFrame.union, found, empty).select(
        F.concat("prefix", F.array("product")).alias("products"), (F.size("prefix") + 1).alias("items"), "orders")


def frequent_baskets_job(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    return frequent_baskets(gold.StarSchema(spark, source_dir).clean_sales, min_orders)
