"""Operators: newest row per key, validity intervals, normalized distinct, surrogate keys."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.functions import compare_key
from starloom.operators.dedup import distinct_by
from starloom.operators.history import sequence_in_groups
from starloom.operators.keys import surrogate_keys

D = dt.date


def _products(spark, rows):
    return spark.createDataFrame(
        [(i, k, "n", 1, "M", dt.datetime.combine(s, dt.time()), None) for i, k, s in rows],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")


def test_distinct_by_keeps_smallest_spelling(spark):
    df = spark.createDataFrame([("b ", "x"), ("B", "x"), ("a", "y")], "k string, v string")
    out = sorted(tuple(r) for r in distinct_by(df, {"k": compare_key(F.col("k")),
                                                    "v": F.col("v")}).collect())
    assert out == [("B", "x"), ("a", "y")]


def _global_numbers(df, order):
    return {tuple(r[:-1]): r[-1] for r in
            df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(0, 5))),
                min_size=0, max_size=60),
       st.integers(1, 7))
def test_surrogate_keys_match_global_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int").repartition(3)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    keyed = surrogate_keys(df, order, "k", num_partitions=parts).collect()
    assert sorted(r.k for r in keyed) == list(range(1, len(rows) + 1))
    # identical rows are interchangeable: compare the multiset of (row, key) per row value
    def key(t):
        return t[0], t[1] is not None, t[1] or 0, t[2]

    expected = sorted(((r.a, r.b, r.n) for r in df.withColumn(
        "n", F.row_number().over(Window.orderBy(*order))).collect()), key=key)
    got = sorted(((r.a, r.b, r.k) for r in keyed), key=key)
    assert got == expected


def test_surrogate_keys_plan_has_no_single_partition_exchange(spark):
    df = spark.range(1000).select((F.col("id") % 97).alias("a"))
    keyed = surrogate_keys(df, [F.col("a")], "k", num_partitions=4)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert keyed.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, 1000, 1000)


def _by_window(df, keys, order, values):
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.select("*", F.row_number().over(w).alias("_seq"), *[F.lag(v).over(w).alias(f"_prev_{v}") for v in values],
                     *[F.lead(v).over(w).alias(f"_next_{v}") for v in values])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_sequence_in_groups_matches_a_window_on_products(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/crm_prd_info.parquet")
    order = [F.col(c).asc_nulls_first() for c in
             ("prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    args = raw, ["prd_key"], order, ["prd_start_dt"]
    assert _rows(sequence_in_groups(*args)) == _rows(_by_window(*args))


def test_sequence_in_groups_splits_a_hot_key(spark):
    # one made-up key holds most rows, with NULL keys and NULL starts mixed in
    rows = [("HOT", i % 37, i) for i in range(3000)] + \
           [(None, None, 1), (None, 5, 2), ("B", None, 3), ("B", 1, 4)]
    df = spark.createDataFrame(rows, "k string, s int, id int")
    order = [F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first()]
    expected = _rows(_by_window(df, ["k"], order, ["s", "id"]))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    assert _rows(sequence_in_groups(df, ["k"], order, ["s", "id"])) == expected
    spark.conf.set(merging, "false")  # small partitions stay apart, so the key lies in pieces
    try:
        assert _rows(sequence_in_groups(df, ["k"], order, ["s", "id"])) == expected
    finally:
        spark.conf.set(merging, "true")
    assert sequence_in_groups(df.limit(0), ["k"], order, ["s"]).count() == 0


def test_surrogate_keys_when_adaptive_execution_merges_ranges(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 1013).alias("a"), F.col("id"))
    order = [F.col("a").asc_nulls_first(), F.col("id").asc_nulls_first()]
    keyed = {(r.a, r.id): r.k for r in surrogate_keys(df, order, "k").collect()}
    expected = {(r.a, r.id): r.n for r in df.withColumn(
        "n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert keyed == expected
