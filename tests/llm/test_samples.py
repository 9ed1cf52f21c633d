"""Training samples: bounded, repeatable, and blind to how common a label or an id is."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.llm.samples import sample_per_label


def _table(spark):
    """5000 documents of a common label, 3 of a rare one, and an id that many rows repeat."""
    ids = spark.range(5003).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 5000, "common").otherwise("rare").alias("label"))
    hot = spark.range(2000).select(F.lit(7).cast("long").alias("doc_id"), F.lit("common").alias("label"))
    return ids.union(hot).withColumn("text", F.concat(F.lit("text "), "doc_id")).repartition(4)


def test_smallest_hashes_of_each_label(spark):
    rows = _table(spark)
    found = sample_per_label(rows, rows.select("doc_id", "label"), 50, 100)
    hashed = rows.select("label", "text", F.xxhash64("doc_id").alias("h")).distinct().orderBy("h").collect()
    expected = [(r.text, r.label) for x in ("common", "rare") for r in [r for r in hashed if r.label == x][:50]]
    assert sorted(found) == sorted(expected) and len(found) == 53


def test_odd_rows_take_no_part(spark):
    rows = spark.createDataFrame(
        [(1, "a", "x"), (1, "b", "x"), (None, "c", "x"), (2, None, "x"), (3, "", "x"), (4, "too long", "x"), (5, "d", None)],
        "doc_id long, text string, label string")
    assert sample_per_label(rows, rows.select("doc_id", "label"), 9, 5) == [("a", "x")]
    assert sample_per_label(rows.limit(0), rows.select("doc_id", "label").limit(0), 9, 5) == []
