"""Bounded samples of labelled documents to train models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents considered for each one chosen, on average.
SPARE = 4


def fold(doc_id: str, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a document belongs to by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def sample_per_label(docs: DataFrame, labelled: DataFrame, per_label: int, longest: int) -> list[tuple[str, object]]:
    """Text and label of up to ``per_label`` documents of each label, the same in every run.

    ``labelled`` has ``doc_id`` and ``label``; there are few different labels. The choice reads
    ids and labels alone. Texts of more than ``longest`` characters are left out, and an id with
    several texts gives the smallest, so the sample's size is bounded.

    The documents with the smallest hashes are chosen. A label's count tells which hashes can be
    among them, so only a few ids of even the commonest label are sorted.
    """
    ids = labelled.select("doc_id", "label").dropna()
    sizes = ids.groupBy("label").agg(F.count("*").alias("_size"))
    place = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5  # evenly from 0 to 1
    near = (ids.join(F.broadcast(sizes), "label").filter(place * F.col("_size") <= SPARE * per_label)
            .select("doc_id", "label").distinct())
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = near.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_label).drop("_n")
    texts = docs.select("doc_id", "text").filter(F.length("text").between(1, longest))
    rows = (texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .collect())
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.doc_id, str(r.label)))]
