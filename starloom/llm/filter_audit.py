"""Show how text filters interact: what each removes when they run in any order.

A filter that runs late only sees what earlier ones left, so its count of removed documents
says little about it. For every order of the filters the audit reports what each step keeps and
removes, what was already gone, and what each filter contributes on average over all orders.

Only the set of filters that a document fails matters, so documents are counted per set. Each
of these few counts is then folded across all orders with higher-order functions.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import read_table, settle

#: The filters: too few words, too few different words, too many capitals, symbols, repeated text.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes that continue a UTF-8 character


def failed_filters(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, as a bit mask with A as the lowest bit."""
    words = text.split()  # at ASCII white space
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * len(text.translate(None, _CONTINUED))) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def _judge(docs: DataFrame) -> DataFrame:
    """Id, part, failed filters and a digest of each text."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(map(failed_filters, texts), pa.int32()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
                ["doc_id", "part", "failed", "digest"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                        F.col("text").cast("binary").alias("text"))
            .mapInArrow(judge, "doc_id long, part string, failed int, digest binary"))


def _count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per part and set of failed filters.

    The first document of each text passes filter E. All are counted as failing it, then the
    firsts move to their own set. Either count is summed up before it is shuffled, so a text
    with very many copies costs no more than others.
    """
    marks = (labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("long")).alias("toxic")))
    judged = settle(_judge(docs).join(marks.withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id", "left")
                    .fillna(0, ["good", "toxic"]))
    repeated = F.col("failed").bitwiseOR(F.lit(1 << FILTERS.index("E")))

    def tally(rows: DataFrame, failed: Column, sign: int) -> DataFrame:
        return (rows.groupBy("part", failed.alias("failed"))
                .agg(*(F.sum(sign * c).alias(n) for n, c in
                       (("n", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic"))))))

    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "failed", "good", "toxic")
    firsts = judged.groupBy("digest").agg(F.min(order).alias("first")).select("first.*")
    moved = tally(judged, repeated, 1).union(tally(firsts, repeated, -1)).union(tally(firsts, F.col("failed"), 1))
    return moved.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))).filter("n > 0")


def _bits(letters: str) -> list[int]:
    return [1 << FILTERS.index(x) for x in letters]


def _steps(cell: Column, orders: Column) -> Column:
    """What the documents of one count add to each step of all orders, one order after another."""
    def one_order(bits: Column) -> Column:
        # The step that removes the documents: counted up until a filter fails, negative from then on.
        last = F.aggregate(bits, F.lit(1), lambda at, bit: F.when(at < 0, at).when(
            cell["failed"].bitwiseAND(bit) > 0, -at).otherwise(at + 1))

        def one_step(bit: Column, before: Column) -> Column:
            gone, fails = (last < 0) & (before >= -last), cell["failed"].bitwiseAND(bit) > 0
            counts = {"kept": (~gone & ~fails, "n"), "removed": (~gone & fails, "n"), "redundant": (gone & fails, "n"),
                      "unique_fails": (cell["failed"] == bit, "n"), "good_lost": (~gone & fails, "good"),
                      "toxic_lost": (~gone & fails, "toxic")}
            return F.struct(*(F.when(those, cell[of]).otherwise(F.lit(0).cast("long")).alias(name)
                              for name, (those, of) in counts.items()))

        return F.transform(bits, one_step)

    return F.flatten(F.transform(orders, one_order))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with the counts of ``COUNTS`` and ``shapley``.

    A part is a value of ``source``; documents without one are part ''. A null text is empty.
    Of the rows with the same text, one with the smallest id passes filter E; a null id counts as
    larger than all others. If ``labels`` has several rows for an id, one mark is enough. A row
    without an id has no labels. An empty table gives no rows.
    """
    names = ["".join(p) for p in itertools.permutations(FILTERS)]
    orders = F.array(*(F.array(*map(F.lit, _bits(name))) for name in names))
    nothing = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(c) for c in COUNTS)), len(names) * len(FILTERS))

    def add(one: Column, other: Column) -> Column:
        return F.struct(*((one[c] + other[c]).alias(c) for c in COUNTS))

    # A part has at most 32 sets of failed filters.
    cells = _count_failures(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    summed = F.aggregate("cells", nothing, lambda total, cell: F.zip_with(total, _steps(cell, orders), add))
    steps = cells.select("part", F.posexplode(summed).alias("place", "counts"))
    of_order = F.element_at(F.array(*map(F.lit, names)), F.expr(f"int(place div {len(FILTERS)}) + 1"))
    rows = steps.select("part", of_order.alias("filter_order"), (F.col("place") % len(FILTERS) + 1).alias("step"), "counts.*")
    own_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(own_filter))


def audit_filters_job(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all ``documents``, with the losses that ``labels`` shows."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
