"""Pack documents into training sequences of a fixed length, best fit first.

The packing is hierarchical. Each partition packs its own pieces: longest first, every piece
into the fullest sequence that still holds it. Sequences that come out nearly full are done.
The others go on as single items to a round with fewer partitions, and so on to the top of
the tree, or until the items left need all partitions. Only lengths and item numbers take part, so a task holds a few bytes per piece and
no text. A sequence is never taken apart again, and every piece ends up in exactly one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read_table, settle
from starloom.llm.tokens import default_tokenizer, text_ids

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: A sequence filled to this share isn't worth another round.
NEARLY_FULL = 0.995
#: Partitions that meet in one of the next round.
FAN_IN = 8
#: Items that one task packs at once, and that partitions of later rounds hold on average at most.
ITEMS_PER_TASK = 2_000_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = "item long, bin long, offset long, fill long"


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                    end_id: int = END_OF_TEXT) -> DataFrame:
    """Token counts and checksums of each document's pieces of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and keeps its end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = text_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                all_ids = ids.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(all_ids), 4 * capacity)):
                    own = all_ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Each item's bin and offset, and the fill of every bin. Items come longest first."""
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit n is set while some bin has room for exactly n
    fill: list[int] = []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        if fitting := spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = chosen, fill[chosen]
        fill[chosen] += length
        by_space[space - length].append(chosen)
        spaces |= 1 << (space - length)
    return bins, offsets, fill


def _pack_partitions(items: DataFrame, capacity: int) -> DataFrame:
    """Best fit within each partition. A bin bears the number of its first item."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["item"].to_numpy(), b["length"].to_numpy()) for b in batches]
        if not parts:
            return
        all_items, all_lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
        for at in range(0, len(all_items), ITEMS_PER_TASK):
            item, length = all_items[at:at + ITEMS_PER_TASK], all_lengths[at:at + ITEMS_PER_TASK]
            order = np.lexsort((item, -length))
            item = item[order]
            bins, offsets, fill = best_fit(length[order], capacity)
            first = item[np.unique(bins, return_index=True)[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (item, first[bins], offsets, np.array(fill)[bins])],
                ["item", "bin", "offset", "fill"])

    return items.select("item", "length").mapInArrow(pack, _PLACED)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Offsets within a sequence start at 0 and leave no gap. An empty input gives an empty
    result; equal and repeated rows are pieces of their own.
    """
    pieces = settle(pieces.withColumn("_item", F.monotonically_increasing_id()))
    items = pieces.select(F.col("_item").alias("item"), "length")
    parts = items.rdd.getNumPartitions()
    rounds = []
    while True:
        placed = settle(_pack_partitions(items, capacity))
        rounds.append(placed)
        if parts <= 1:
            break
        items = (placed.filter((F.col("offset") == 0) & (F.col("fill") < NEARLY_FULL * capacity))
                 .select(F.col("bin").alias("item"), F.col("fill").alias("length")))
        fewer = max(-(-parts // FAN_IN), -(-items.count() // ITEMS_PER_TASK))
        if fewer >= parts:
            break
        parts = fewer
        items = items.coalesce(parts)

    # From the top of the tree down: where each round's bins went in the end.
    final = rounds.pop().select("item", "bin", "offset")
    while rounds:
        later = final.select(F.col("item").alias("bin"), F.col("bin").alias("_into"),
                             F.col("offset").alias("_shift"))
        final = (rounds.pop().join(later, "bin", "left")
                 .select("item", F.coalesce("_into", "bin").alias("bin"),
                         (F.col("offset") + F.coalesce("_shift", F.lit(0))).alias("offset")))
    return (pieces.join(final.withColumnRenamed("item", "_item"), "_item")
            .withColumnRenamed("bin", "sequence_id").drop("_item"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """The place of every piece of every document in sequences of ``capacity`` tokens."""
    return pack(cut_into_pieces(docs, tokenizer, capacity, end_id), capacity)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 4096 tokens as best fit finds."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
