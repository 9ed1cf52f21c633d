"""Token ids on disk: one shared zstandard dictionary, one compressed frame per document.

A store is a folder with two Parquet tables. ``dictionary`` has one row: the dictionary that
all frames share, its hash and the width of an id. ``blocks`` holds frames of consecutive
documents, in ascending ``doc_id`` order, with an index of where each begins. A reader of one
document skips to its block by the range of ids, checks the dictionary's hash, and
decompresses that frame alone. Short documents compress well because the dictionary already
holds the id sequences that they share.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.samples import sample_per_label
from starloom.llm.tables import read_table
from starloom.llm.tokens import default_tokenizer, text_ids
from starloom.session import checkpoint_dir

END_OF_TEXT = 1
#: The dictionary learns from this many documents, spread evenly over all, and from none
#: longer than this many characters.
DICTIONARY_DOCUMENTS = 1_000
DICTIONARY_TEXT = 50_000
DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 4 * 1024 * 1024
LEVEL = 3

_BLOCKS = ("part int, first_doc_id long, last_doc_id long, dictionary_hash string, "
           "doc_id array<long>, start array<long>, n_tokens array<long>, "
           "frame_at array<long>, frames binary")


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """Train on the ids of a bounded sample; too few documents give an empty dictionary."""
    sample = sample_per_label(docs, docs.select("doc_id", F.lit(0).alias("label")), DICTIONARY_DOCUMENTS, DICTIONARY_TEXT)
    ids = text_ids(tokenizer)
    width = _width(ids.vocabulary_size)
    samples = [np.frombuffer(ids.encode(text), "<u4").astype(width).tobytes() for text, _ in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # the library refuses samples that are too few or too small
        return b""


def _width(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_TEXT) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to the new folder ``path``.

    A null text counts as empty. Documents with a null ``doc_id`` come first; rows that repeat
    a ``doc_id`` are stored once each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = text_ids(tokenizer)
        width = _width(ids.vocabulary_size)
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=_loaded(dictionary))
        part, written = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, starts, counts, frames, size = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            known = [x for x in doc_ids if x is not None]
            row = {"part": part, "first_doc_id": min(known, default=None),
                   "last_doc_id": max(known, default=None), "dictionary_hash": digest,
                   "doc_id": doc_ids, "start": starts, "n_tokens": counts,
                   "frame_at": list(accumulate(map(len, frames), initial=0)), "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], _BLOCK_TYPE)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                own = np.frombuffer(ids.encode(text.as_py()) + end, "<u4")
                frame = press.compress(own.astype(width).tobytes())
                doc_ids.append(doc_id)
                starts.append(written)
                counts.append(len(own))
                frames.append(frame)
                written, size = written + len(own), size + len(frame)
                if size >= BLOCK_BYTES:
                    yield block()
                    doc_ids, starts, counts, frames, size = [], [], [], [], 0
        if doc_ids:
            yield block()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, _BLOCKS)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))
    spark.createDataFrame([(digest, bytearray(dictionary), int(_width(text_ids(tokenizer).vocabulary_size)[-1]))],
                          "hash string, dictionary binary, id_bytes int").coalesce(1).write.parquet(f"{path}/dictionary")


_BLOCK_TYPE = pa.schema([
    ("part", pa.int32()), ("first_doc_id", pa.int64()), ("last_doc_id", pa.int64()),
    ("dictionary_hash", pa.string()), ("doc_id", pa.list_(pa.int64())), ("start", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("frame_at", pa.list_(pa.int64())), ("frames", pa.binary())])


def _loaded(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def read_store(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Each document's ``doc_id``, ``start`` among all ids, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. With ``doc_ids``, a list that fits a
    query, only their blocks are read and only their frames are decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    digest, dictionary, width = stored["hash"], bytes(stored["dictionary"]), f"<u{stored['id_bytes']}"
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = dict(blocks.groupBy("part").agg(F.max(
        F.element_at("start", -1) + F.element_at("n_tokens", -1))).collect())
    before = dict(zip(sorted(sizes), accumulate((sizes[p] for p in sorted(sizes)), initial=0), strict=False))
    wanted = None if doc_ids is None else sorted(set(doc_ids))
    if wanted is not None:
        inside = F.lit(False)
        for x in wanted:
            inside |= (F.col("first_doc_id") <= x) & (F.col("last_doc_id") >= x)
        blocks = blocks.filter(inside)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_frame = zstandard.ZstdDecompressor(dict_data=_loaded(dictionary))
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                if row["dictionary_hash"][0].as_py() != digest:
                    raise ValueError("the block was written with another dictionary")
                frames = memoryview(row["frames"][0].as_buffer())
                index = [row[c][0].as_py() for c in ("doc_id", "start", "n_tokens", "frame_at")]
                part, out, size = row["part"][0].as_py(), [], 0
                for doc_id, start, n, at, to in zip(*index, index[3][1:], strict=False):
                    if wanted is not None and doc_id not in wanted:
                        continue
                    ids = np.frombuffer(open_frame.decompress(frames[at:to]), width).astype("<u4").tobytes()
                    out.append((doc_id, before[part] + start, n, ids))
                    size += len(ids)
                    if size >= BLOCK_BYTES:
                        yield _documents(out)
                        out, size = [], 0
                if out:
                    yield _documents(out)

    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      ["doc_id", "start", "n_tokens", "ids"])


def token_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of all documents, read the store back and sum up each document."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-store-{uuid.uuid4().hex}"
    write_store(read_table(spark, folder, "documents"), path, default_tokenizer())
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
