"""Near-duplicate documents by SimHash, compared exactly.

A document's fingerprint has 64 bits. Bit i is set if it is set in more than half of the
hashes of the document's shingles. Documents whose fingerprints differ in a few bits belong
together, and so do those that a chain of such links connects.

Every pair of different fingerprints within the distance is found. Fingerprints that are a
few bits apart also have nearly the same number of set bits, in the whole and in any part. So
fingerprints are grouped in tiles by the bit counts of three parts, and only tiles whose
counts differ by no more than the distance meet. Within a pair of tiles, counts of smaller
parts split the work further before exclusive-or and bit counts compare what remains.
Equal fingerprints are one row here, so copies cost nothing, and a tile pair gives at most
as many links as keep its members connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.tables import read_table, settle

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Fingerprints in a tile, on average at most.
TILE = 8192
#: Hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16
#: Pairs below which a direct comparison beats splitting further.
PAIRS_AT_ONCE = 1 << 20

_TILE_PARTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
_FINE_PARTS = tuple((at, 8) for at in range(0, 64, 8))


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text; words lie between ASCII white space, A-Z count as a-z.

    Texts with fewer words than a shingle are one shingle; texts without words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) \
        if len(words) > shingle_words else [b" ".join(words)]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[at:at + HASHES_AT_ONCE].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``hash``, the fingerprint as a signed number, of every whole text."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([simhash(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(own.view(np.int64))],
                                             ["doc_id", "hash"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(hashes, "doc_id long, hash long"))


def _bits(at: int, width: int) -> int:
    return ((1 << width) - 1) << at


def _neighbours(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of links that connect what the true cells of ``near`` connect."""
    if np.count_nonzero(near) <= sum(near.shape):
        return near.nonzero()
    rows, columns, left = [], [], near.any(axis=1)
    while left.any():
        own = np.zeros(len(near), bool)
        own[left.argmax()] = True
        reached = near[left.argmax()]
        while True:
            grown = near[:, reached].any(axis=1)
            if (grown == own).all():
                break
            own, reached = grown, near[grown].any(axis=0)
        r, c = own.nonzero()[0], reached.nonzero()[0]
        rows += [r, np.full(len(c), r[0])]
        columns += [np.full(len(r), c[0]), c]
        left &= ~own
    return np.concatenate(rows), np.concatenate(columns)


def near_pairs(a: np.ndarray, b: np.ndarray, distance: int, part: int = 0,
               spent: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints of ``a`` and ``b`` that differ in ``distance`` bits or fewer.

    ``spent`` is the least number of bits in which they differ in the parts before ``part``.
    """
    if len(a) * len(b) <= PAIRS_AT_ONCE or part == len(_FINE_PARTS):
        step = max(1, PAIRS_AT_ONCE // max(1, len(b)))
        for at in range(0, len(a), step):
            rows = a[at:at + step]
            near = np.bitwise_count(rows[:, None] ^ b[None, :]) <= distance
            if near.any():
                r, c = _neighbours(near)
                yield rows[r], b[c]
        return
    mask = np.uint64(_bits(*_FINE_PARTS[part]))
    count_a, count_b = np.bitwise_count(a & mask), np.bitwise_count(b & mask)
    groups = {int(n): b[count_b == n] for n in np.unique(count_b)}
    for n in map(int, np.unique(count_a)):
        own = a[count_a == n]
        for m, others in groups.items():
            if spent + abs(n - m) <= distance:
                yield from near_pairs(own, others, distance, part + 1, spent + abs(n - m))


def _tiles(hashes: DataFrame) -> DataFrame:
    """Fingerprints gathered in tiles: the bit counts of their parts and a number below ``n``."""
    parts = [F.bit_count(F.col("hash").bitwiseAND(F.lit(_signed(_bits(*p))))) for p in _TILE_PARTS]
    hashes = hashes.select("hash", F.array(*parts).alias("counts"))
    sizes = hashes.groupBy("counts").agg(F.ceil(F.count("*") / TILE).cast("int").alias("n"))
    return (hashes.join(sizes, "counts")
            .groupBy("counts", "n", F.pmod(F.xxhash64("hash"), "n").cast("int").alias("tile"))
            .agg(F.collect_list("hash").alias("hashes")))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def similar_fingerprints(hashes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all different values of ``hash`` within ``distance`` bits."""
    tiles = settle(_tiles(hashes))
    around = range(-distance, distance + 1)
    steps = [s for s in ((x, y, z) for x in around for y in around for z in around)
             if sum(map(abs, s)) <= distance and s >= (0, 0, 0)]  # each pair of tiles once
    moves = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])).alias("move")
    visits = (tiles.select("counts", "tile", "hashes", moves)
              .select(F.zip_with("counts", "move", lambda c, m: c + m).alias("counts"),
                      F.col("tile").alias("from"), F.col("hashes").alias("visitors"),
                      (F.aggregate("move", F.lit(0), lambda s, m: s + F.abs(m)) == 0).alias("home")))
    pairs = visits.join(tiles, "counts").filter("not home or from <= tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, theirs in zip(batch["visitors"], batch["hashes"], strict=True):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (mine, theirs))
                for x, y in near_pairs(a, b, distance):
                    keep = x != y
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v[keep].view(np.int64)) for v in (x, y)], ["a", "b"])

    return pairs.select("visitors", "hashes").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null, empty and blank
    texts have fingerprint zero and belong together. Repeated rows stay repeated. A null
    ``doc_id`` gets the component of its text, which is null only if all its members are.
    """
    hashed = settle(fingerprints(docs, shingle_words))
    first = settle(hashed.groupBy("hash").agg(F.min("doc_id").alias("first")))
    linked = connected_components(similar_fingerprints(first.select("hash"), distance))
    groups = settle(first.join(linked.withColumnRenamed("node", "hash"), "hash", "left")
                    .withColumn("component", F.coalesce("component", "hash")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return (hashed.join(settle(groups.join(smallest, "component").select("hash", "component_id")), "hash")
            .select("doc_id", F.lpad(F.lower(F.hex("hash")), 16, "0").alias("fingerprint"), "component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose 4-word SimHash fingerprints differ in at most 4 bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
