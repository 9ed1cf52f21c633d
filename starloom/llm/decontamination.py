"""Find benchmark items that leaked into documents, edited copies included.

The distance that counts is edit distance, which is costly to compute everywhere. The CGK
embedding turns it into Hamming distance: a walk over the characters emits the current one at
every step, and a random bit of that character and step says whether to move on. What a short
walk emits is a hash key. An item and a document that share the key of any of their
characters may hold the same text there.

Walks begin at every character of items and documents, and only those that end within the
item count. So an unedited copy always shares a key, however short and in any script. An
edited one does if about ten neighbouring characters survive somewhere: of copies with a fifth of
their characters edited at random, or with a typo in every word, about 99 in 100 do.
Edit distance of the surroundings, for all places at once, then leaves few to compare whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read_table

#: Share of an item's characters that must survive, by edit distance.
MIN_SIMILARITY = 0.8
#: Shorter items can't be told from common phrases and are not looked for.
MIN_ITEM_WORDS = 5
#: A walk covers half as many characters on average, and as many at most.
WALK_STEPS = 20
#: Items with fewer characters have short walks. None has fewer than a short walk has steps.
SHORT_ITEM = 60
SHORT_WALK_STEPS = 8
#: Of the 8 characters before and the 8 after a shared key, as many may differ.
NEXT_EDITS = 8
#: Characters around it that are compared then, and how many of them may differ.
PIECE = 32
PIECE_EDITS = 10
PIECE_STEP = 16
#: Characters of items that one pass over the documents looks for. Each takes about 50 bytes.
ITEM_CHARACTERS_PER_PASS = 1_000_000
#: Characters whose keys are computed at once, and those of the texts searched together.
CHARACTERS_AT_ONCE = 1 << 16
TEXTS_AT_ONCE = 1 << 21
#: Shared keys compared at once. Texts that repeat a few characters share very many.
KEYS_AT_ONCE = 1 << 20

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_WORD_BYTES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_LOW_BITS = np.uint32((1 << 20) - 1)
_CLASSES = 61
# Scripts without spaces: a word has about two characters in the first ones, four in the others.
_IDEOGRAPHS = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]")

# Fixed, so that every run finds the same.
_MIXERS = np.random.default_rng(20240229).integers(0, 1 << 31, 3, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _plain(text: str | None) -> str:
    return b" ".join(words(text)).decode()


def _long_enough(text: str) -> bool:
    size = text.count(" ") + 1 + len(_IDEOGRAPHS.findall(text)) / 2 + len(_UNSPACED.findall(text)) / 4
    return size >= MIN_ITEM_WORDS and len(text) >= SHORT_WALK_STEPS


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def walk_keys(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the short and the long walk from each character on.

    The last ``WALK_STEPS`` characters only serve the walks of those before. Steps are taken
    from last to first: a walk's key is its character and the key of the walk it goes on with.
    """
    first, second, weight = _MIXERS
    emitted = (codes + np.uint32(1)) * first
    emitted ^= emitted >> np.uint32(15)
    emitted *= second
    emitted ^= emitted >> np.uint32(13)
    keys = short = np.zeros(len(codes), np.uint32)
    for step in range(WALK_STEPS):
        stays, moved = keys[:-1], keys[1:]
        moves = emitted[:len(moved)] >> np.uint32(step)
        moves &= np.uint32(1)
        keys = moved - stays
        keys *= moves
        keys += stays
        keys *= weight
        keys += emitted[:len(moved)]
        if step == SHORT_WALK_STEPS - 1:
            short = keys
    n = len(codes) - WALK_STEPS
    return tuple(k[:n] ^ (k[:n] >> np.uint32(16)) for k in (short, keys))


def distance_within(item: str | bytes, text: str | bytes) -> int:
    """Edit distance of ``item`` to the part of ``text`` that is nearest to it."""
    if item in text:
        return 0
    # Bit i of plus and minus: the distance grows or falls by 1 from row i to row i + 1.
    at: dict[str | int, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    plus, minus, distance = full, 0, len(item)
    best = distance
    for c in text:
        same = at.get(c, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        grows = minus | (full & ~(diagonal | plus))
        falls = plus & diagonal
        distance += bool(grows & top) - bool(falls & top)
        grows, falls = (grows << 1) & full, (falls << 1) & full
        plus, minus = falls | (full & ~(diagonal | grows)), grows & diagonal
        best = min(best, distance)
    return best


def _eights(classes: np.ndarray) -> np.ndarray:
    """Eight neighbouring bytes as one number, from each byte on but the last seven."""
    return np.ndarray((len(classes) - 7,), np.uint64, np.ascontiguousarray(classes), strides=(1,)).copy()


def _differing(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many of eight bytes below 128 differ."""
    return np.bitwise_count(((one ^ other) + np.uint64(0x7F7F7F7F7F7F7F7F)) & np.uint64(0x8080808080808080))


class _Keys:
    """Where in which item each key of one kind of walk occurs."""

    def __init__(self, keys: np.ndarray, item: np.ndarray, start: np.ndarray):
        low = keys & _LOW_BITS
        order = np.argsort(low, kind="stable")
        self.item, self.start = item[order], start[order]
        self.times = np.bincount(low, minlength=int(_LOW_BITS) + 1).astype(np.int32)
        self.first = np.cumsum(self.times, dtype=np.int32) - self.times
        self.known = self.times > 0

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Item, place in it and place in ``keys`` of all that is shared, a few others included."""
        low = (keys & _LOW_BITS).astype(np.int64)
        hits = self.known.take(low).nonzero()[0]
        cuts = np.flatnonzero(np.diff(np.cumsum(self.times[low[hits]], dtype=np.int64) // KEYS_AT_ONCE)) + 1
        for part in np.split(hits, cuts):
            times, first = self.times[low[part]], self.first[low[part]]
            found = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
            yield self.item[found], self.start[found], np.repeat(part, times)


class ItemIndex:
    """The keys of a set of benchmark items, from each character of each item on."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(i, t) for i, t in ((i, _plain(t)) for i, t in items) if _long_enough(t)]
        self.ids = [i for i, _ in texts]
        self.texts = [t for _, t in texts]
        self.tables: list[tuple[int, _Keys]] = []
        for kind in (0, 1):
            found = [(k, np.full(len(k), n), at) for n, t in enumerate(self.texts)
                     if (len(t) >= SHORT_ITEM) == kind for k, at in [_own_keys(t, kind)]]
            if found:
                self.tables.append((kind, _Keys(*(np.concatenate(x) for x in zip(*found, strict=True)))))
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.eights = _eights(np.pad((_codes("".join(self.texts)) % _CLASSES).astype(np.uint8), (0, 7)))
        # For each piece of an item and each class of characters, the places that have it as bits.
        counts = [max(0, len(t) - PIECE + PIECE_STEP - 1) // PIECE_STEP + 1 for t in self.texts]
        self.first_piece = np.cumsum([0, *counts])
        self.piece_start = np.zeros(self.first_piece[-1], np.int64)
        self.piece_size = np.zeros(self.first_piece[-1], np.int64)
        self.places = np.zeros((self.first_piece[-1], _CLASSES), np.uint32)
        for n, text in enumerate(self.texts):
            classes = _codes(text) % _CLASSES
            for piece in range(self.first_piece[n], self.first_piece[n + 1]):
                at = max(0, min((piece - self.first_piece[n]) * PIECE_STEP, len(text) - PIECE))
                own = classes[at:at + PIECE]
                self.piece_start[piece], self.piece_size[piece] = at, len(own)
                np.bitwise_or.at(self.places[piece], own, np.uint32(1) << np.arange(len(own), dtype=np.uint32))

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Items, the place of a shared key in ``codes``, and where the item would begin there."""
        padded = np.concatenate([codes, np.full(WALK_STEPS, ord("\n"), np.uint32)])
        classes = np.pad((codes % _CLASSES).astype(np.uint8), 2 * PIECE)
        eights = _eights(classes)
        for begin in range(0, len(codes), CHARACTERS_AT_ONCE):
            own = padded[begin:begin + CHARACTERS_AT_ONCE + WALK_STEPS]
            keys = walk_keys(own)
            for item, start, at in (f for kind, table in self.tables for f in table.find(keys[kind])):
                likely = self._goes_on(item, start, eights, at + begin + 2 * PIECE)
                item, start, at = item[likely], start[likely], at[likely]
                # The piece in whose middle the key lies. Keys of one piece and shift say the same.
                piece = np.clip((start - PIECE // 2 + PIECE_STEP) // PIECE_STEP, 0, np.diff(self.first_piece)[item] - 1)
                piece += self.first_piece[item]
                shift = at - start + (1 << 31)
                _, one = np.unique(piece << 32 | shift, return_index=True)
                item, start, at, piece = item[one], start[one], at[one] + begin, piece[one]
                near = self._near(piece, classes, at - start + self.piece_start[piece] + 2 * PIECE)
                yield item[near], at[near], (at - start)[near]

    def _goes_on(self, item: np.ndarray, start: np.ndarray, eights: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which shared keys have like characters before and after them, shifted by one at most."""
        edits = np.zeros(len(item), np.uint8)
        for aside in (-8, WALK_STEPS // 2):
            place = np.clip(start + aside, 0, self.sizes[item] - 8)
            own, there = self.eights[self.begins[item] + place], at + place - start
            there = np.clip(there, 1, len(eights) - 2)
            edits += reduce(np.minimum, (_differing(own, eights[there + shift]) for shift in (-1, 0, 1)))
        return edits <= NEXT_EDITS

    def _near(self, piece: np.ndarray, classes: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Which pieces differ little from the text around ``begin``; as ``distance_within``, for all at once."""
        places, one = self.places.ravel(), np.uint32(1)
        row, top = piece * _CLASSES, (self.piece_size[piece] - 1).astype(np.uint32)
        plus, minus = np.full(len(piece), 0xFFFFFFFF, np.uint32), np.zeros(len(piece), np.uint32)
        distance = self.piece_size[piece].astype(np.int32)
        best = distance.copy()
        begin = np.clip(begin - PIECE_EDITS // 2, 0, max(0, len(classes) - PIECE - PIECE_EDITS))
        for step in range(PIECE + PIECE_EDITS):
            same = places[row + classes[begin + step]]
            diagonal = (((same & plus) + plus) ^ plus) | same | minus
            grows, falls = minus | ~(diagonal | plus), plus & diagonal
            distance += ((grows >> top) & one).view(np.int32)
            distance -= ((falls >> top) & one).view(np.int32)
            grows, falls = grows << one, falls << one
            plus, minus = falls | ~(diagonal | grows), grows & diagonal
            np.minimum(best, distance, out=best)
        return best <= PIECE_EDITS

    def leaks(self, texts: list[str | None]) -> Iterator[tuple[int, int, float]]:
        """Row, item and similarity of each item that a text holds."""
        group, size, first = [], 0, 0
        for row, text in enumerate(texts):
            group.append(_plain(text))
            size += len(group[-1])
            if size >= TEXTS_AT_ONCE or row == len(texts) - 1:
                yield from self._leaks(group, first)
                group, size, first = [], 0, row + 1

    def _leaks(self, texts: list[str], first: int) -> Iterator[tuple[int, int, float]]:
        codes = _codes("\n".join(texts))
        if not self.texts or not len(codes):
            return
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        best: dict[tuple[int, int], float] = {}
        # Places tried for an item in a text, by a grid as wide as two places may differ.
        tried: dict[tuple[int, int, int], list[int]] = {}
        for item, at, begin in self.candidates(codes):
            rows = np.searchsorted(begins, at, "right") - 1
            for n, row, place in zip(item.tolist(), rows.tolist(), (begin - begins[rows]).tolist(), strict=True):
                size = len(self.texts[n])
                slack = int((1 - MIN_SIMILARITY) * size) + 2
                cell = place // slack
                if best.get((row, n)) == 1 or any(abs(place - p) <= slack for c in (cell, cell - 1, cell + 1)
                                                  for p in tried.get((row, n, c), ())):
                    continue
                tried.setdefault((row, n, cell), []).append(place)
                text = texts[row][max(0, place - 2 * slack):max(0, place + size + 2 * slack)]
                similarity = 1 - distance_within(self.texts[n], text) / size
                if similarity >= MIN_SIMILARITY:
                    best[row, n] = max(similarity, best.get((row, n), 0))
        for (row, n), similarity in sorted(best.items()):
            yield first + row, self.ids[n], similarity


def _own_keys(text: str, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the walks that end within a text, and where they begin."""
    # A walk that leaves the text emits what follows it.
    one, other = (walk_keys(_codes(text + end * WALK_STEPS))[kind] for end in "\n\t")
    at = (one == other).nonzero()[0]
    return one[at], at


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    items, characters = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        items.append(tuple(row))
        characters += len(row.text or "")
        if characters >= ITEM_CHARACTERS_PER_PASS:
            yield ItemIndex(items)
            items, characters = [], 0
    if items:
        yield ItemIndex(items)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` of each benchmark item in each document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. Documents without leaks, null and empty texts give no row; repeated
    rows give one each. A benchmark is small and fixed; a large one is looked for in several
    passes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    passes = [_one_pass(docs, index) for index in _indexes(benchmark)]
    return reduce(DataFrame.union, passes or [_one_pass(docs.limit(0), ItemIndex([]))])


def _one_pass(docs: DataFrame, index: ItemIndex) -> DataFrame:
    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(index.leaks(batch["text"].to_pylist()))
            at, item, similarity = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(item, pa.int64()),
                 pa.array(similarity, pa.float64())], ["doc_id", "item_id", "similarity"])

    return docs.mapInArrow(leaks, "doc_id long, item_id long, similarity double")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark item, with all their columns."""
    for index in _indexes(benchmark):
        docs = docs.filter(~_leaky(index)("text"))
    return docs


def _leaky(index: ItemIndex):
    @F.pandas_udf("boolean")
    def leaky(text: pd.Series) -> pd.Series:
        rows = {row for row, _, _ in index.leaks(text.tolist())}
        return pd.Series([i in rows for i in range(len(text))], dtype=bool)

    return leaky


def find_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """List all benchmark items found in any document, with their similarity."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
