"""Tell the language of a text by how well each language's statistics compress it.

Prediction by partial matching: for each language a tree of byte contexts counts which bytes
followed. The longest context known for a place predicts its byte; a byte that never followed
there costs an escape and is predicted by the next shorter context. The language whose
statistics give the whole text the shortest code wins. They are frozen after training, so
the cost of each byte in each context is worked out once, and scoring a text is a few table
look-ups per byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.samples import fold, sample_per_label
from starloom.llm.tables import read_table

MAX_ORDER = 3
#: Contexts kept, the most frequent ones.
MAX_CONTEXTS = 6_000
#: Training documents of each language, and the longest text among them, in characters.
DOCUMENTS_PER_LANGUAGE = 400
TRAINING_TEXT = 50_000
#: Bytes scored at once.
CHUNK = 1 << 18
UNKNOWN = "und"


class LanguageModel:
    """Code lengths of bytes after each context, for all languages side by side."""

    def __init__(self, texts: Iterable[tuple[str, str]]):
        by_language: dict[str, list[bytes]] = {}
        for text, language in texts:
            by_language.setdefault(language, []).append(text.encode("utf-8", "replace"))
        self.languages = sorted(by_language)
        if not self.languages:
            return
        joined = [np.frombuffer((b"\n" * MAX_ORDER).join([b"", *by_language[x]]), np.uint8) for x in self.languages]
        # Bytes that no training text has share the last class.
        seen = np.unique(np.concatenate(joined))
        self.classes = np.full(256, len(seen), np.int64)
        self.classes[seen] = np.arange(len(seen))
        self._learn([self.classes[x] for x in joined], len(seen) + 1)

    def _learn(self, texts: list[np.ndarray], symbols: int) -> None:
        # A context of n bytes is the number of its parent, n - 1 bytes long, and one byte more
        # to the left. Level by level, counts of (context, next byte) per language.
        at = [np.zeros(len(t), np.int64) for t in texts]
        alive = [np.ones(len(t), bool) for t in texts]
        uniform = np.log2(symbols)
        counts = np.stack([np.bincount(t, minlength=symbols) for t in texts], axis=-1)[None]
        costs = [_code_lengths(counts, np.full((1, symbols, len(texts)), uniform))]
        self.longer = np.full((1, symbols), -1)
        first = 0
        for order in range(1, MAX_ORDER + 1):
            keys = [np.where(a[order:], p[order:] * symbols + t[:-order], -1)
                    for a, p, t in zip(alive, at, texts, strict=True)]
            found, times = np.unique(np.concatenate([k[k >= 0] for k in keys]), return_counts=True)
            room = MAX_CONTEXTS * order // MAX_ORDER - len(self.longer)
            found = np.sort(found[np.argsort(-times, kind="stable")[:max(0, room)]])
            if not len(found):
                break
            start = len(self.longer)
            self.longer[found // symbols, found % symbols] = start + np.arange(len(found))
            self.longer = np.vstack([self.longer, np.full((len(found), symbols), -1)])
            counts = np.zeros((len(found), symbols, len(texts)), np.int64)
            for n, (key, text) in enumerate(zip(keys, texts, strict=True)):
                place = np.minimum(np.searchsorted(found, key), len(found) - 1)
                known = found[place] == key
                np.add.at(counts[..., n], (place[known], text[order:][known]), 1)
                alive[n][order:] = known
                alive[n][:order] = False
                at[n][order:] = np.where(known, start + place, at[n][order:])
            shorter = np.concatenate(costs)[found // symbols]
            costs.append(_code_lengths(counts, shorter))
            first = start
        self.costs = np.concatenate(costs).astype(np.float32).reshape(-1, len(texts))
        self.symbols = symbols
        # A second copy of each context, where the search has ended and stays.
        size = len(self.longer)
        ended = np.arange(size, 2 * size)[:, None]
        self.longer = np.vstack([np.where(self.longer < 0, ended, self.longer),
                                 np.broadcast_to(ended, (size, symbols))]).astype(np.int32)

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        symbols = self.classes[np.frombuffer(b"\n" * MAX_ORDER + text, np.uint8)]
        total = np.zeros(len(self.languages))
        size = len(self.longer) // 2
        for start in range(MAX_ORDER, len(symbols), CHUNK):
            end = min(start + CHUNK, len(symbols))
            context = np.zeros(end - start, np.int32)
            for back in range(1, MAX_ORDER + 1):
                context = self.longer[context, symbols[start - back:end - back]]
            context = np.where(context >= size, context - size, context).astype(np.int64)
            total += self.costs[context * self.symbols + symbols[start:end]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language, and its lead over the next as a number from 0.5 to 1."""
        data = text.encode("utf-8", "replace")
        bits = self.code_lengths(data)
        best = int(bits.argmin())
        # Neighbouring bytes depend on each other, so their evidence doesn't simply add up.
        lead = (np.delete(bits, best).min() - bits[best]) / len(data) ** 0.5 if len(bits) > 1 else np.inf
        return self.languages[best], float(1 / (1 + np.exp2(-min(lead, 60.0))))


def _code_lengths(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Bits per (context, byte, language), given those of the next shorter contexts."""
    total = counts.sum(axis=1, keepdims=True)
    kinds = np.count_nonzero(counts, axis=1)[:, None]
    with np.errstate(divide="ignore"):
        seen = -np.log2(counts / np.maximum(total + kinds, 1))
        escape = -np.log2(kinds / np.maximum(total + kinds, 1))
    # A language that never had the context goes on with the shorter one at no cost.
    return np.where(counts > 0, seen, shorter + np.where(total > 0, escape, 0))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text; other columns are ignored.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if the
    model had nothing to learn from.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) if letters and model.languages else (UNKNOWN, 0.0)
                     for text, letters in zip(batch["text"], batch["letters"].to_pylist(), strict=True)]
            languages, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text", F.col("text").rlike(r"\p{L}").alias("letters"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from three of four folds of documents and predict the language of all."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    labelled = docs.filter(~held_out).select("doc_id", F.col("lang").alias("label"))
    model = LanguageModel(sample_per_label(docs, labelled, DOCUMENTS_PER_LANGUAGE, TRAINING_TEXT))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
