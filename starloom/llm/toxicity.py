"""Score texts for toxicity with a small classifier trained on labelled documents.

A word is the average of the vectors of its parts: the word itself and its runs of three to
five characters. A text is the average of its words, and a linear softmax layer over it gives
the score. Vectors and layer are trained together. Misspelt and inflected words that no
training text has share most parts with known ones, so they get nearly the same vector.

Only parts whose presence depends on the label beyond chance get a vector. The others would
merely let the model learn its sample by heart, and words without known parts would water
down the average of a long text.
"""

from __future__ import annotations

import functools
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.samples import fold, sample_per_label
from starloom.llm.tables import read_table

#: Training documents of each label, and the longest text among them, in characters.
DOCUMENTS_PER_LABEL = 2_000
TRAINING_TEXT = 50_000
#: Parts that get a vector at most, and the log-likelihood ratio that they need.
MAX_PARTS = 500
MIN_EVIDENCE = 40.0
#: Toxic training documents that a part must occur in.
MIN_DOCUMENTS = 3
DIMENSIONS = 8
STEPS = 150
RATE = 0.03
#: Words whose scores a worker keeps.
KEPT_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")


def parts(word: str) -> set[str]:
    """The word and its runs of 3 to 5 characters, with its ends marked."""
    marked = f"<{word}>"
    return {marked, *(marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1))}


def _words(text: str) -> Counter[str]:
    return Counter(_WORD.findall(text.lower()))


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How much better two rates explain the counts than one does, as twice a log likelihood."""
    def likelihood(k, n, rate):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(k > 0, k * np.log(rate), 0) + np.where(k < n, (n - k) * np.log1p(-rate), 0)

    both = (toxic + clean) / (n_toxic + n_clean)
    return 2 * (likelihood(toxic, n_toxic, toxic / n_toxic) - likelihood(toxic, n_toxic, both)
                + likelihood(clean, n_clean, clean / n_clean) - likelihood(clean, n_clean, both))


class ToxicityModel(dict):
    """Maps a word to what it adds to a text's score; 0 for words without known parts."""

    def __init__(self, texts: list[tuple[str, int]]):
        super().__init__()
        sizes = Counter(int(label) for _, label in texts)
        self._know({}, -np.inf)
        if not sizes[0] or not sizes[1]:
            return  # nothing to tell apart
        # Texts are split anew in each pass: kept apart, their words would take far more memory.
        toxic_parts = Counter(p for text, label in texts if label for p in set().union(*map(parts, _words(text))))
        # Parts that mark clean texts are those that toxic ones lack: no need to look for them.
        names = sorted(p for p, n in toxic_parts.items() if n >= MIN_DOCUMENTS)
        candidates = set(names)
        common = functools.lru_cache(maxsize=KEPT_WORDS // 4)(lambda word: tuple(parts(word) & candidates))
        clean_parts = Counter(p for text, label in texts if not label for p in set().union(*map(common, _words(text))))
        present = clean_parts, toxic_parts
        clean, toxic = (np.array([c[x] for x in names], float) for c in present)
        evidence = _evidence(toxic, clean, sizes[1], sizes[0])
        best = np.argsort(-evidence, kind="stable")[:MAX_PARTS]
        index = {names[i]: n for n, i in enumerate(best) if evidence[i] >= MIN_EVIDENCE}
        features = np.zeros((len(texts), len(index)))
        for row, (text, _) in zip(features, texts, strict=True):
            known = 0
            for word, times in _words(text).items():
                if own := [index[p] for p in common(word) if p in index]:
                    row[own] += times / len(own)
                    known += times
            row /= max(1, known)
        if not index:
            return
        weights, bias = _train(features, np.array([int(label) for _, label in texts]))
        self._know(dict(zip(index, weights.tolist(), strict=True)), bias)

    def _know(self, weights: dict[str, float], bias: float) -> None:
        self.weights, self.bias = weights, bias
        # Every known part holds one of these, and most words hold none.
        self._hints = {p[i:i + 3] for p in weights for i in range(len(p) - 2)}

    def __missing__(self, word: str) -> float:
        marked = f"<{word}>"
        if self._hints.isdisjoint(map("".join, zip(marked, marked[1:], marked[2:], strict=False))):
            own = []
        else:
            own = [self.weights[p] for p in parts(word) if p in self.weights]
        score = sum(own) / len(own) if own else 0.0
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = score
        return score

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that the whole text is toxic."""
        scores = list(map(self.__getitem__, _WORD.findall((text or "").lower()))) if self.weights else []
        known = len(scores) - scores.count(0.0)
        return float(1 / (1 + np.exp(-np.clip(sum(scores) / max(1, known) + self.bias, -500, 500))))

    def __reduce__(self):
        return _restored, (self.weights, self.bias)


def _restored(weights: dict[str, float], bias: float) -> ToxicityModel:
    model = ToxicityModel([])
    model._know(weights, bias)
    return model


def _train(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax layer by Adam; both labels weigh the same.

    A text without known parts counts as clean, with as much weight as a whole label.
    A text's score is linear in its parts once training ends, so each part's vector and the
    layer come down to one weight.
    """
    rng = np.random.default_rng(0)
    target = np.eye(2)[[*labels, 0]]
    share = np.append((1 / np.bincount(labels, minlength=2))[labels], 1)[:, None] / 3
    features = np.vstack([10 * features, np.zeros(features.shape[1])])
    values = [rng.normal(0, 0.01, (features.shape[1], DIMENSIONS)), rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)]
    mean, square = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, STEPS + 1):
        vectors, layer, bias = values
        texts = features @ vectors
        guess = np.exp((z := texts @ layer + bias) - z.max(axis=1, keepdims=True))
        error = (guess / guess.sum(axis=1, keepdims=True) - target) * share
        slopes = [features.T @ (error @ layer.T), texts.T @ error, error.sum(axis=0)]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope ** 2
            values[i] = values[i] - RATE * (mean[i] / (1 - 0.9 ** step)) / (
                np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    vectors, layer, bias = values
    return 10 * vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the documents that ``labels`` marks by ``toxic``, 0 or 1."""
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).filter("label in (0, 1)")
    return ToxicityModel(sample_per_label(docs, labelled, DOCUMENTS_PER_LABEL, TRAINING_TEXT))


def toxicity_score(text: str, model: ToxicityModel) -> Column:
    """The score of the whole texts in a column.

    Null and empty texts score like a text of unknown words, which is clean. A model that found
    nothing to tell the labels apart by scores 0.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from four of five folds of labelled documents and score all documents."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 5) == 0
    model = train_on(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = docs.select(F.col("doc_id").cast("long"), toxicity_score("text", model).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
