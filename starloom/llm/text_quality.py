"""Keep well-written texts: fixed rules first, then a classifier trained on labelled documents.

The classifier is a logistic regression over hashed features: words, pairs of neighbouring
words, and runs of three to five characters. A text's score averages the weights of each kind. A
second fit on documents that it hasn't seen turns scores into probabilities.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.samples import sample_per_label
from starloom.llm.tables import read_table

#: Texts with fewer words, or with a larger share of words in repeated passages, always fail.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Probability of good quality that a text needs.
THRESHOLD = 0.5
#: Training documents of each label, and the longest text among them, in characters.
DOCUMENTS_PER_LABEL = 1_000
TRAINING_TEXT = 20_000
#: One document in so many is held back from training, to calibrate the scores.
CALIBRATION_SHARE = 4
BUCKET_BITS = 16
RUNS = (3, 4, 5)
#: Characters whose runs are hashed at once.
CHUNK = 1 << 20
STEPS = 60
RATE = 0.1
PENALTY = 1e-4

SYMBOLS = b"#*$%&|<>"
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space, and bytes within a character


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found more than once."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    covered, end = 0, 0
    for start, run in enumerate(runs):
        if times[run] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a UTF-8 text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _NOT_WORD_CHARACTERS)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def fails_rules(n_words: int, n_repeated: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


def _buckets(hashes: np.ndarray) -> np.ndarray:
    """The leading bits of well mixed 32-bit hashes."""
    return (hashes ^ hashes >> 15) * np.uint32(2_654_435_769) >> (32 - BUCKET_BITS)


def features(text: str, words: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets of a whole text's features, each time with their kind: words, pairs, and each length of runs."""
    hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    yield 0, _buckets(hashed)
    yield 1, _buckets(hashed[:-1] * np.uint32(31) + hashed[1:])
    for start in range(0, len(text), CHUNK):
        piece = text[start:start + CHUNK + RUNS[-1] - 1]
        letters = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        runs = letters
        for length in range(2, RUNS[-1] + 1):
            runs = runs[:-1] * np.uint32(16_777_619) ^ letters[length - 1:]
            if length in RUNS:
                yield length, _buckets(runs[:CHUNK])


class QualityModel:
    """Probability that a text is of good quality."""

    def __init__(self, texts: list[tuple[str, int]], sizes: dict[int, int]):
        """Train on texts with label 1 or 0; ``sizes`` tells how frequent each label really is."""
        self.weights, self.slope, self.shift = np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 0.0
        labels = np.array([label for _, label in texts], np.int64)
        held = np.zeros(len(texts), bool)
        for x in (0, 1):
            held[np.flatnonzero(labels == x)[::CALIBRATION_SHARE]] = True
        if any(not (held & (labels == x)).any() or not (~held & (labels == x)).any() for x in (0, 1)):
            # Too few labelled texts to tell good from bad: all pass.
            self.shift = np.inf
            return
        rows = [_shares(text) for text, _ in texts]
        self.weights = _fit([rows[i] for i in np.flatnonzero(~held)], labels[~held])
        scores = np.array([self.weights[places] @ shares for places, shares in rows])[held]
        importance = np.array([sizes[x] for x in (0, 1)]) / np.bincount(labels[held])
        self.slope, self.shift = _calibrate(scores, labels[held], importance[labels[held]])

    def probability(self, text: str, words: list[bytes]) -> float:
        """Probability of good quality of a whole text, given its words too."""
        sums, sizes = np.zeros(RUNS[-1] + 1), np.ones(RUNS[-1] + 1)
        if self.slope:
            for kind, places in features(text, words):
                sums[kind] += self.weights[places].sum(dtype=np.float64)
                sizes[kind] += len(places)
        return float(_sigmoid(self.slope * (sums / sizes).sum() + self.shift))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of a text's features and the weight of each in the score."""
    found: dict[int, list[np.ndarray]] = {}
    for kind, places in features(text, text.encode("utf-8", "replace").split()):
        found.setdefault(kind, []).append(places)
    places = [np.concatenate(own) for own in found.values()]
    shares = np.repeat([1 / (len(own) + 1) for own in places], list(map(len, places)))
    different, at = np.unique(np.concatenate(places), return_inverse=True)
    return different, np.bincount(at, shares)


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Adam, both labels weighing the same. Its last weight, the shift, is left to calibration."""
    places = np.concatenate([p for p, _ in rows])
    shares = np.concatenate([s for _, s in rows])
    row = np.repeat(np.arange(len(rows)), [len(p) for p, _ in rows])
    importance = (0.5 / np.bincount(labels, minlength=2))[labels]
    buckets = 1 << BUCKET_BITS
    weights, bias = np.zeros(buckets), 0.0
    mean, square = np.zeros(buckets + 1), np.zeros(buckets + 1)
    for step in range(1, STEPS + 1):
        scores = np.bincount(row, weights[places] * shares, len(rows)) + bias
        error = (_sigmoid(scores) - labels) * importance
        slope = np.append(np.bincount(places, error[row] * shares, buckets) + PENALTY * weights, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        change = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights.astype(np.float32)


def _calibrate(scores: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities, by Newton's method."""
    importance = importance / importance.sum()
    spread = scores.std() or 1.0
    x = np.stack([(scores - scores.mean()) / spread, np.ones(len(scores))])
    fit = np.zeros(2)
    for _ in range(50):
        guess = _sigmoid(fit @ x)
        # A small penalty keeps the slope finite where the scores separate the labels.
        gradient = x @ ((guess - labels) * importance) + 1e-3 * fit * [1, 0]
        curve = (x * (guess * (1 - guess) * importance)) @ x.T + np.diag([1e-3, 1e-9])
        fit = fit - np.clip(np.linalg.solve(curve, gradient), -2, 2)
    return float(fit[0] / spread), float(fit[1] - fit[0] * scores.mean() / spread)


def train_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on a bounded sample of the documents that ``labels`` marks by ``quality``, 0 or 1."""
    labelled = labels.select("doc_id", F.col("quality").cast("int").alias("label")).filter("label in (0, 1)")
    sizes = {0: 0, 1: 0} | dict(map(tuple, labelled.groupBy("label").count().collect()))
    return QualityModel(sample_per_label(docs, labelled, DOCUMENTS_PER_LABEL, TRAINING_TEXT), sizes)


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Measures, ``probability`` of good quality and ``kept`` for every whole text.

    Null and empty texts have no words and fail. Rows keep their number, repeated ids too; columns
    other than ``doc_id`` and ``text`` are ignored. A model without labelled texts of both kinds
    lets all pass that the rules pass.
    """
    fields = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, probability double, kept boolean")
    names = [f.split()[0] for f in fields.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                text = value.as_py() or ""
                words = text.encode().split()  # at ASCII white space
                counts = measure(text.encode(), words)
                failed = fails_rules(counts[0], counts[-1])
                good = model.probability(text, words)
                rows.append((*counts, failed, good, not failed and good >= THRESHOLD))
            columns = zip(*rows, strict=True) if rows else [()] * (len(names) - 1)
            types = [*[pa.int64()] * 5, pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(functools.partial(pa.array), columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, fields)


def judge_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labelled documents and judge all."""
    docs = read_table(spark, folder, "documents")
    return judge_quality(docs, train_on(docs, read_table(spark, folder, "labels")))
