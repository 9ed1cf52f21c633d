"""Ranked search against a plain evaluation of the score on every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starloom.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _plain(docs, items, k):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs]
    texts, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = []
    for item in {i for i, _ in items}:
        query = set().union(*(_terms(t) for i, t in items if i == item))
        weights = {t: math.floor(1000 * math.log((2 * texts + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in query}
        scores = []
        for doc, own in counts:
            m = 10 + 90 * own.total() * texts // max(1, length)
            score = sum(w * (10 ** 9 * own[t] // (1000 * own[t] + 8 * m)) for t, w in weights.items() if own[t])
            scores.append((-score, doc is None, doc))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(best, 1)]
    return found


def _text(rng, words, longest):
    return " ".join(rng.choice(words) for _ in range(rng.randint(0, longest)))


@pytest.fixture
def rows():
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ä", "Xy", "z9", "É", "q", "中") for b in "abcdefghijklmnopqrst"]
    docs = [(i, _text(rng, words[:60], 30)) for i in range(150)]
    docs += [(i, "tie-tie") for i in (400, 300, 200, 250)] + [(500, None), (501, ""), (502, "_ / []"), (None, "tie")]
    docs += [(600, "Xya " * 20_000 + "rare"), docs[3], docs[3]]  # a very long text, and a row three times
    items = [(i, _text(rng, words, 12)) for i in range(12)]
    items += [(20, " ".join(words)), (21, "tie rare"), (22, None), (23, "unknown"), (24, "ties"), (25, "Xya"), (25, "äb")]
    return docs, items


@pytest.mark.parametrize("k, pairs, query_bytes", [(5, 4_000_000, 10_000_000), (3, 200, 300)])
def test_equals_plain_evaluation(spark, rows, monkeypatch, k, pairs, query_bytes):
    docs, items = rows
    monkeypatch.setattr(ranking, "PAIRS_PER_BLOCK", pairs)
    monkeypatch.setattr(ranking, "QUERY_BYTES_PER_PASS", query_bytes)
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, n int").repartition(3)
    queries = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, score string")
    found = [tuple(r) for r in ranking.rank_documents(table, queries, k).collect()]
    assert sorted(found, key=str) == sorted(_plain(docs, items, k), key=str)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find(spark, docs, items):
    found = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
