"""The audit of text filters, and the quality rules, against plain evaluation document by document."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import filter_audit, text_quality
from starloom.llm.samples import fold

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(rng, n):
    """Texts near every limit: word counts around 50, few or many different words, capitals, symbols, lines."""
    pool = [f"{a}{b}" for a in ("wo", "É", "x\xa0y", "z") for b in range(30)]
    for _ in range(n):
        words = rng.choices(pool[:rng.choice([3, 40, 120])], k=rng.choice([0, 1, 49, 50, 51, 80]))
        words = [w.upper() if rng.random() < rng.choice([0, .1]) else w + rng.choice(["", "", "", "#", "<"] if rng.random() < .1 else [""])
                 for w in words]
        yield rng.choice([" ", "\n", "\t\x0b"]).join(words)


def _failed(text, seen):
    words = WORD.findall(text)
    return {x for x, fails in zip("ABCDE", (
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search(r"[#$%&*|]", text), text in seen), strict=True) if fails}


def _audit(docs, labels):
    """Runs every order of the filters over all documents, one by one."""
    seen, judged = set(), []
    for doc, text, source in sorted(docs, key=lambda r: (r[0] is None, r[0])):
        judged.append((source or "", _failed(text or "", seen), (doc, 1, "quality") in labels, (doc, 1, "toxic") in labels))
        seen.add(text or "")
    rows, removed = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part, failed, good, toxic in judged:
            at = min((order.index(x) for x in failed), default=5)
            for step, letter in enumerate(order):
                row = rows.setdefault((part, order, step + 1), [0] * 6)
                fails = letter in failed
                for i, adds in enumerate((at > step, at == step, at < step and fails, failed == {letter},
                                          at == step and good, at == step and toxic)):
                    row[i] += bool(adds)
                removed[part, letter] += at == step
    return {(*key, *row, removed[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_equals_running_all_orders(spark):
    rng = random.Random(5)
    docs = [(i, t, rng.choice(["a", "a", "a", "b", None, ""])) for i, t in enumerate(_texts(rng, 120))]
    docs += [(1000 - i, *docs[7][1:]) for i in range(40)] + [(2000 + i, None, "c") for i in range(3)] + [(None, "alone", "a")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)]
    marks = {(i, q, "quality") for i, q, _ in labels} | {(i, t, "toxic") for i, _, t in labels}
    found = filter_audit.audit_filters(
        spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, source string, failed int").repartition(3),
        spark.createDataFrame([*labels, labels[0], (None, 1, 1)], "doc_id long, quality int, toxic int"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _audit(docs, marks)


def test_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_measures_equal_plain_patterns():
    for text in [*_texts(random.Random(6), 300), "a b c " * 30, "a b a b a", " \n\n \nx\nx\n x", "é\x1c\x85é"]:
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + j for i in range(len(words) - 2) for j in range(3) if runs[tuple(words[i:i + 3])] > 1}
        assert text_quality.measure(text.encode(), text.encode().split()) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_quality_of_odd_rows(documents):
    rng = random.Random(7)
    def prose(end):
        return " ".join(rng.choice(["balo", "tire", "mo", "keso"]) + str(rng.randint(0, 99)) + end() for _ in range(60))
    def good(): return prose(str)
    def bad(): return prose(lambda: rng.choice(["###", "&&&", ""]))
    model = text_quality.QualityModel([t for _ in range(60) for t in ((good(), 1), (bad(), 0))], {0: 60, 1: 60})
    texts = [None, "", "too short", good(), bad(), good() * 3000, "same three words " * 40]
    found = {r.doc_id: r for r in text_quality.judge_quality(documents(*texts), model).collect()}
    assert [found[i].kept for i in range(7)] == [False, False, False, True, False, False, False]
    assert [found[i].base_failed for i in range(7)] == [True, True, True, False, False, True, True]
    untrained = text_quality.QualityModel([("a", 1)], {0: 0, 1: 1})
    assert [r.kept for r in text_quality.judge_quality(documents(bad(), ids=[None]), untrained).collect()] == [True]


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = "".join(random.Random(8).choices("abcé 中", k=500))
    whole = [sorted(p.tolist()) for _, p in text_quality.features(text, text.encode().split())]
    monkeypatch.setattr(text_quality, "CHUNK", 64)
    pieces = {}
    for kind, places in text_quality.features(text, text.encode().split()):
        pieces.setdefault(kind, []).extend(places.tolist())
    assert [sorted(p) for p in pieces.values()] == whole


def test_held_out_quality(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold("doc_id", 5) == 0
    model = text_quality.train_on(docs, labels.filter(~held_out))
    judged = text_quality.judge_quality(docs, model).filter("not base_failed").join(labels.filter(held_out), "doc_id")
    right, n, guess, true = judged.agg(F.count_if(F.col("kept") == (F.col("quality") == 1)), F.count("*"),
                                       F.avg("probability"), F.avg("quality")).first()
    assert right >= 0.98 * n and abs(guess - true) < 0.03


@pytest.mark.parametrize("table", ["documents", "labels"])
def test_quality_of_empty_tables(spark, documents, table):
    docs = documents("one two three") if table == "labels" else documents("x").limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert text_quality.judge_quality(docs, text_quality.train_on(docs, labels)).count() == docs.count()
