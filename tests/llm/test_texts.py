"""Personal data, URLs, licenses, languages, toxicity and the pipeline on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from starloom.llm import language, licenses, pii, toxicity, urls

LUHN = "4111111111111111"  # a card number made up for tests


def _plain(kind, text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
                "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for m in re.finditer(patterns[kind], text):
        digits = re.sub("[^0-9]", "", m[0])
        luhn = sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits)))
        if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
            yield kind, *m.span()


def test_certain_spans_equal_plain_patterns():
    rng = random.Random(6)
    pool = [*"0123456789012..@@+- ()ab_%é\n", LUHN, "a@b.c", "1.2.3.4", "+1 (988) 555-2485"]
    for _ in range(5000):
        text = "".join(rng.choices(pool, k=rng.randint(0, 20)))
        found = [s[:3] for s in pii.find_spans(text) if s.kind in pii.CERTAIN]
        assert found == [s for kind in pii.CERTAIN for s in _plain(kind, text)]


@pytest.mark.parametrize("text, masked", [
    # Made-up account numbers with valid checks, followed by other capitals or a second number.
    ("IBAN ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", "IBAN <iban> BIC CAIXESBB"),
    ("IBAN NO93 8601 1117 947 DE89370400440532013000 OK", "IBAN <iban> <iban> OK"),
    ("IBAN DE89 3704 0044 0532 0130 00 ok", "IBAN <iban> ok"), ("IBAN DE88 3704 0044 0532 0130 00", None),
    ("call (555) 123-4567 now", "call <national_phone> now"), ("part (555) 123-4567", None),
    ("mail é@a.b x.y@a.b", "mail é@a.b <email>"), ("", None)])
def test_context_and_checksums_decide(text, masked):
    assert pii.mask(text) == (text if masked is None else masked)


def test_personal_data_keeps_rows_and_columns(documents):
    docs = documents(None, "a@b.c", "a@b.c")
    assert pii.mask_personal_data(docs).select("doc_id", "text", "score").collect() == [
        (r.doc_id, r.text and "<email>", "clash") for r in docs.collect()]
    assert sorted(len(r.found) for r in pii.find_personal_data(docs).collect()) == [0, 1, 1]


@pytest.mark.parametrize("url, expected", [
    (None, ("", "", None, "allow")), ("com/", ("", "", None, "allow")),
    ("HTTP://WWW.Example.COM/en/a?b#c", ("www.example.com", "/en/a", "www.example.com/en/", "allow")),
    ("http://m.example.com/en/", ("m.example.com", "/en/", "example.com/en/", "block")),
    ("http://m.example.com/EN/", ("m.example.com", "/EN/", "com/", "allow")),
    ("http://a.net/es/x", ("a.net", "/es/x", "net/es/", "block")), ("http://anet/es/", ("anet", "/es/", None, "allow")),
    ("http://com?x=/", ("com", "", None, "allow")), ("http://a.org/casino/1", ("a.org", "/casino/1", None, "block")),
    ("http://a.org/wiki/casino", ("a.org", "/wiki/casino", None, "allow")), ("http://a.org/casinos", ("a.org", "/casinos", None, "allow"))])
def test_urls(spark, url, expected):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "y")], "page_id long, url string, host string")
    assert [tuple(r)[1:] for r in urls.filter_urls(pages).collect()] == [expected] * 2


def test_licenses(documents):
    texts = [None, "", "ALL rights-reserved. all rights reserved", "under the GNU General Public License, version 3",
             "Licensed under CC BY-NC 4.0.", "License of the Apache tribe", "cc; by é cc"]
    found = {r.doc_id: tuple(r)[1:7] for r in licenses.find_licenses(documents(*texts)).collect()}
    assert found == {
        0: (0, 0, None, None, "", ""), 1: (0, 0, None, None, "", ""), 2: (6, 2, 0, 3, "reserved", "reserved"),
        3: (8, 1, 3, 3, "gpl", "gpl,gpl-3.0"), 4: (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0"),
        5: (5, 0, None, None, "", ""), 6: (4, 1, 0, 0, "cc-by", "cc-by")}


def test_license_identifiers(documents):
    expected = {
        "// SPDX-License-Identifier: MIT": ("mit", 1.0), "# SPDX-License-Identifier: Apache-2.0": ("apache-2.0", 1.0),
        "SPDX-License-Identifier: MPL-2.0 */": ("mpl-2.0", 1.0), "SPDX-License-Identifier: ISC": ("isc", 1.0),
        "SPDX-License-Identifier: GPL-2.0-or-later": ("gpl-2.0", 1.0), "SPDX-License-Identifier: Rare-7": ("spdx", 1.0),
        "Licensed under Apache 2.0.": ("apache-2.0", 0.9), "Licensed under MIT": ("mit", 0.9),
        "Released under the BSD-3-Clause": ("bsd-3-clause", 0.9), "licensed under MPL v2": ("mpl-2.0", 0.9)}
    found = {r.doc_id: (r.labels, r.score) for r in licenses.find_licenses(documents(*expected)).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def _prose(syllables, rng, n=40):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_languages(documents):
    rng = random.Random(1)
    syllables = {"aa": ["ba", "lo", "ti"], "bb": ["ösch", "ung", "kei"]}
    model = language.LanguageModel([(_prose(s, rng), x) for x, s in syllables.items() for _ in range(20)])
    texts = [None, "", "12 — 3", *(_prose(s, rng, 5) for s in syllables.values()), "中"]
    found = {r.doc_id: r for r in language.identify_languages(documents(*texts), model).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["und"] * 3 + ["aa", "bb"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[5].lang_pred in syllables
    untrained = language.identify_languages(documents("abc"), language.LanguageModel([]))
    assert [r.lang_pred for r in untrained.collect()] == ["und"]


def test_code_lengths_are_a_probability():
    model = language.LanguageModel([("abracadabra", "x"), ("banana", "y")])
    letters = [bytes([b]) for b in range(256) if model.classes[b] < model.symbols - 1] + [b"\xff"]
    for before in (b"", b"ab", b"zz"):
        total = sum(2 ** -(model.code_lengths(before + c) - model.code_lengths(before)) for c in letters)
        assert (total <= 1 + 1e-4).all()


def test_toxicity_reaches_unseen_misspellings(documents):
    rng = random.Random(2)
    clean = [(_prose(["ba", "lo", "ti", "re"], rng), 0) for _ in range(80)]
    bad = [(f"{_prose(['ba', 'lo', 'ti', 're'], rng)} zwoxxel{rng.choice(['s', 'ed', 'ing'])}", 1) for _ in range(80)]
    model = toxicity.ToxicityModel(clean + bad)
    docs = documents(None, "", "balo tire", "balo zwoxxelisch tire")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score("text", model).alias("s")).collect()}
    assert [scores[i] >= 0.5 for i in range(4)] == [False, False, False, True]
    assert toxicity.ToxicityModel(clean).score("zwoxxels") < 1e-9


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rows = [(None, "alone without an id"), (None, "twice without any id"), (None, "twice without any id"),
            (None, "once with an id"), (5, "once with an id"), (4, "once with an id"),
            (7, "copies that share their id"), (7, "copies that share their id"), (7, "another text of that id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [rows[0], rows[1], rows[5], rows[6], rows[8]], key=str)


@pytest.mark.parametrize("rows", ["all", "none"])
def test_pipeline_stages(spark, data_dir, rows):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(200 if rows == "all" else 0)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        assert name == "packing" or kept.columns == docs.columns
        assert name in ("personal_data", "packing") or 0.9 * docs.count() <= kept.count() <= docs.count()
        docs = kept if name != "packing" else docs


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.identify_languages_job(spark, folder).filter("held_out and lang_pred <> 'und'").join(docs, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_toxicity_job(spark, folder).filter("held_out").join(labels, "doc_id")
    toxic, clean = scored.filter("toxic = 1"), scored.filter("toxic = 0")
    assert toxic.filter("predicted = 1").count() >= 0.85 * toxic.count()
    assert clean.filter("predicted = 1").count() <= 0.02 * clean.count()
