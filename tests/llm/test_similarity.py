"""Near duplicates, leaked benchmark items and nearest vectors against brute force."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import decontamination, neighbours, simhash
from starloom.llm.components import connected_components


def _slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(documents):
    rng = random.Random(3)
    base = [rng.choices("abcdefghijklmnop", k=60) for _ in range(12)]
    texts = [None, "", " \t", "one", "ONE", "É two three"]
    texts += [" ".join(w if rng.random() > 0.01 else "changed" for w in rng.choice(base)) for _ in range(150)]
    found = simhash.near_duplicates(documents(*texts)).collect()
    prints = [_slow_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:  # at most one round per document until nothing changes
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component, strict=True))}
    assert len(set(component)) < len(set(prints))


def test_near_duplicates_of_nothing(documents):
    assert simhash.near_duplicates(documents("x").limit(0)).count() == 0


def test_dense_links_keep_groups_connected():
    rng = np.random.default_rng(1)
    for _ in range(200):
        near = rng.random((8, 9)) < rng.choice([0.1, 0.3, 0.8])
        rows, columns = simhash._neighbours(near)
        kept = np.zeros_like(near)
        kept[rows, columns] = True
        reach = [np.linalg.matrix_power(np.block([[np.eye(8), m], [m.T, np.eye(9)]]), 17) > 0 for m in (near * 1., kept * 1.)]
        assert (reach[0] == reach[1]).all()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(-40, 40)] + [(100, 101), (101, 100), (7, 7), (None, 3), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(found) == {**{i: -40 for i in range(-40, 41)}, 100: 100, 101: 100}


def _slow_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item):
        new = [i + 1]
        for j, y in enumerate(text):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_distance_equals_dynamic_programming():
    rng = random.Random(2)
    for _ in range(1000):
        item, text = (bytes(rng.choices(b"abc", k=rng.randint(a, 15))) for a in (1, 0))
        assert decontamination.distance_within(item, text) == _slow_distance(item, text)


def test_leaks_are_found_and_clean_documents_left_alone(spark, documents):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(12, 50)))) for i in range(60)]
    texts, expected = [None, ""], set()
    for i, item in items:
        edited = [rng.choice(words) if rng.random() < 0.1 else w for w in item.split()]
        edited = " ".join(edited).title().replace(" ", ", ")
        if _slow_distance(b" ".join(decontamination.words(item)), b" ".join(decontamination.words(edited))) <= 0.2 * len(item):
            expected.add((len(texts), i))
            texts.append(" ".join([*rng.choices(words, k=rng.randint(0, 40)), edited, *rng.choices(words, k=30)]))
        texts.append(" ".join(rng.choices(words, k=200)))
    benchmark = spark.createDataFrame([*items, (99, None), (98, "too short")], "item_id long, text string")
    docs = documents(*texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    clean = decontamination.without_leaks(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in found}
    assert clean.columns == docs.columns
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_copies_with_a_typo_in_every_other_word_are_found():
    # The items and their misspelt copies are made up for this test.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=25))) for i in range(200)]

    def misspelt(word):
        at = rng.randrange(len(word))
        return f"{word[:at]}z{word[at + 1:]}"

    for every in (2, 3):
        copies = [" ".join(misspelt(w) if n % every == 0 else w for n, w in enumerate(t.split())) for _, t in items]
        texts = [" ".join([*rng.choices(words, k=31), copy, *rng.choices(words, k=30)]) for copy in copies]
        found = [(row, item) for row, item, _ in decontamination.ItemIndex(items).leaks(texts)]
        assert set(found) <= {(i, i) for i, _ in items} and len(found) >= 0.98 * len(items)


@pytest.mark.parametrize("item", [
    "a b c d e", "who wrote the first novel", "name the largest moon of saturn", "中国的首都是哪里", "日本で一番高い山は何ですか",
    "เมืองหลวงของประเทศไทยคือเมืองอะไร"])
def test_exact_copies_of_short_items_are_found_anywhere(item):
    index = decontamination.ItemIndex([(7, item)])
    space = " " if " " in item else ""
    texts = [f"{'x' * n}{space}{item}{space}{end}" for n in range(12) for end in ("", "yes", "qu'il", "中")]
    assert list(index.leaks(texts)) == [(row, 7, 1.0) for row in range(len(texts))]
    assert not list(index.leaks(["something else entirely", "", None]))


def test_repetitive_texts_take_little_memory():
    index = decontamination.ItemIndex([(1, "0 1 " * 250), (2, "one item of some other words")])
    tracemalloc.start()
    try:
        found = list(index.leaks(["0 1 " * 5000, "1 1 0 0 " * 2500, "ONE item, of some other words"]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [(0, 1, 1), (2, 2, 1)]
    assert peak < 400e6


def test_items_are_looked_for_in_passes(documents, spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_CHARACTERS_PER_PASS", 60)
    items = [f"item number {w} asks for {w} apples and {w} pears" for w in ("seven", "eleven", "forty")]
    benchmark = spark.createDataFrame([*enumerate(items), (None, None)], "item_id long, text string")
    docs = documents(*(f"before {t} after" for t in items), "nothing here", None)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect() if r.similarity == 1}
    assert found == {(0, 0), (1, 1), (2, 2)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {3, 4}


@pytest.mark.parametrize("spread", [3, 300])
def test_top_products_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_BLOCK", 150)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 7)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-300, 300, (6, 5))
    vectors = (centres[rng.integers(0, 6, 500)] + rng.integers(-spread, spread, (500, 5))).tolist()
    vectors[20:40] = [vectors[0]] * 20  # ties
    rows = [*enumerate(vectors), (900, None), (1000, [1, 2])]
    found = neighbours.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"),
                                          F.col("vec_id") % 10 == 0).collect()
    expected = set()
    for q in range(0, 500, 10):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected


def test_rows_that_share_an_id_find_each_other(spark):
    rows = [(0, [3, 0]), (0, [2, 0]), (7, [1, 0]), (7, [1, 0]), (None, [9, 9])]
    vectors = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, vector array<long>, row string")
    found = neighbours.top_inner_products(vectors, F.col("vec_id") == 0, 2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0, 6), (0, 1, 0, 6), (0, 2, 7, 2), (0, 2, 7, 3)]
    assert neighbours.top_inner_products(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_trees_cover_their_members_and_skip_far_ones():
    rng = np.random.default_rng(5)
    vectors = (rng.normal(0, 300, (40, 16))[rng.integers(0, 40, 4000)] + rng.normal(0, 5, (4000, 16))).round()
    vectors[:200] = vectors[0]
    tree = neighbours.CoverTree(vectors)
    for node, children in enumerate(tree.children):
        assert np.linalg.norm(vectors[tree.members[node]] - tree.points[node], axis=1).max() <= tree.radii[node] + 1e-6
        if children:
            assert sorted(np.concatenate([tree.members[c] for c in children])) == sorted(tree.members[node])
            assert tree.radii[children].max() <= tree.radii[node] / 2 + 1e-6
    queries = np.arange(0, 4000, 20)
    found = neighbours.Search(vectors[queries], queries, np.full(200, -np.inf), vectors, tree, 5)
    products = vectors[queries] @ vectors.T
    products[np.arange(200), queries] = -np.inf
    assert [s.tolist() for s in found.scores] == (-np.sort(-products, axis=1)[:, :5]).tolist()
    assert found.compared < 0.2 * products.size
