"""Token ids, the token store and sequence packing against the tokenizer library itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import packing, token_store
from starloom.llm.tokens import TextIds, default_tokenizer

TEXTS = [None, "", " \n", "Plain words, repeated words.", "Élan Straße ΣΑΣ İ ½ 中文 é", "a<|endoftext|>b", "x " * 9000,
         "Plain words, repeated words."]


@pytest.fixture(scope="module")
def encode():
    library = Tokenizer.from_file(default_tokenizer())
    return lambda text: np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4")


def test_ids_equal_the_library_on_odd_texts(encode):
    ids, rng = TextIds(default_tokenizer()), random.Random(5)
    letters = [*"aAbB'stLLdİΣßÉǅª²½٣ \n\t\x1c\x85\xa0\xad.,-_<|>1234中😀\x00", "<|endoftext|>", "'re", "é"]
    for _ in range(5000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 9)))
        assert ids.encode(text) == encode(text).tobytes()


def test_store_returns_what_was_written(spark, documents, encode, tmp_path):
    docs = documents(*TEXTS, ids=[7, 3, None, 11, 5, 2, 13, 11])
    token_store.write_store(docs, str(tmp_path / "store"), default_tokenizer())
    rows = sorted(token_store.read_store(spark, str(tmp_path / "store")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 2, 3, 5, 7, 11, 11, 13]
    start = 0
    texts = {3: "", 7: None, 2: TEXTS[5], 5: TEXTS[4], 11: TEXTS[3], 13: TEXTS[6], None: TEXTS[2]}
    for row in rows:
        expected = np.append(encode(texts[row.doc_id]), 1).astype("<u4")
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(expected), expected.tobytes())
        start += len(expected)
    assert [r.doc_id for r in token_store.read_store(spark, str(tmp_path / "store"), [5]).collect()] == [5]


def test_empty_store(spark, documents, tmp_path):
    token_store.write_store(documents("x").limit(0), str(tmp_path / "store"), default_tokenizer())
    assert token_store.read_store(spark, str(tmp_path / "store")).count() == 0


def test_best_fit_prefers_the_fullest_bin_that_fits():
    bins, offsets, fill = packing.best_fit(np.array([7, 6, 4, 3]), 10)
    assert (bins.tolist(), offsets.tolist(), fill) == ([0, 1, 1, 0], [0, 0, 6, 7], [10, 10])


def test_every_piece_has_its_own_place(documents, encode):
    placed = packing.pack_documents(documents(*TEXTS), default_tokenizer(), capacity=64).toPandas()
    for doc_id, own in placed.sort_values("piece").groupby("doc_id"):
        ids = np.append(encode(TEXTS[doc_id]), 1).astype("<u4")
        assert own.start.tolist() == list(range(0, len(ids), 64))
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + 64].tobytes()) for a in own.start]
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 64
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 64) + 1


def test_packing_nothing(documents):
    assert packing.pack_documents(documents("x").limit(0), default_tokenizer()).count() == 0


def test_pieces_that_do_not_combine_stay_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 100)
    tasks, pack_once = [], packing._pack_partitions

    def counted(items, capacity):
        tasks.append(items.rdd.getNumPartitions())
        return pack_once(items, capacity)

    monkeypatch.setattr(packing, "_pack_partitions", counted)
    pieces = spark.range(0, 1000, 1, 16).selectExpr("id", "cast(51 + id % 9 as long) as length")
    placed = packing.pack(pieces, 100).collect()
    assert len(placed) == len({r.sequence_id for r in placed}) == 1000 and {r.offset for r in placed} == {0}
    assert tasks == [16, 10]
