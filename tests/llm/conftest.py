"""Helpers of the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Makes a ``documents`` table from texts, with ids from 0 and a column that clashes."""
    def make(*texts, ids=None):
        rows = [(i, t, "clash", "extra") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string, hash string").repartition(3)
    return make
