"""Find the documents that match the words of a query best.

A document's score sums, over the query's terms, the term's weight (rare terms weigh more) times
a share that grows with its occurrences and shrinks with the document's length. Each task groups
its documents by the set of query terms that they hold, a bit mask. A mask's terms bound the
score of all its documents, so masks are evaluated from the highest bound down, until no
remaining one can reach the k best documents found.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import read_table, settle

#: Bytes of query texts looked for in one pass over the documents.
QUERY_BYTES_PER_PASS = 10_000_000
#: (document, term) pairs that a task evaluates at once.
PAIRS_PER_BLOCK = 4_000_000
#: Groups that an item's candidates are ranked in before they meet in one.
RANKING_GROUPS = 64
TERMS_IN_A_WORD = 64

# ASCII letters, lower-cased, digits and all bytes of other characters belong to terms.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in their order; a null text has none."""
    return (text or b"").translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms ``n``, and the counts of those in ``vocabulary`` per document."""
    known = vocabulary.keys()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found, times = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                own = Counter(words)
                shared = own.keys() & known
                n.append(len(words))
                found.append([vocabulary[w] for w in shared])
                times.append([own[w] for w in shared])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "times"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>"))


class Block:
    """Term counts of some documents, filed by term, with the share of each (term, document)."""

    def __init__(self, batches: list[pa.RecordBatch], vocabulary_size: int, texts: int, length: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.ids = table["doc_id"]
        self.without_id = self.ids.is_null().to_numpy()
        self.id_order = self.ids.fill_null(0).to_numpy()
        # Python integers, since the product can exceed 64 bits in a huge corpus.
        lengths = np.array([10 + 90 * n * texts // length for n in table["n"].to_pylist()], np.int64)
        found = table["terms"].combine_chunks()
        at = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
        term = found.flatten().to_numpy()
        times = table["times"].combine_chunks().flatten().to_numpy()
        by_term = np.argsort(term, kind="stable")
        self.rows = at[by_term]
        times = times[by_term]
        self.shares = 1_000_000_000 * times // (1000 * times + 8 * lengths[self.rows])
        self.starts = np.searchsorted(term[by_term], np.arange(vocabulary_size + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold a term, by place in the block, and its share in each."""
        own = slice(self.starts[term], self.starts[term + 1])
        return self.rows[own], self.shares[own]

    def best(self, query: list[tuple[int, int]], k: int, least: int) -> list[tuple[int, bool, int]]:
        """The k best documents with a score of ``least`` or more, as (-score, id is null, id).

        ``query`` lists terms and their weights.
        """
        found = [(weight, *self.postings(term)) for term, weight in query]
        found = [(weight, rows, shares) for weight, rows, shares in found if len(rows)]
        if not found:
            return []
        masks = np.zeros((-(-len(found) // TERMS_IN_A_WORD), len(self.ids)), np.uint64)
        for bit, (_, rows, _) in enumerate(found):
            masks[bit // TERMS_IN_A_WORD, rows] |= np.uint64(1 << bit % TERMS_IN_A_WORD)
        docs = np.flatnonzero(masks.any(axis=0))
        masks, group = _distinct(masks[:, docs])
        limits = np.zeros(masks.shape[1], np.int64)
        for bit, (weight, _, shares) in enumerate(found):
            held = masks[bit // TERMS_IN_A_WORD] >> np.uint64(bit % TERMS_IN_A_WORD) & np.uint64(1)
            limits += held.astype(np.int64) * (weight * int(shares.max()))
        order = np.argsort(-limits, kind="stable")
        limits = limits[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        place = place[group]
        kept: list[tuple[int, bool, int]] = []
        start, step = 0, k
        while start < len(order) and limits[start] >= least:
            chosen = docs[(place >= start) & (place < start + step)]
            scores = _scores(chosen, found)
            top = np.lexsort((self.id_order[chosen], self.without_id[chosen], -scores))[:k]
            kept = sorted(kept + [(-int(scores[i]), bool(self.without_id[d]), int(self.id_order[d]))
                                  for i, d in zip(top, chosen[top], strict=True) if scores[i] >= least])[:k]
            if len(kept) == k:
                least = -kept[-1][0]
            start, step = start + step, 4 * step
        return kept


def _distinct(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns, and which of them each column is."""
    _, first, group = np.unique(masks[0], return_index=True, return_inverse=True)
    for word in masks[1:]:
        _, more = np.unique(word, return_inverse=True)
        _, first, group = np.unique(group * len(word) + more, return_index=True, return_inverse=True)
    return masks[:, first], group


def _scores(docs: np.ndarray, found: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    scores = np.zeros(len(docs), np.int64)
    for weight, rows, shares in found:
        place = np.minimum(np.searchsorted(rows, docs), len(rows) - 1)
        scores += np.where(rows[place] == docs, weight * shares[place], 0)
    return scores


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Batches joined until they hold enough pairs to be worth a pass over all queries."""
    block, pairs = [], 0
    for batch in batches:
        block.append(batch)
        pairs += len(batch["terms"].flatten()) + len(batch)
        if pairs >= PAIRS_PER_BLOCK:
            yield block
            block, pairs = [], 0
    if block:
        yield block


def _rank_pass(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k best documents of each task for each of a bounded number of items."""
    queries: dict[int | None, set[bytes]] = {}
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).collect():
        queries.setdefault(row.item_id, set()).update(terms(row.text))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    counted = settle(count_terms(docs, vocabulary))
    texts, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = {t: math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for t, n in holding.items()}
    weighted = {item: [(vocabulary[t], weights[vocabulary[t]]) for t in sorted(own) if vocabulary[t] in weights]
                for item, own in queries.items()}
    size = len(vocabulary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int | None, list[tuple[int, bool, int]]] = {item: [] for item in weighted}
        for block in map(lambda b: Block(b, size, texts, max(1, length)), _blocks(batches)):
            for item, query in weighted.items():
                least = -best[item][-1][0] if len(best[item]) == k else 1
                best[item] = sorted(best[item] + block.best(query, k, least))[:k]
        rows = [(item, None if no_id else doc, -score) for item, own in best.items() for score, no_id, doc in own]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest scores above 0 for each item, all if there are fewer.

    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Equal scores rank by ascending id,
    a null id last. Each row of ``docs`` counts as a document, repeated ones too. Rows of
    ``items`` that share an id, or have none, are one item with the terms of all. Null texts have
    no terms; items without terms and items that no document matches have no rows. Other columns
    are ignored.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // QUERY_BYTES_PER_PASS))
    own_pass = F.pmod(F.xxhash64(F.col("item_id").cast("long")), F.lit(passes))
    found = functools.reduce(DataFrame.union, [_rank_pass(docs, items.filter(own_pass == p), k) for p in range(passes)])

    def first_k(rows: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    # Every task sends k rows per item, so first rank them in several groups.
    grouped = found.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(RANKING_GROUPS)))
    return first_k(first_k(grouped, "item_id", "group"), "item_id").select("item_id", "rank", "doc_id", "score")


def rank_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best of all ``documents`` for each item of ``benchmark``."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
