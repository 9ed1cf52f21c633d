"""Exact search for the vectors with the highest inner products, by two cover trees.

Queries and candidates are both indexed in cover trees: a node's centre covers its members
within a radius, and its children do so within half of it. The inner product of any query
with any candidate below two nodes can't exceed a bound from the centres and radii. Where
even that bound falls short of the worst kth score among the node's queries, the pair of
nodes is skipped with all that lies below.

Trees are built over blocks of bounded size. The queries first meet one block of candidates.
The kth scores found there go along to the other blocks, which are pruned by them from the
start. The best of each meeting are ranked again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import read_table, settle

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
#: Members of a node that isn't split further. Queries are few and lie far apart, so their
#: groups must be smaller to stay narrow.
LEAF = 32
QUERY_LEAF = 4
#: Rows handled at once while a node is covered by children or children meet other nodes.
STEP = 128


class CoverTree:
    """Nodes by number, the root first; the children of a node have consecutive numbers."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.vectors = vectors
        self.members: list[np.ndarray] = []
        self.children: list[range] = []
        centres, radii = [], []

        def add(centre: int, rows: np.ndarray) -> None:
            centres.append(centre)
            self.members.append(rows)
            radii.append(float(np.linalg.norm(vectors[rows] - vectors[centre], axis=1).max()) if len(rows) > 1 else 0.0)

        add(0, np.arange(len(vectors)))
        for node, rows in enumerate(self.members):  # grows while it is read
            first = len(self.members)
            if len(rows) > leaf and radii[node]:
                for centre, group in self._cover(centres[node], rows, radii[node] / 2):
                    add(centre, group)
            self.children.append(range(first, len(self.members)))
        self.points, self.radii = vectors[centres], np.array(radii)
        self.norms = np.linalg.norm(self.points, axis=1)
        self.inner = np.array([len(c) > 0 for c in self.children])
        self.sizes = np.array([len(m) for m in self.members])
        self.large = [[c for c in children if len(self.members[c]) > 1] for children in self.children]

    def _cover(self, centre: int, rows: np.ndarray, reach: float) -> Iterator[tuple[int, np.ndarray]]:
        """Split rows into groups, each within ``reach`` of a row of its own."""
        moved = self.vectors[rows] - self.vectors[centre]
        squares = (moved ** 2).sum(axis=1)
        left = np.arange(len(rows))

        def gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return squares[a][:, None] + squares[b] - 2 * moved[a] @ moved[b].T

        while len(left):
            head = left[:STEP]
            far, free, chosen = gaps(head, head) > reach ** 2, np.ones(len(head), bool), []
            for i in range(len(head)):
                if free[i]:
                    chosen.append(i)
                    free &= far[i]
            distances = gaps(left, head[chosen])
            nearest = distances.argmin(axis=1)
            near = distances[np.arange(len(left)), nearest] <= reach ** 2
            nearest[chosen], near[chosen] = np.arange(len(chosen)), True
            covered = np.flatnonzero(near)
            covered = covered[np.argsort(nearest[covered], kind="stable")]
            groups = np.split(covered, np.searchsorted(nearest[covered], np.arange(1, len(chosen))))
            yield from ((rows[head[c]], rows[left[g]]) for c, g in zip(chosen, groups, strict=True))
            left = left[~near]


class Search:
    """The ``k`` best candidates of each query, found by descending both trees together.

    ``own`` has each query's place among the candidates, or -1. Of equal scores the first place
    wins. ``floors`` are scores that a candidate must reach. ``found`` lists places, ``compared``
    counts the inner products computed, those of node centres included.
    """

    def __init__(self, queries: np.ndarray, own: np.ndarray, floors: np.ndarray, vectors: np.ndarray, tree: CoverTree, k: int):
        # Products of whole numbers are exact in floating point up to 2^53.
        largest = max(1.0, np.abs(queries).max(initial=0)) * max(1.0, np.abs(vectors).max(initial=0))
        self.exact = object if largest * max(1, vectors.shape[1]) >= 2.0 ** 53 else np.float64
        self.queries, self.own, self.vectors, self.k = queries, own, vectors, k
        self.scores = [np.empty(0, self.exact)] * len(queries)
        self.found = [np.empty(0, np.int64)] * len(queries)
        self.worst = floors.copy() if self.exact is np.float64 else np.full(len(queries), -np.inf)
        self.compared = 0
        self.groups, self.tree = CoverTree(queries.astype(np.float64), QUERY_LEAF), tree
        for group, parts in enumerate(self.groups.children):
            if not parts and self.exact is np.float64:
                self._raise_floors(group)
        root = np.array([0])
        self._descend(0, root, self._bounds(root, root)[0])

    def _bounds(self, groups: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """For each pair of nodes a score that no inner product between their members exceeds."""
        radii, norms = self.groups.radii[groups][:, None], self.groups.norms[groups][:, None]
        self.compared += len(groups) * len(nodes)
        exact = self.groups.points[groups] @ self.tree.points[nodes].T
        reach = norms * self.tree.radii[nodes] + radii * (self.tree.norms[nodes] + self.tree.radii[nodes])
        return exact + reach + 1e-9 * (norms * self.tree.norms[nodes] + reach) + 1e-6

    def _raise_floors(self, group: int) -> None:
        """Learn from a few promising candidates which scores the best ones reach at least."""
        queries, node = self.groups.members[group], 0
        if self.worst[queries].min() > -np.inf:
            return
        while len(large := np.array([c for c in self.tree.large[node] if self.tree.sizes[c] > self.k], int)):
            node = large[self._bounds(np.array([group]), large)[0].argmax()]
        places = self.tree.members[node][:max(LEAF, self.k + 1)]
        if len(places) > self.k:
            self.compared += len(queries) * len(places)
            products = self.groups.vectors[queries] @ self.tree.vectors[places].T
            products[places == self.own[queries][:, None]] = -np.inf
            self.worst[queries] = np.maximum(self.worst[queries], np.partition(products, -self.k)[:, -self.k])

    def _descend(self, group: int, nodes: np.ndarray, bounds: np.ndarray) -> None:
        """Search for a group of queries below some nodes of the candidates' tree."""
        queries, parts = self.groups.members[group], self.groups.children[group]
        while True:
            near = bounds >= self.worst[queries].min()
            nodes, bounds = nodes[near], bounds[near]
            inner = self.tree.inner[nodes]
            if parts and (not inner.any() or self.groups.radii[group] > self.tree.radii[nodes].max()):
                for first in range(parts.start, parts.stop, STEP):
                    some = np.arange(first, min(first + STEP, parts.stop))
                    for part, own in zip(some, self._bounds(some, nodes), strict=True):
                        self._descend(part, nodes, own)
                return
            if not inner.any():
                break
            nodes = np.concatenate([nodes[~inner], *(self.tree.children[n] for n in nodes[inner])]).astype(np.int64)
            bounds = self._bounds(np.array([group]), nodes)[0]
        # The most promising leaves come first, so the others can mostly be skipped.
        order, rows = np.argsort(-bounds), LEAF
        while len(order) and bounds[order[0]] >= self.worst[queries].min():
            some = np.searchsorted(self.tree.sizes[nodes[order]].cumsum(), rows) + 1
            self._compare(queries, np.concatenate([self.tree.members[n] for n in nodes[order[:some]]]))
            order, rows = order[some:], 2 * rows

    def _compare(self, queries: np.ndarray, places: np.ndarray) -> None:
        self.compared += len(queries) * len(places)
        products = self.queries[queries].astype(self.exact) @ self.vectors[places].astype(self.exact).T
        for query, scores in zip(queries.tolist(), products, strict=True):
            usable = (scores >= self.worst[query]) & (places != self.own[query])
            scores = np.concatenate([self.scores[query], scores[usable]])
            found = np.concatenate([self.found[query], places[usable]])
            if len(scores) > self.k:
                order = np.lexsort((found, -scores)) if self.exact is np.float64 else \
                    np.array(sorted(range(len(found)), key=lambda i: (-scores[i], found[i])))
                scores, found = scores[order[:self.k]], found[order[:self.k]]
            self.scores[query], self.found[query] = scores, found
            if len(scores) == self.k and self.exact is np.float64:
                self.worst[query] = max(self.worst[query], scores.min())


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of one length in blocks of about ``size`` rows, numbered below ``blocks``."""
    counts = vectors.groupBy("length").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    entry = F.struct("vec_id", "row", "floor", "vector")
    return (vectors.join(F.broadcast(counts), "length")
            .groupBy("length", "blocks", F.pmod(F.xxhash64("row", F.lit(size)), "blocks").cast("int").alias("block"))
            .agg(F.sort_array(F.collect_list(entry)).alias("all"))
            .select("length", "blocks", "block", F.col("all.vec_id").alias("ids"), F.col("all.row").alias("rows"),
                    F.col("all.floor").alias("floors"), F.flatten("all.vector").alias("values")))


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of each meeting of a block of queries with a block of candidates."""
    known, tree = None, None
    for batch in batches:
        for i in range(batch.num_rows):
            q_ids, q_rows, floors, q, ids, rows, v = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in (
                "query_ids", "query_rows", "floors", "query_values", "ids", "rows", "values"))
            queries, vectors = q.reshape(len(q_ids), -1), v.reshape(len(ids), -1)
            if known is None or not np.array_equal(known, rows):  # a block's meetings mostly come in a row
                known, tree = rows.copy(), CoverTree(vectors.astype(np.float64))
            places = dict(zip(rows.tolist(), range(len(rows)), strict=True))
            own = np.array([places.get(r, -1) for r in q_rows.tolist()])
            result = Search(queries, own, floors, vectors, tree, k)
            sizes, found = [len(f) for f in result.found], np.concatenate(result.found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(q_rows, sizes)), pa.array(np.repeat(q_ids, sizes)), pa.array(ids[found]),
                 pa.array([int(s) for own in result.scores for s in own], pa.int64())],
                ["query_row", "query_id", "vec_id", "score"])


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows with a null in
    either take no part. All rows but the query's own are candidates if their vectors are as
    long. Rows that share an id are told apart: each is a query, and a candidate for the other.
    Equal scores rank by ``vec_id``. Scores beyond 64 bits raise an error. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    vectors = settle(vectors.select("vec_id", "vector", F.size("vector").alias("length"), is_query.alias("is_query"),
                                    F.monotonically_increasing_id().alias("row"), F.lit(float("-inf")).alias("floor"))
                     .dropna(subset=["vec_id", "vector"]))
    candidates = _blocks(vectors, CANDIDATES_PER_BLOCK).drop("floors")
    queries = vectors.filter("is_query")

    def meet(queries: DataFrame, blocks: Column) -> DataFrame:
        """Send every block of queries to these blocks of candidates of the same length."""
        asking = _blocks(queries, QUERIES_PER_BLOCK).select(
            "length", F.col("ids").alias("query_ids"), F.col("rows").alias("query_rows"), "floors",
            F.col("values").alias("query_values"))
        meetings = (asking.join(F.broadcast(candidates.select("length", "blocks").distinct()), "length")
                    .withColumn("block", F.explode(blocks)).drop("blocks")
                    .join(candidates.drop("blocks"), ["length", "block"]))
        return meetings.drop("length", "block").mapInArrow(
            lambda batches: _search(batches, k), "query_row long, query_id long, vec_id long, score long")

    first = settle(meet(queries, F.array(F.lit(0))))
    floors = (first.groupBy("query_row").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("floor"))
              .filter(F.col("n") == k).select(F.col("query_row").alias("row"), "floor"))
    informed = queries.drop("floor").join(floors, "row", "left").fillna(float("-inf"), ["floor"])
    others = meet(informed, F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b > 0))

    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(others)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_inner_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the best 5 matches of every fiftieth one."""
    embeddings = read_table(spark, folder, "embeddings")
    parts = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(usable, F.transform(parts, lambda x: F.floor(256 * x)))
    return top_inner_products(embeddings.select(F.col("vec_id").cast("long"), whole.alias("vector")),
                              F.col("vec_id") % 50 == 0)
