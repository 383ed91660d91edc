"""Approximate nearest neighbours by inner product.

A hierarchical k-means tree is fitted on a bounded sample; every vector is
filed under the leaf it descends to. A query visits leaves best first: a
priority queue holds the nodes seen so far by their distance to the query. The
number of leaves to visit is widened until, for a set of calibration queries,
the recall against an exact search over all vectors reaches the target. A query
whose leaves hold too few vectors goes on until it has enough.

A query visits its leaves in rounds, nearest ones first. The scores of one round
are a lower bound for the next, in which a leaf returns only vectors that can
still be among the nearest. So the number of vectors that leave the search
depends on the number of queries, not on how many leaves they visit.

Inner products become distances by one more coordinate that gives all vectors
the same length. Leaves are searched as joined blocks of queries and vectors;
a crowded leaf is split into blocks of bounded size, so many equal vectors do
not meet in one task."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import materialize

FIT_VECTORS = 20_000        # sample on which the tree is fitted
CALIBRATION_QUERIES = 64    # queries that are also searched exactly
BRANCHES = 8
ROUNDS = 3                  # of leaf visits
GROWTH = 6                  # each round visits so many times the leaves of all before it
BLOCK = 8192                # most vectors, or queries, that one block holds


def as_matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long vectors as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles). Vectors that are NULL, empty, zero or
    hold NULL, NaN or infinity are left out, and so are NULL ids. Of rows that
    share an id the smallest vector stays."""
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .where(F.col("vec_id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)) \
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))


class Tree:
    """Centroids of all nodes; node 0 is the root."""

    def __init__(self, sample: np.ndarray, radius: float, leaf_size: int, seed: int = 7):
        self.radius, self.children = radius, []
        centroids, rng = [], np.random.default_rng(seed)
        sample = self.lengthened(sample)

        def add(rows: np.ndarray) -> int:
            node = len(centroids)
            centroids.append(sample[rows].mean(axis=0) if len(rows) else np.zeros(sample.shape[1]))
            self.children.append([])
            if len(rows) > leaf_size:
                nearest = self._split(sample[rows], rng)
                parts = [rows[nearest == k] for k in range(BRANCHES)]
                if sum(len(p) > 0 for p in parts) > 1:
                    self.children[node] = [add(p) for p in parts if len(p)]
            return node

        add(np.arange(len(sample)))
        self.centroids = np.array(centroids)
        self.leaf_of = np.cumsum([not c for c in self.children]) - 1

    def lengthened(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.radius ** 2 - (x * x).sum(axis=1), 0))
        return np.column_stack([x, rest])

    @staticmethod
    def _split(x: np.ndarray, rng) -> np.ndarray:
        centers = x[rng.choice(len(x), BRANCHES, replace=len(x) < BRANCHES)]
        for _ in range(12):
            nearest = ((centers * centers).sum(axis=1) - 2 * x @ centers.T).argmin(axis=1)
            for k in range(BRANCHES):
                if (nearest == k).any():
                    centers[k] = x[nearest == k].mean(axis=0)
        return ((centers * centers).sum(axis=1) - 2 * x @ centers.T).argmin(axis=1)

    def _distances(self, x: np.ndarray) -> np.ndarray:
        return (self.centroids * self.centroids).sum(axis=1) - 2 * x @ self.centroids.T

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed."""
        out = np.zeros(len(x), np.int32)
        for start in range(0, len(x), 1024):
            far = self._distances(self.lengthened(x[start:start + 1024]))
            for i, row in enumerate(far):
                node = 0
                while self.children[node]:
                    node = min(self.children[node], key=row.__getitem__)
                out[start + i] = self.leaf_of[node]
        return out

    def visits(self, queries: np.ndarray, wanted: int, sizes: np.ndarray | None = None, least: int = 0) -> list[list[int]]:
        """For each query its first ``wanted`` leaves, best bin first, and more
        while these hold fewer than ``least`` vectors by the leaf ``sizes``."""
        out = []
        for start in range(0, len(queries), 1024):
            block = queries[start:start + 1024]
            for row in self._distances(np.column_stack([block, np.zeros(len(block))])):
                queue, found, held = [(row[0], 0)], [], 0
                while queue and (len(found) < wanted or held < least):
                    _, node = heapq.heappop(queue)
                    if self.children[node]:
                        for child in self.children[node]:
                            heapq.heappush(queue, (row[child], child))
                    else:
                        found.append(int(self.leaf_of[node]))
                        held += sizes[found[-1]] if least else 0
                out.append(found)
        return out


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int, bounds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query with the vectors of one
    block, but for the query's own id, as far as they reach the query's bound.
    Scores are summed in one fixed order, so equal vectors tie exactly."""
    found = []
    for start in range(0, len(queries), 256):
        rough = queries[start:start + 256] @ vectors.T
        for i, row in enumerate(rough):
            own = query_ids[start + i]
            row[ids == own] = -np.inf
            if len(row) > k:
                edge = np.partition(row, len(row) - k)[len(row) - k]
                near = np.flatnonzero(row >= edge - 1e-9 * max(1.0, abs(edge) if np.isfinite(edge) else 1.0))
            else:
                near = np.arange(len(row))
            near = near[ids[near] != own]
            scores = (vectors[near] * queries[start + i]).sum(axis=1)
            order = np.lexsort((ids[near], -scores))[:k]
            if bounds is not None:
                order = order[scores[order] >= bounds[start + i]]
            found.append((np.full(len(order), own), ids[near][order], scores[order]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(part) for part in zip(*found))


RESULT = "query_id bigint, vec_id bigint, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def exact_neighbours(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Exact search for a bounded set of queries, sent to every task."""
    shared = vectors.sparkSession.sparkContext.broadcast((query_ids, queries))

    def search(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in best_of_block(
                    *shared.value, batch.column(0).to_numpy(), as_matrix(batch.column(1)), k)],
                    names=["query_id", "vec_id", "score"])

    return _ranked(vectors.select("vec_id", "vector").mapInArrow(search, RESULT), k)


def search_neighbours(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.97,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every vector whose ``vec_id`` meets
    the condition ``is_query``: ``query_id``, ``rank`` (from 1), ``vec_id``,
    ``score``. Ties go to the smaller id; with fewer candidates than ``k`` all
    are returned. Vectors must have one length (an error otherwise). See
    :func:`usable_vectors` for rows that take no part."""
    spark = vectors.sparkSession
    usable = materialize(usable_vectors(vectors, id_col, vector_col), "vectors")
    n, radius, least, most = usable.agg(
        F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))),
        F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if least != most:
        raise ValueError(f"vectors have between {least} and {most} components")

    def sample(rows: DataFrame, wanted: int, total: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
        chance = F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)
        taken = rows.where(chance < wanted / max(total, 1)).toArrow().sort_by("vec_id")
        return taken["vec_id"].to_numpy(), as_matrix(taken["vector"])

    _, points = sample(usable, FIT_VECTORS, n, 1)
    leaves = max(1, round(n ** (1 / 3)))  # leaves grow with the table too
    tree = Tree(points, radius, max(2, len(points) // leaves))
    shared = spark.sparkContext.broadcast(tree)

    def file_under_leaves(batches):
        for batch in batches:
            leaf = shared.value.leaves(as_matrix(batch.column(1))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], names=["vec_id", "vector", "leaf"])

    filed = materialize(usable.select("vec_id", "vector").mapInArrow(
        file_under_leaves, "vec_id bigint, vector array<double>, leaf int"), "filed-vectors")
    queries = filed.where(is_query).select("vec_id", "vector")
    n_queries = queries.count()
    if not n_queries:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    visits = _calibrated_visits(filed, tree, sample(queries, CALIBRATION_QUERIES, n_queries, 2), k, recall)
    # One number for each leaf.
    sizes = np.zeros(int(tree.leaf_of[-1]) + 1, np.int64)
    for row in filed.groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]

    # Ends of the rounds but the last, which takes all further leaves.
    ends = [-(-visits // GROWTH ** r) for r in range(ROUNDS - 1, 0, -1)]

    def to_leaves(batches):
        for batch in batches:
            if batch.num_rows:
                found = shared.value.visits(as_matrix(batch.column(1)), visits, sizes, k + 1)
                row = np.repeat(np.arange(batch.num_rows), [len(f) for f in found])
                turn = np.searchsorted(ends, np.concatenate([np.arange(len(f)) for f in found]), side="right")
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row)) for c in batch.columns), pa.array(np.concatenate(found), pa.int32()),
                     pa.array(turn, pa.int32())], names=["vec_id", "vector", "leaf", "round"])

    asked = materialize(queries.mapInArrow(to_leaves, "vec_id bigint, vector array<double>, leaf int, round int"), "visits")
    found = None
    for turn in range(ROUNDS):
        now = asked.where(F.col("round") == turn).drop("round")
        if found is None:
            now = now.withColumn("bound", F.lit(float("-inf")))
        else:
            kth = _ranked(found, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
            now = now.join(kth, "vec_id", "left").fillna(float("-inf"), ["bound"])
        more = materialize(_search_leaves(now, filed, k), "found")
        found = more if found is None else found.unionByName(more)
    return _ranked(found, k)


def _search_leaves(asked: DataFrame, filed: DataFrame, k: int) -> DataFrame:
    """Search for each query the vectors of one leaf, for rows ``vec_id``,
    ``vector``, ``leaf``, ``bound``."""
    # One row for each leaf: into how many blocks its vectors and its queries are dealt.
    blocks = F.broadcast(
        filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("v_blocks"))
        .join(asked.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("q_blocks")), "leaf"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one block of its own side, met by every block of the other."""
        number = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int")
        return rows.join(blocks, "leaf").withColumn(f"{own}_block", number) \
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))) \
            .select(*keys, *(c for c in rows.columns if c != "leaf"))

    def search(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if left.num_rows and right.num_rows:
            found = best_of_block(left["vec_id"].to_numpy(), as_matrix(left["vector"]), right["vec_id"].to_numpy(),
                                  as_matrix(right["vector"]), k, left["bound"].to_numpy())
        return pa.table(dict(zip(["query_id", "vec_id", "score"], found)))

    keys = ["leaf", "v_block", "q_block"]
    return dealt(asked, "q", "v").groupBy(*keys).cogroup(dealt(filed, "v", "q").groupBy(*keys)).applyInArrow(search, RESULT)


def _calibrated_visits(filed: DataFrame, tree: Tree, sampled: tuple[np.ndarray, np.ndarray], k: int, recall: float) -> int:
    """The fewest leaf visits that find the wanted share of the exact
    neighbours of the calibration queries."""
    leaves = int(tree.leaf_of[-1]) + 1
    if not len(sampled[0]):
        return leaves
    exact = exact_neighbours(filed, *sampled, k).join(filed.select("vec_id", "leaf"), "vec_id") \
        .select("query_id", "leaf").toArrow()
    order = {int(q): {leaf: at for at, leaf in enumerate(v)}
             for q, v in zip(sampled[0], tree.visits(sampled[1], leaves))}
    needed = np.sort([order[q][leaf] + 1 for q, leaf in zip(exact["query_id"].to_pylist(), exact["leaf"].to_pylist())])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) if len(needed) else leaves
