"""Nearest neighbours by inner product, with a vantage-point tree in each shard.

A tree splits a shard's vectors by their distance to a vantage point, again and
again. By the triangle inequality, a subtree whose vectors are all farther from a
query than its k-th neighbour so far is passed over. ``slack`` stretches these
bounds: 1 gives exact results, more prunes earlier and may miss neighbours.
One more coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors of a tree, queries that search it together, and vectors of a leaf.
SHARD, QUERIES, LEAF = 8192, 8192, 128


@dataclass
class VantageTree:
    """``nodes``: start, middle, end and radius of each split, parents first. The
    vantage point of a node is its first vector, then come the nearer half and the
    farther half; ``order`` puts the vectors into this order."""

    order: np.ndarray
    nodes: list[tuple[int, int, int, float]]
    leaves: list[tuple[int, int]]

    @staticmethod
    def build(points: np.ndarray) -> VantageTree:
        order, nodes, leaves, todo = np.arange(len(points)), [], [], [(0, len(points))]
        while todo:
            a, b = todo.pop()
            if b - a <= LEAF:
                leaves.append((a, b))
                continue
            rows = order[a:b]
            away = np.linalg.norm(points[rows[1:]] - points[rows[0]], axis=1)
            rank = np.argsort(away, kind="stable")
            order[a + 1 : b] = rows[1:][rank]
            half = len(rank) // 2
            nodes.append((a, a + 1 + half, b, float(away[rank[half - 1]] + away[rank[half]]) / 2))
            todo += [(a + 1, a + 1 + half), (a + 1 + half, b)]
        return VantageTree(order, nodes, leaves)


class _Best:
    """The k best ids and scores of each query so far, ties to the smaller id. Queries
    have length 1."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, k: int):
        self.queries, self.own, self.k = queries, own, k
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(queries), k), -np.inf)

    def offer(self, who: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        length = np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)
        # Equal vectors tie, however they were multiplied; rounded cosines keep short vectors apart.
        scores = np.round(self.queries[who] @ vectors.T / length, 12) * length
        scores[self.own[who][:, None] == ids] = -np.inf
        better = (scores >= self.scores[who, -1:]).any(axis=1)
        who, scores = who[better], scores[better]
        scores = np.concatenate([self.scores[who], scores], axis=1)
        ids = np.concatenate([self.ids[who], np.broadcast_to(ids, (len(who), len(ids)))], axis=1)
        top = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.ids[who], self.scores[who] = np.take_along_axis(ids, top, 1), np.take_along_axis(scores, top, 1)


def search(tree: VantageTree, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray,
           k: int, slack: float, length: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` vectors with the largest inner products. Every
    query first looks into the leaf it falls in, then into all that its bounds allow.
    ``length`` is that of all vectors with their last coordinate."""
    largest = np.abs(queries).max(axis=1, keepdims=True)  # its square may be too small or large for a float
    queries = queries / largest
    size = np.linalg.norm(queries, axis=1, keepdims=True)
    queries, size = queries / size, size * largest
    best, everyone = _Best(queries, own, k), np.arange(len(queries))
    vectors, ids = vectors[tree.order], ids[tree.order]

    def away(score):  # distance of a query, scaled to the vectors' length, from a vector with this score
        return np.sqrt(np.maximum(0, 2 * length**2 - 2 * score * length))

    bounds = {(0, len(ids)): np.zeros(len(queries))}  # least distance of anything in a subtree
    home = {(0, len(ids)): everyone}
    for a, mid, b, radius in tree.nodes:
        d = away(queries @ vectors[a])
        least, here = bounds.pop((a, b)), home.pop((a, b))
        bounds[a + 1, mid], bounds[mid, b] = np.maximum(least, d - radius), np.maximum(least, radius - d)
        home[a + 1, mid], home[mid, b] = here[d[here] <= radius], here[d[here] > radius]
    for a, b in tree.leaves:
        if len(home[a, b]) and b > a:
            best.offer(home[a, b], vectors[a:b], ids[a:b])
    points = np.array([a for a, *_ in tree.nodes], np.int64)
    for i in range(0, len(points), LEAF):
        best.offer(everyone, vectors[points[i : i + LEAF]], ids[points[i : i + LEAF]])
    for a, b in tree.leaves:
        reach = away(np.where(np.isfinite(best.scores[:, -1]), best.scores[:, -1], -length))
        who = np.flatnonzero(bounds[a, b] * slack <= reach + 1e-6 * length)
        who = np.setdiff1d(who, home[a, b], assume_unique=True)
        if len(who) and b > a:
            best.offer(who, vectors[a:b], ids[a:b])
    return best.ids, best.scores * size


def _matrix(column: pa.Array) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _build(key: tuple, table: pa.Table) -> pa.Table:
    """One row for a shard: its ids, vectors and tree."""
    table = table.sort_by("vec_id")
    points = _matrix(table["vector"])
    longest = table["longest"][0].as_py()
    tree = VantageTree.build(np.column_stack([points, np.sqrt(np.maximum(0, longest - (points * points).sum(axis=1)))]))
    return pa.table({
        "dim": pa.array([key[0].as_py()], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int64()),
        "longest": [longest], "ids": [table["vec_id"].to_numpy().tobytes()], "vectors": [points.tobytes()],
        "order": [tree.order.tobytes()], "nodes": [np.array(tree.nodes, np.float64).tobytes()],
        "leaves": [np.array(tree.leaves, np.int64).tobytes()],
    })


TREE = "dim int, shard long, longest double, ids binary, vectors binary, order binary, nodes binary, leaves binary"


def _search(k: int, slack: float):
    def run(trees: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if trees.num_rows and queries.num_rows:
            row = trees.slice(0, 1).to_pylist()[0]
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            nodes = np.frombuffer(row["nodes"]).reshape(-1, 4)
            tree = VantageTree(np.frombuffer(row["order"], np.int64), [(int(a), int(m), int(b), r) for a, m, b, r in nodes],
                               [tuple(x) for x in np.frombuffer(row["leaves"], np.int64).reshape(-1, 2).tolist()])
            own, points = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
            best, scores = search(tree, vectors, ids, points, own, k, slack, row["longest"] ** 0.5)
            who, rank = np.nonzero(np.isfinite(scores))
            near = best[who, rank]
            found = [own[who], near, np.einsum("ij,ij->i", points[who], vectors[np.searchsorted(ids, near)])]
        return pa.table(found, ["query_id", "vec_id", "score"])
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, dim`` of the vectors that can be compared: not null or zero,
    without null or non-finite components. Of rows with the same id one stays."""
    value = F.col("embedding").cast("array<double>")
    bad: Column = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    ).dropDuplicates(["vec_id"]).withColumn("dim", F.size("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, slack: float = 1.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries(vec_id, embedding)``
    the ``k`` other rows of ``vectors(vec_id, embedding)`` with the largest inner
    products, ties to the smaller ``vec_id``.

    Vectors are compared with those of the same length only; a query without any
    other vector has no rows. Shards and blocks of queries have bounded sizes, and
    each pair of them is one task's work.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    points, asked = usable(vectors).checkpoint(), usable(queries).checkpoint()
    sizes = points.groupBy("dim").agg(
        F.ceil(F.count("*") / SHARD).alias("shards"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("longest"))
    blocks = asked.groupBy("dim").agg(F.ceil(F.count("*") / QUERIES).alias("blocks"))
    plan = sizes.join(blocks, "dim")  # a row for each length of vectors
    trees = (
        points.join(plan, "dim").select("dim", F.pmod(F.xxhash64("vec_id"), "shards").alias("shard"), "longest", "vec_id", "vector")
        .groupBy("dim", "shard").applyInArrow(_build, TREE)
        .join(plan.select("dim", "blocks"), "dim")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    )
    placed = asked.join(plan, "dim").select(
        "dim", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
        F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "vector")
    keys = ["dim", "shard", "block"]
    found = trees.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(
        _search(k, slack), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
