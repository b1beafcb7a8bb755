"""Nearest vectors by inner product with vantage-point trees per shard.

Vectors are dealt into shards; each task builds a tree over one shard and answers a
block of queries.  One extra coordinate makes all vectors equally long, so the largest
inner product is the smallest Euclidean distance and the triangle inequality prunes.
The pruning radius is multiplied by a factor: at one the search is exact, below one it
skips more.  Equal vectors are searched as one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.shared import prepare_workers, saved

#: Vectors in a shard, queries in a block, vectors in a leaf.
SHARD_ROWS, QUERY_ROWS, LEAF = 8192, 4096, 256
#: Vectors so many times longer than a shard's median would blur the distances of all others.
LONG = 100


@dataclass
class Node:
    """A vantage point with the radius that halves the others, or a leaf of rows."""

    rows: np.ndarray
    point: int = -1
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Split rows at the median distance from the point furthest from the first one."""
    if len(rows) <= LEAF:
        return Node(rows)
    start = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
    point = int(rows[start.argmax()])
    distance = np.linalg.norm(points[rows] - points[point], axis=1)
    radius = float(np.median(distance))
    near = distance <= radius
    if near.all():
        return Node(rows)
    return Node(rows, point, radius, build_tree(points, rows[near]), build_tree(points, rows[~near]))


class Search:
    """The ``k`` rows of one shard with the largest inner products, for a block of queries.

    Of equal products the earlier row wins.  ``length`` is that of all lifted points.
    """

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.vectors, self.queries, self.k, self.factor = vectors, queries, k, factor
        self.rows = np.full((len(queries), k), -1)
        self.score = np.full((len(queries), k), -np.inf)

    def run(self) -> None:
        """Compare very long vectors one by one, and find the others through a tree."""
        size = np.linalg.norm(self.vectors, axis=1)
        usual = size <= LONG * np.median(size)
        self.compare(np.flatnonzero(~usual), np.arange(len(self.queries)))
        self.length = size[usual].max()
        extra = np.sqrt(np.maximum(self.length**2 - np.where(usual, size, 0) ** 2, 0))
        self.points = np.column_stack([self.vectors, extra])
        scaled = self.queries / np.abs(self.queries).max(1, keepdims=True)
        self.unit = np.linalg.norm(scaled, axis=1) * np.abs(self.queries).max(1)
        lifted = scaled / np.linalg.norm(scaled, axis=1, keepdims=True) * self.length
        self.lifted = np.column_stack([lifted, np.zeros(len(lifted))])
        self.visit(build_tree(self.points, np.flatnonzero(usual)), np.arange(len(self.queries)))

    def compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Put the active queries' best rows together with these ones."""
        if not len(rows):
            return
        score = np.concatenate([self.score[active], self.queries[active] @ self.vectors[rows].T], 1)
        every = np.concatenate([self.rows[active], np.tile(rows, (len(active), 1))], 1)
        least = -np.partition(-score, self.k - 1, axis=1)[:, self.k - 1 : self.k]
        chosen = score >= least
        tied = np.flatnonzero(chosen.sum(1) > self.k)  # more rows than places reach the last score
        order = np.lexsort((every[tied], -score[tied]), axis=1)[:, : self.k]
        chosen[tied] = False
        chosen[tied[:, None], order] = True
        self.score[active] = score[chosen].reshape(-1, self.k)
        self.rows[active] = every[chosen].reshape(-1, self.k)

    def reach(self, active: np.ndarray) -> np.ndarray:
        """Distance within which a point can still match the last of the best scores."""
        cosine = self.score[active].min(1) / self.unit[active] / self.length
        return self.length * (self.factor * np.sqrt(np.maximum(2 - 2 * cosine, 0)) + 1e-6)

    def visit(self, node: Node, active: np.ndarray) -> None:
        """Nearer side first; the other side only where the ball around the query reaches it."""
        if not len(active):
            return
        if node.inner is None:
            self.compare(node.rows, active)
            return
        away = np.linalg.norm(self.lifted[active] - self.points[node.point], axis=1) - node.radius
        inside = away <= 0
        for side, first, second in ((inside, node.inner, node.outer), (~inside, node.outer, node.inner)):
            self.visit(first, active[side])
            self.visit(second, active[side][np.abs(away[side]) <= self.reach(active[side])])


def _usable(vector: Column) -> Column:
    """Not null, not all zero, and without null, infinite or not-a-number components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def nearest_by_inner_product(
    vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries.  A row
    isn't its own neighbour, ties go to the smaller id, and with fewer than ``k`` others
    all are returned.  Vectors that are null, zero or hold null or non-finite components
    take no part.  Rows repeated in id are each a candidate.  Vectors of different length
    are an error.  An empty table gives no rows.
    """
    prepare_workers(vectors)
    doubles = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), doubles.alias("embedding"), is_query.alias("asks"))
    rows = saved(rows.filter(_usable(F.col("embedding"))), "vectors")
    # only the k + 1 smallest ids of equal vectors can be among any query's k nearest
    same = Window.partitionBy("embedding").orderBy("vec_id")
    ids = rows.select("embedding", "vec_id").withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1)
    distinct = saved(ids.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    count, shortest, longest = distinct.select(F.count("*"), F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have between {shortest} and {longest} components; all need the same number")
    queries = rows.filter("asks").select("vec_id", "embedding")
    shards, blocks = -(-count // shard_rows) or 1, -(-queries.count() // QUERY_ROWS) or 1
    place = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = distinct.select("ids", "embedding", place("ids", shards).alias("shard"), each(blocks).alias("block"))
    right = queries.select("vec_id", "embedding", place("vec_id", blocks).alias("block"), each(shards).alias("shard"))

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if held.empty or asked.empty:
            return pd.DataFrame({n: pd.Series(dtype="float64" if n == "score" else "int64") for n in names})
        held = held.iloc[np.argsort([ids[0] for ids in held["ids"]])]
        x, q = np.stack(held["embedding"]), np.stack(asked["embedding"])
        finder = Search(x, q, min(k + 1, len(x)), factor)
        finder.run()
        asks, rank = np.nonzero(finder.rows >= 0)
        hits = finder.rows[asks, rank]
        score = np.einsum("ij,ij->i", q[asks], x[hits])
        groups = held["ids"].to_numpy()[hits]
        sizes = np.fromiter(map(len, groups), int, len(groups))
        found = pd.DataFrame(
            {
                "query_id": np.repeat(asked["vec_id"].to_numpy()[asks], sizes),
                "vec_id": np.concatenate(groups),
                "score": np.repeat(score, sizes),
            }
        )
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    found = (
        left.groupBy("shard", "block")
        .cogroup(right.groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
