"""Nearest neighbours by largest inner product, with vantage-point trees.

Vectors are dealt into shards of bounded size, and queries into blocks. Each task
builds the tree of one shard and sends a block of queries through it; the best of
all shards are then ranked for each query.

A tree needs distances, so one more component brings all vectors to the same
length. The distance to a query then falls as the inner product rises. A subtree is
skipped if the triangle inequality puts it further away than the neighbours found
so far. ``relax`` divides the distance that is kept safe: at 1 the search is exact,
and above it skips more and may miss some.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAF = 256
FOUND = "query_id long, vec_id long, score double"


class VantageTree:
    """A tree over the rows of a matrix; ``ids`` decide between equal inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self.level = np.column_stack([vectors, rest])
        self.longest = longest
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        centre = self.level[rows[0]]
        away = np.sqrt(((self.level[rows] - centre) ** 2).sum(axis=1))
        radius = float(np.median(away))
        inside = away <= radius
        if inside.all():
            return rows
        return centre, radius, self._node(rows[inside]), self._node(rows[~inside])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``count`` nearest rows of every query; -inf where there are fewer."""
        self.query_ids, self.queries = query_ids, queries
        self.flat = np.column_stack([queries, np.zeros(len(queries))])
        self.reach = (queries**2).sum(axis=1) + self.longest**2
        self.best = np.full((len(queries), count), -np.inf)
        self.best_ids = np.full((len(queries), count), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(queries)), relax)
        return self.best_ids, self.best

    def _visit(self, node, asking: np.ndarray, relax: float) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            for start in range(0, len(node), 4 * LEAF):
                self._compare(node[start : start + 4 * LEAF], asking)
            return
        centre, radius, inside, outside = node
        away = np.sqrt(((self.flat[asking] - centre) ** 2).sum(axis=1)) - radius
        near = away <= 0
        self._visit(inside, asking[near], relax)
        self._visit(outside, asking[~near], relax)
        # A small allowance keeps rounding from hiding equally near rows.
        safe = np.sqrt(np.maximum(self.reach[asking] - 2 * self.best[asking, -1], 0)) / relax + 1e-9
        self._visit(outside, asking[near & (-away <= safe)], relax)
        self._visit(inside, asking[~near & (away <= safe)], relax)

    def _compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        scores = self.queries[asking] @ self.vectors[rows].T
        scores[self.query_ids[asking][:, None] == self.ids[rows][None, :]] = -np.inf
        better = (scores >= self.best[asking, -1:]).any(axis=1)
        asking, scores = asking[better], scores[better]
        ids = np.concatenate([self.best_ids[asking], np.broadcast_to(self.ids[rows], scores.shape)], axis=1)
        scores = np.concatenate([self.best[asking], scores], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.best.shape[1]]
        self.best[asking] = np.take_along_axis(scores, order, axis=1)
        self.best_ids[asking] = np.take_along_axis(ids, order, axis=1)


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, relax: float = 1.5, id_col: str = "vec_id",
            vector_col: str = "embedding", shard_rows: int = 4096, block_rows: int = 4096) -> DataFrame:
    """The ``count`` vectors with the largest inner product with each query, other than the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query has fewer rows if there are fewer candidates. Vectors take no part if they or their id are
    null, if all components are zero, or if one is null or not finite. Only vectors
    of the same number of components are compared. Equal rows count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("width", F.size("vector"))

    rows, asked = usable(vectors), usable(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("square")).first()
    shards, blocks = -(-max(1, sizes["n"]) // shard_rows), -(-max(1, asked.count()) // block_rows)
    longest = float(np.sqrt(sizes["square"] or 0.0))
    dealt = rows.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    sent = asked.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))})

    def search(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = VantageTree(own["id"].to_numpy(), np.stack(own["vector"].to_numpy()), longest)
        ids, scores = tree.search(asking["id"].to_numpy(), np.stack(asking["vector"].to_numpy()), count, relax)
        found = scores > -np.inf
        return pd.DataFrame({"query_id": np.repeat(asking["id"].to_numpy(), found.sum(axis=1)), "vec_id": ids[found], "score": scores[found]})

    keys = ("width", "shard", "block")
    best = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(search, FOUND)
    best = best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.select("query_id", F.expr("row_number() over (partition by query_id order by score desc, vec_id)").alias("rank"),
                       "vec_id", "score").where(F.col("rank") <= count)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth of them."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
