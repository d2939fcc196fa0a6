"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

Inner nodes split their vectors at the median distance to a vantage point. A search skips the
far side of a node if the triangle inequality rules out anything nearer there. Dividing the
search radius by ``relax`` skips more; 1 keeps the search exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotledger.llm.text import read_table

NEAREST = 10
#: Vectors for each tree, at most about so many; few vectors still get ``SHARDS`` trees.
SHARD_ROWS, SHARDS = 100_000, 16
#: Vectors that are compared one by one.
LEAF = 64
#: Queries searched together.
QUERY_ROWS = 2_048
#: What the search radius is divided by; 1: exact.
RELAX = 1.0


class VantageTree:
    """A tree over the rows of ``vectors``; ids break ties between equal distances."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        # The row farthest from an arbitrary one lies at the rim, where distances differ most.
        first = self._distance(self.vectors[rows[0]][None], rows)[0]
        point = int(rows[first.argmax()])
        distance = self._distance(self.vectors[point][None], rows)[0]
        middle = float(np.median(distance))
        near = distance < middle
        if not near.any() or near.all():
            return rows
        return point, middle, self._node(rows[near]), self._node(rows[~near])

    def _distance(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        found = np.empty((len(queries), len(rows)))
        points = self.vectors[rows]
        for i, query in enumerate(queries):
            gap = points - query
            found[i] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
        return found

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers (-1: none) and distances of the ``k`` nearest of each query, itself left out."""
        best = np.full((len(queries), k), np.inf)
        rows_found = np.full((len(queries), k), len(self.ids))

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                distance = self._distance(queries[active], node)
                distance[query_ids[active][:, None] == self.ids[node][None]] = np.inf
                every = np.concatenate((best[active], distance), axis=1)
                which = np.concatenate((rows_found[active], np.broadcast_to(node, distance.shape)), axis=1)
                order = np.lexsort((which, every), axis=1)[:, :k]
                best[active] = np.take_along_axis(every, order, 1)
                rows_found[active] = np.take_along_axis(which, order, 1)
                return
            point, middle, near, far = node
            distance = self._distance(queries[active], np.array([point]))[:, 0]
            inside = distance < middle
            for side, first, second in ((inside, near, far), (~inside, far, near)):
                group, gap = active[side], np.abs(distance[side] - middle)
                visit(first, group)
                visit(second, group[gap <= best[group, -1] / relax + 1e-9])

        visit(self.root, np.arange(len(queries)))
        return np.where(np.isfinite(best), rows_found, -1), best


def usable(vector: Column) -> Column:
    """Whether a vector is there, has no null, infinite or undefined component, and isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, relax: float = RELAX,
            shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``: both ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score`` with the Euclidean distance as score; ties go to
    the smaller id. Vectors are dealt over shards; each shard's tree is built in one task,
    which then reads the queries in blocks. Rows that aren't ``usable`` or have no id take no
    part, nor do vectors whose length differs from the query's. Of rows that repeat an id each
    is found for itself.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    queries = queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"])
    shards = max(SHARDS, -(-vectors.count() // shard_rows))
    size = F.size("embedding").alias("size")
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), size,
                           F.lit(0).alias("asks"), "vec_id", "embedding")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), size,
                           F.lit(1).alias("asks"), "vec_id", "embedding")

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, tree, waiting = None, [], None, []

        def answer() -> pd.DataFrame:
            ids = np.array([w[0] for w in waiting])
            rows, distance = tree.search(ids, np.stack([w[1] for w in waiting]), k, relax)
            waiting.clear()
            q, place = np.nonzero(rows >= 0)
            return pd.DataFrame({"query_id": ids[q], "vec_id": tree.ids[rows[q, place]], "score": distance[q, place]})

        for batch in batches:
            for shard, length, asks, vec_id, vector in batch.itertuples(index=False):
                if (shard, length) != key:
                    if waiting:
                        yield answer()
                    key, held, tree = (shard, length), [], None
                if not asks:
                    held.append((vec_id, vector))
                elif held or tree:
                    if tree is None:
                        tree = VantageTree(np.array([h[0] for h in held]), np.stack([h[1] for h in held]))
                        held = []
                    waiting.append((vec_id, vector))
                    if len(waiting) == QUERY_ROWS:
                        yield answer()
        if waiting:
            yield answer()

    found = (dealt.unionByName(asked).repartition(shards, "shard")
             .sortWithinPartitions("shard", "size", "asks", "vec_id")
             .mapInPandas(searched, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every hundredth embedding among all others."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest(embeddings, embeddings.where(F.col("vec_id") % 100 == 0))
