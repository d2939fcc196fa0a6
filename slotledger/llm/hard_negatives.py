"""Hard negatives: rows of other labels that score a little less than an anchor's true neighbours.

Scores are inner products. A threshold join finds them: an inverted index over the dimensions
leaves out the first dimensions of every vector for as long as their norm can't lift any score to
the threshold. Scores are summed up dimension by dimension, and rows whose remaining norm can't
reach the threshold are dropped on the way. The threshold starts high and is lowered for those
anchors whose windows haven't filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotledger.session import checkpoint_dir

POSITIVES, NEGATIVES = 5, 3
#: A negative scores from ``LEAST`` to ``MOST`` percent of the positive.
LEAST, MOST = 50, 95
#: Components are multiplied by this and rounded down, so that scores are exact whole numbers.
SCALE = 256
#: Vectors in each index, at most about so many; few vectors still get ``SHARDS`` indexes.
SHARD_ROWS, SHARDS = 100_000, 16
#: Anchors joined together, and dimensions added up between two prunings.
ANCHOR_ROWS, STEP = 64, 16
#: How far thresholds come down in each pass, as shares of the way from a window's top to its bottom.
PASSES = (0.125, 0.5, 1.0)


class NormIndex:
    """Whole-number vectors, indexed by dimension; weak dimensions come first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        energy = (vectors.astype(np.float64) ** 2).sum(axis=0)
        self.dimensions = np.argsort(energy, kind="stable")
        self.vectors = vectors[order][:, self.dimensions]
        self.edges = np.append(np.arange(0, vectors.shape[1], STEP), vectors.shape[1])
        self.before = self._norms(self.vectors)
        self.largest = float(self.before[:, -1].max(initial=0))

    def _norms(self, vectors: np.ndarray) -> np.ndarray:
        """The norm of each vector's dimensions before every edge, a little too large."""
        squares = np.zeros((len(vectors), vectors.shape[1] + 1))
        np.cumsum(vectors.astype(np.float64) ** 2, axis=1, out=squares[:, 1:])
        return np.sqrt(squares[:, self.edges]) * (1 + 1e-9)

    def above(self, queries: np.ndarray, thresholds: np.ndarray, labels: np.ndarray, same: np.ndarray,
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs that score at least the query's threshold: query, row and score.

        Queries marked ``same`` meet rows of their own label, the others meet rows of other labels.
        """
        queries = queries[:, self.dimensions]
        before = self._norms(queries)
        # Floats add whole numbers exactly up to 2**53.
        exact = np.float64 if before[:, -1].max() * self.largest < 2**53 else np.int64
        queries = queries.astype(exact)
        least = (thresholds / np.maximum(before[:, -1], 1e-300)).min()
        rows = np.flatnonzero(self.before[:, -1] >= least)
        # A row enters the index at the first edge before which its norm can't reach the lowest threshold.
        enters = np.maximum((self.before[rows] < least).sum(axis=1) - 1, 0)
        order = np.argsort(enters, kind="stable")
        rows, enters = rows[order], enters[order]
        scores = np.zeros((len(queries), len(rows)), exact)
        for k, (a, b) in enumerate(zip(self.edges[:-1], self.edges[1:]), 1):
            listed = np.searchsorted(enters, k, side="left")
            scores[:, :listed] += queries[:, a:b] @ self.vectors[rows[:listed], a:b].T.astype(exact)
            # What dimensions outside the index and those still to come can add at most.
            most = self._rest(before, k)[:, enters] * self._rest(self.before[rows], k)[np.arange(len(rows)), enters]
            alive = (scores + most >= thresholds[:, None] - 1).any(axis=0)
            if not alive.all():
                rows, enters, scores = rows[alive], enters[alive], scores[:, alive]
        for k, (a, b) in enumerate(zip(self.edges[:-1], self.edges[1:])):
            late = np.searchsorted(enters, k, side="right")
            scores[:, late:] += queries[:, a:b] @ self.vectors[rows[late:], a:b].T.astype(exact)
        met = (self.labels[rows][None] == labels[:, None]) == same[:, None]
        query, place = np.nonzero(met & (scores >= thresholds[:, None]))
        return query, rows[place], scores[query, place].astype(np.int64)

    @staticmethod
    def _rest(before: np.ndarray, edge: int) -> np.ndarray:
        """The norm left outside the dimensions between each edge and ``edge``, a little too large."""
        squares = before**2
        summed = np.maximum(squares[:, edge:edge + 1] - squares, 0)
        return np.sqrt(np.maximum(squares[:, -1:] * (1 + 1e-6) - summed, 0))


def _fill(index: NormIndex, asks: list[tuple], k: int) -> pd.DataFrame:
    """The ``k`` best rows of the index in every window of every ask.

    An ask is an id, a label, a vector, whether rows of the same label are wanted, and the lowest
    and highest score of each window.
    """
    found = [pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []}, dtype="int64")]
    ids, labels, vectors, same, lows, highs = zip(*asks)
    ids, labels, vectors, same = np.array(ids), np.array(labels), np.stack(vectors), np.array(same)
    reach = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)) * index.largest * (1 + 1e-9) + 1
    open_windows = [(i, w, max(low, -reach[i]), min(high, reach[i]))
                    for i in range(len(asks)) for w, (low, high) in enumerate(zip(lows[i], highs[i])) if low <= high]
    for share in PASSES:
        if not open_windows:
            break
        of, window, low, high = map(np.array, zip(*open_windows))
        floor = low if share == 1 else high - (high - low) * share
        asked, place = np.unique(of, return_inverse=True)
        thresholds = np.full(len(asked), np.inf)
        np.minimum.at(thresholds, place, floor)
        query, row, score = index.above(vectors[asked], thresholds, labels[asked], same[asked])
        wanted = index.ids[row] != ids[asked[query]]
        query, row, score = query[wanted], row[wanted], score[wanted]
        order = np.lexsort((index.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        bounds = np.searchsorted(query, np.arange(len(asked) + 1))
        left = []
        for at, item in enumerate(open_windows):
            a, b = bounds[place[at]], bounds[place[at] + 1]
            # Scores fall within an ask, so a window is a run of them.
            first = a + np.searchsorted(-score[a:b], -item[3])
            last = a + np.searchsorted(-score[a:b], -item[2], side="right")
            if last - first < k and share < 1:
                left.append(item)
            else:
                best = slice(first, min(last, first + k))
                found.append(pd.DataFrame({"anchor_id": ids[item[0]], "window": item[1], "vec_id": index.ids[row[best]], "score": score[best]}))
        open_windows = left
    return pd.concat(found, ignore_index=True)


def best_in_windows(vectors: DataFrame, asks: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` highest scores in every window: ``anchor_id, window, rank, vec_id, score``.

    ``vectors`` has ``vec_id, label, vector`` with whole numbers; ``asks`` has the same and
    ``same`` (rows of the anchor's own label, or of others), ``lows`` and ``highs``. Vectors are
    dealt over indexes; each is built in one task, which reads the asks in blocks.
    """
    shards = max(SHARDS, -(-vectors.count() // shard_rows))
    size = F.size("vector").alias("size")
    none = F.array().cast("array<double>")
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), size, F.lit(0).alias("asks"),
                           "vec_id", "label", "vector", F.lit(False).alias("same"), none.alias("lows"), none.alias("highs"))
    asked = asks.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), size, F.lit(1).alias("asks"),
                        "vec_id", "label", "vector", "same", "lows", "highs")

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, index, waiting = None, [], None, []
        for batch in batches:
            for shard, length, is_ask, *row in batch.itertuples(index=False):
                if (shard, length) != key:
                    if waiting:
                        yield _fill(index, waiting, k)
                    key, held, index, waiting = (shard, length), [], None, []
                if not is_ask:
                    held.append(row[:3])
                elif held or index:
                    if index is None:
                        ids, labels, numbers = zip(*held)
                        index, held = NormIndex(np.array(ids), np.array(labels), np.stack(numbers)), []
                    waiting.append(tuple(row))
                    if len(waiting) == ANCHOR_ROWS:
                        yield _fill(index, waiting, k)
                        waiting = []
        if waiting:
            yield _fill(index, waiting, k)

    found = (dealt.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "size", "asks", "vec_id")
             .mapInPandas(joined, "anchor_id long, window int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or any component isn't a finite number."""
    values = vector.cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST, scale: int = SCALE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score in the positive's window.

    Both tables have ``vec_id, embedding, label``. An anchor's positives are its ``positives``
    highest-scoring other rows of the same label, and a negative scores from ``least`` to ``most``
    percent of the positive; ties go to the smaller id. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Rows without an id, a label or a vector of
    finite numbers take no part, nor do rows whose length differs from the anchor's. Of rows that
    repeat an id each can be found, never by an anchor of that id; of repeated anchors one asks.
    A positive that scores below 0 has an empty window.
    """
    checkpoint_dir(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "label", whole_numbers(F.col("embedding"), scale).alias("vector")).where(
            "vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")

    rows, asks = usable(vectors), usable(anchors).dropDuplicates(["vec_id"])
    ends = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    near = best_in_windows(rows, asks.select("*", F.lit(True).alias("same"), ends[0].alias("lows"), ends[1].alias("highs")),
                           positives, shard_rows).select("anchor_id", "rank", "vec_id", "score").checkpoint()
    # The windows of an anchor in the order of its positives, so that a window's number is the positive's rank.
    score = F.transform("near", lambda p: p["score"])
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near"))
    bounded = asks.join(windows, "vec_id").select(
        "vec_id", "label", "vector", F.lit(False).alias("same"),
        F.transform(score, lambda s: F.ceil(s * least / 100).cast("double")).alias("lows"),
        F.transform(score, lambda s: F.floor(s * most / 100).cast("double")).alias("highs"))
    found = best_in_windows(rows, bounded, negatives, shard_rows).select(
        "anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    ranked = near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(ranked, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
