"""Approximate nearest neighbours by counting collisions on random lines.

Every vector is projected onto a few random lines, and each line keeps its
vectors in order. Around a query, windows on all lines grow step by step, like
rehashing with ever wider buckets. A vector that falls into enough windows is
compared exactly; a query is done when its nearest are closer than the windows
reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.common import read_table, stored
from ebbflow.session import ship_with_tasks

#: Random lines, and the share of them on which a near vector must collide.
LINES, THRESHOLD = 48, 0.5
#: Growth of the windows from one step to the next.
GROWTH = 1.3
#: Vectors per block, about.
BLOCK = 8192


class SortedLines:
    """Projections of a block's vectors, in order on each line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
        placed = vectors @ self.lines
        self.order = np.argsort(placed, axis=0, kind="stable").T.copy()
        self.places = np.sort(placed, axis=0).T.copy()
        self.first_reach = max(float(placed.std(axis=0).mean()) / 8, 1e-12)
        # Single-precision copies sort out candidates before exact distances are taken.
        self.rough = vectors.astype(np.float32)
        self.squares = np.square(self.rough).sum(axis=1)
        self.some = vectors[::max(1, len(vectors) // 256)]

    def closest(self, places: np.ndarray, query: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The exact ``k`` nearest among the vectors at ``places``."""
        if len(places) > k:
            rough = self.squares[places] - 2 * (self.rough[places] @ query.astype(np.float32))
            room = 1e-4 * float(self.squares[places].max() + np.square(query).sum())
            places = places[rough <= np.partition(rough, k - 1)[k - 1] + room]
        far = np.sqrt(np.square(self.vectors[places] - query).sum(axis=1))
        order = np.lexsort((self.ids[places], far))[:k]
        return [(float(far[i]), int(self.ids[places[i]])) for i in order]

    def nearest(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The ``k`` nearest found: (distance, id), nearest first.

        A vector within the current reach is missed only if chance sets it far
        away on over half of the lines. Windows start a little below the distance
        of the nearest of a few vectors. If fewer than ``k`` are near, they grow
        until they hold the whole block.
        """
        at = query @ self.lines
        low = np.array([np.searchsorted(p, x) for p, x in zip(self.places, at)])
        known = float(np.sqrt(np.square(self.some - query).sum(axis=1).min()))
        high, reach = low.copy(), max(self.first_reach, 0.8 * known)
        hits = np.zeros(len(self.ids), dtype=np.int64)
        checked = self.ids == own_id
        best: list[tuple[float, int]] = []
        while True:
            fallen = []
            for line in range(LINES):
                places, order = self.places[line], self.order[line]
                start, end = np.searchsorted(places, (at[line] - reach, at[line] + reach))
                start, end = min(start, low[line]), max(end, high[line])
                fallen += [order[start:low[line]], order[high[line]:end]]
                low[line], high[line] = start, end
            hits += np.bincount(np.concatenate(fallen), minlength=len(hits))
            new = np.flatnonzero((hits >= THRESHOLD * LINES) & ~checked)
            if len(new):
                checked[new] = True
                best = sorted(best + self.closest(new, query, k))[:k]
            if (len(best) == k and best[-1][0] <= reach) or (high - low).min() == len(self.ids):
                return best
            reach *= GROWTH


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10, seed: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and Euclidean ``distance``.

    Both tables have ``vec_id`` and ``embedding``; a query does not find its own
    id. Vectors that are null, zero or not finite take no part, and only vectors
    of equal length are compared. Equal distances go to the smaller id; rows
    with a null id are left out. A row stored twice counts once, as query and as
    neighbour; an empty table gives an empty table. Vectors lie in blocks of about ``BLOCK``; every
    block gives each query its ``k`` nearest, of which the nearest stay.
    """
    ship_with_tasks()

    def clean(table: DataFrame) -> DataFrame:
        wide = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        return wide.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).dropDuplicates(
            ["vec_id", "embedding"]).withColumn("size", F.size("embedding"))

    kept = stored(clean(vectors), "vectors")
    blocks = max(1, -(-kept.count() // BLOCK))
    placed = kept.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    asked = clean(queries).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(data: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(data) and len(wanted):
            lines = SortedLines(data["vec_id"].to_numpy(), np.stack(data["embedding"]), seed)
            for query_id, query in zip(wanted["vec_id"], wanted["embedding"]):
                rows += [(query_id, vec_id, far) for far, vec_id in lines.nearest(query_id, query, k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "distance"])

    found = placed.groupBy("block", "size").cogroup(asked.groupBy("block", "size")).applyInPandas(
        search, "query_id long, vec_id long, distance double")
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "distance")


def neighbors_of_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of each stored vector whose id divides by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = nearest_vectors(vectors.where(F.col("vec_id") % 100 == 0), vectors)
    return found.withColumnRenamed("distance", "score")
