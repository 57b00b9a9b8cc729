"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import stored


def to_least_neighbor(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Moves edges to the least node next to ``node``.

    With ``both_ways`` a node's larger neighbours are moved, else its smaller
    ones and the node itself. Either keeps every component connected.
    """
    seen = edges
    if both_ways:
        seen = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = seen.groupBy("node").agg(F.min("other").alias("least"))
    moved = seen.join(least.withColumn("least", F.least("node", "least")), "node")
    if both_ways:
        return moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = least.select("node", F.col("least").alias("other"))
    return moved.where("other > least").select(
        F.col("other").alias("node"), F.col("least").alias("other")).unionByName(own)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node connected with it.

    ``edges`` has ``node`` and ``other`` in any order; loops are left out.
    Nodes without an edge have no row. Alternately large and small neighbours are
    moved to the least one until every edge ends at its component; each turn is
    written to the shared folder.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    current = stored(edges.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "edges")
    before = state(current)
    while before[0]:
        current = stored(to_least_neighbor(to_least_neighbor(current, True), False).distinct(), "edges")
        if (after := state(current)) == before:
            break
        before = after
    found = current.select("node", F.col("other").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
