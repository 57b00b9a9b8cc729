"""Exact per-group order statistics without sorting a whole group in one task.

A large group's values are cut into ``BUCKETS`` ranges at approximate
quantiles taken from a mergeable sketch. Exact counts per range locate the
range holding each wanted rank, and that range is cut again, for a few
levels, until it is small enough to sort or holds a single value. A group
holding a large share of all rows is thus read by many tasks, and only a
small slice of it is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbflow.session import work_root

BUCKETS = 128
SKETCH_ACCURACY = 10_000
#: Groups up to this many values are ranked by one sort per group.
SMALL_GROUP = 50_000


def values_at_ranks(values: DataFrame, group_cols: list[str], ranks: DataFrame,
                    small_group: int = SMALL_GROUP) -> DataFrame:
    """The value at each wanted 1-based rank of its group, in ascending order.

    ``values`` carries the group columns and a double ``v`` (no nulls);
    ``ranks`` the group columns, a ``tag`` naming the rank and the long ``r``.
    Returns the group columns, ``tag`` and ``value``. Groups of at most
    ``SMALL_GROUP`` values are sorted whole; larger ones go through range
    buckets so that only the slices holding the wanted ranks are sorted."""
    sizes = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    sized = values.join(sizes, group_cols, "inner")
    small = sized.where(F.col("_n") <= small_group).drop("_n")
    large = sized.where(F.col("_n") > small_group).drop("_n")
    order = Window.partitionBy(*group_cols).orderBy("v")
    direct = (small.withColumn("r", F.row_number().over(order))
              .join(ranks, [*group_cols, "r"], "inner")
              .select(*group_cols, "tag", F.col("v").alias("value")))
    if sizes.where(F.col("_n") > small_group).limit(1).count() == 0:
        return direct
    return direct.unionByName(_bucketed_values_at_ranks(large, group_cols, ranks, small_group))


MAX_LEVELS = 3


def _sorted_pick(values: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """Sort each segment whole and read the wanted local ranks."""
    order = Window.partitionBy(*keys).orderBy("v")
    ranked = (values.join(wanted.select(*keys).distinct(), keys, "left_semi")
              .withColumn("r", F.row_number().over(order)))
    return wanted.join(ranked, [*keys, "r"], "inner").select(*keys, "tag", F.col("v").alias("value"))


def _bucketed_values_at_ranks(values: DataFrame, group_cols: list[str], ranks: DataFrame,
                              small_group: int = SMALL_GROUP) -> DataFrame:
    """Narrow each wanted rank to ever smaller value ranges of its group.

    At each level a segment (initially the whole group) is cut at
    approximate quantiles from a mergeable sketch, exact counts per range
    locate the range holding each wanted rank, and only that range moves to
    the next level, as a new segment with the rank made local. A segment is
    answered when it is small enough to sort, or holds one distinct value."""
    keys = [*group_cols, "_seg"]
    probs = [i / BUCKETS for i in range(1, BUCKETS)]
    work_root(values.sparkSession)
    vals = values.withColumn("_seg", F.lit(0).cast("long"))
    want = ranks.withColumn("_seg", F.lit(0).cast("long"))
    answered = []
    for level in range(MAX_LEVELS + 1):
        # Each level starts from written segments, so plans stay shallow.
        vals, want = vals.checkpoint(), want.checkpoint()
        stats = vals.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"), F.min("v").alias("_min"), F.max("v").alias("_max"))
        want = want.join(stats, keys, "inner")
        constant = want.where(F.col("_min") == F.col("_max"))
        answered.append(constant.select(*keys, "tag", F.col("_min").alias("value")))
        open_ = want.where(F.col("_min") != F.col("_max"))
        last = level == MAX_LEVELS
        small = open_ if last else open_.where(F.col("_n") <= small_group)
        answered.append(_sorted_pick(vals, keys, small.select(*keys, "tag", "r")))
        if last:
            break
        want = open_.where(F.col("_n") > small_group).select(*keys, "tag", "r")
        live = want.select(*keys).distinct()
        vals = vals.join(live, keys, "left_semi")
        cuts = vals.groupBy(*keys).agg(F.percentile_approx("v", probs, SKETCH_ACCURACY)
                                       .alias("cuts"))
        keyed = vals.join(cuts, keys, "inner").select(
            *keys, "v", F.size(F.filter("cuts", lambda c: c < F.col("v"))).alias("b"))
        counts = keyed.groupBy(*keys, "b").agg(F.count(F.lit(1)).alias("cnt"))
        running = Window.partitionBy(*keys).orderBy("b").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        spans = counts.select(*keys, "b", "cnt",
                              (F.sum("cnt").over(running) - F.col("cnt")).alias("before"))
        nxt = F.col("_seg") * BUCKETS + F.col("b")
        want = (want.join(spans, keys, "inner")
                .where((F.col("r") > F.col("before"))
                       & (F.col("r") <= F.col("before") + F.col("cnt")))
                .select(*group_cols, nxt.alias("_seg"), "tag",
                        (F.col("r") - F.col("before")).alias("r")))
        vals = keyed.select(*group_cols, nxt.alias("_seg"), "v").join(
            want.select(*keys).distinct(), keys, "left_semi")
    out = answered[0]
    for part in answered[1:]:
        out = out.unionByName(part)
    return out.select(*group_cols, "tag", "value")


def _pivot_tags(df: DataFrame, base: DataFrame, group_cols: list[str], tags: list[str]) -> DataFrame:
    agg = df.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("tag") == t, F.col("value"))).alias(t) for t in tags])
    return base.join(agg, group_cols, "left")


def nearest_rank(values: DataFrame, group_cols: list[str], percents: dict[str, float],
                 counts: DataFrame | None = None, small_group: int = SMALL_GROUP) -> DataFrame:
    """Per group: ``n`` and, for each named percent p, the value at rank
    ``ceil(p / 100 * n)`` clamped to 1..n; 0 for a group without values.

    ``counts`` may list groups (with ``n``) to report even when they have no
    values; by default the groups of ``values``."""
    if counts is None:
        counts = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    ranks = None
    for tag, p in percents.items():
        r = F.greatest(F.lit(1), F.least(n, F.ceil(F.lit(p / 100.0) * n))).cast("long")
        part = counts.where(n > 0).select(*group_cols, F.lit(tag).alias("tag"), r.alias("r"))
        ranks = part if ranks is None else ranks.unionByName(part)
    got = values_at_ranks(values, group_cols, ranks, small_group)
    out = _pivot_tags(got, counts, group_cols, list(percents))
    return out.select(*group_cols, "n",
                      *[F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in percents])


def interpolated(values: DataFrame, group_cols: list[str], quantiles: dict[str, float],
                 counts: DataFrame | None = None, small_group: int = SMALL_GROUP) -> DataFrame:
    """Per group: ``n`` and, for each named q, linear interpolation at
    position ``(n - 1) * q`` between the neighbouring sorted values; null for
    a group without values."""
    if counts is None:
        counts = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    ranks = None
    for tag, q in quantiles.items():
        pos = (n - 1).cast("double") * F.lit(float(q))
        lo = (F.floor(pos) + 1).cast("long")
        hi = (F.ceil(pos) + 1).cast("long")
        part = counts.where(n > 0).select(
            *group_cols, F.explode(F.array(
                F.struct(F.lit(f"{tag}__lo").alias("tag"), lo.alias("r")),
                F.struct(F.lit(f"{tag}__hi").alias("tag"), hi.alias("r")))).alias("t"))
        part = part.select(*group_cols, "t.tag", "t.r")
        ranks = part if ranks is None else ranks.unionByName(part)
    got = values_at_ranks(values, group_cols, ranks, small_group)
    tags = [f"{t}__{s}" for t in quantiles for s in ("lo", "hi")]
    out = _pivot_tags(got, counts, group_cols, tags)
    cols: list[Column] = []
    for tag, q in quantiles.items():
        pos = (n - 1).cast("double") * F.lit(float(q))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{tag}__lo"), F.col(f"{tag}__hi")
        cols.append(F.when(n > 0, lo + (hi - lo) * frac).alias(tag))
    return out.select(*group_cols, "n", *cols)
