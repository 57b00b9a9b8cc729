"""Mixing sources to target weights by repeating and sampling documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.common import BLANKS, read_table, stored

#: Weights given to sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Draws tried for each source.
DRAWS = 32


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row per ``source`` with ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``. Sources are ordered by code point,
    null last, and take the weights in turn. Together they get ``share`` times
    all words by weight; none gets over ``most`` times its own, and what it
    leaves is shared among the others. That ends with target = the smaller of
    the cap and weight x level, for one level: sources are filled in the order
    of cap / weight until the rest can take their weights in full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    by_need = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = most * F.col("source_size")
    total = F.sum("source_size").over(Window.partitionBy())
    level = ((share * total - most * F.coalesce(F.sum("source_size").over(full), F.lit(0)))
             / F.sum("_weight").over(rest))
    found = F.max(F.when(F.col("_level") * F.col("_weight") <= cap, F.col("_level"))).over(
        Window.partitionBy())
    return (weighed.withColumn("_level", level).withColumn("_level", found)
            .select("source", "source_size",
                    F.least(cap, F.coalesce(F.col("_level") * F.col("_weight"), cap)).alias("target")))


def copies(rate: Column, seed: Column, *keys: Column) -> Column:
    """floor(rate) copies, and one more with the probability of the fraction,
    drawn from a hash of ``keys`` so that every run draws alike."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, *keys), 11) / F.lit(float(2 ** 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def source_rates(sizes: DataFrame, targets: DataFrame, seed: int, most: float, draws: int = DRAWS) -> DataFrame:
    """``targets`` with each source's ``_rate`` and the ``_seed`` of its draw.

    The words of one draw scatter around the target, by much where a source has few
    documents. So ``draws`` of them are tried at once, and each source keeps the one
    that comes nearest."""
    rate = F.when(F.col("source_size") > 0,
                  F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    rated = targets.withColumn("_rate", rate).withColumnRenamed("source", "_source")
    tried = sizes.join(rated, F.col("source").eqNullSafe(F.col("_source"))).groupBy(*rated.columns).agg(F.array(*[
        F.sum(F.col("size") * copies(F.col("_rate"), F.lit(seed + n), F.col("doc_id"), F.col("size")))
        for n in range(draws)]).alias("_taken"))
    nearest = F.array_min(F.transform("_taken", lambda taken, n: F.struct(
        F.abs(taken - F.col("target")).alias("missed"), (n + seed).alias("seed"))))
    return tried.withColumn("_seed", nearest["seed"]).drop("_taken")


def mix_sources(docs: DataFrame, seed: int = 17, weights: tuple[float, ...] = WEIGHTS,
                share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Every document with the number of times the mix takes it.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source) and
    ``copies`` to the columns of ``docs``, replacing columns of those names. A
    null text has no words; a null source is a source of its own. Rows repeated
    whole are drawn alike. An empty table gives an empty table.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    sizes = stored(sized.select("doc_id", "source", "size"), "sizes")
    rates = stored(source_rates(sizes, source_targets(sizes, weights, share, most), seed, most), "rates")
    return (sized.drop("source_size", "target", "copies")
            .join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies(F.col("_rate"), F.col("_seed"), F.col("doc_id"), F.col("size")))
            .drop("_source", "_rate", "_seed"))


def repeat_documents(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as often as ``copies`` says."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")
    return mixed.select(*columns, times).drop("_copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
