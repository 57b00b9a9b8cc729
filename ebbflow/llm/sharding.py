"""Cutting a corpus into shards of nearly equal bytes whose documents are alike.

The corpus is split in two again and again, each time along the piece of
metadata that varies most in that part, at the point that divides its bytes as
its shards need. Groups of equal texts stay whole: large ones are placed first,
and the rest of the corpus evens out what they leave.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.common import SLICE, numbered, read_table, stored, stored_in_slices
from ebbflow.session import ship_with_tasks

#: Values that each dimension is scaled to; ties are ordered by 40 hash bits.
STEPS, TIES = 4096, 2 ** 40
#: Bins per pass when a dividing point is looked for.
BINS = 512
DIMENSIONS = ("_lang", "_source", "_length")
#: Share of a shard from which a group of equal texts is placed on its own.
LARGE = 0.02


def descend(values: np.ndarray, levels: list[dict[str, np.ndarray]]) -> np.ndarray:
    """The first shard of the part that each row of ``values`` falls into."""
    node = np.zeros(len(values), dtype=np.int64)
    rows = np.arange(len(values))
    for level in levels:
        above = values[rows, level["dimension"][node]] >= level["cut"][node]
        node += np.where(above, level["left"][node], 0)
    return node


def summed_by_part(groups: DataFrame, levels: list, ranges: dict[str, np.ndarray]) -> list:
    """Bytes per part and range of values: (part, range, bytes). Tasks add up
    their own rows first. ``ranges`` gives each part's dimension, lowest and
    highest value and range width; parts with no width are left out."""
    def partial(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame[list(DIMENSIONS)].to_numpy(np.int64)
            node = descend(values, levels)
            value = values[np.arange(len(values)), ranges["dimension"][node]]
            inside = ((ranges["width"][node] > 0) & (value >= ranges["low"][node])
                      & (value < ranges["high"][node]))
            node, value = node[inside], value[inside]
            yield pd.DataFrame({
                "node": node, "bin": (value - ranges["low"][node]) // ranges["width"][node],
                "bytes": frame["_bytes"].to_numpy()[inside]}).groupby(
                ["node", "bin"], as_index=False)["bytes"].sum()

    sums = groups.mapInPandas(partial, "node long, bin long, bytes long")
    return sorted(tuple(r) for r in sums.groupBy("node", "bin").agg(F.sum("bytes")).collect())


def extents(groups: DataFrame, levels: list) -> dict[int, tuple]:
    """Per part, its bytes and the lowest and highest value of each dimension."""
    def partial(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["node"] = descend(frame[list(DIMENSIONS)].to_numpy(np.int64), levels)
            ends = {f"{end}{d}": (d, end) for d in DIMENSIONS for end in ("min", "max")}
            yield frame.groupby("node").agg(bytes=("_bytes", "sum"), **ends).reset_index()

    names = [f"{end}{d}" for d in DIMENSIONS for end in ("min", "max")]
    parts = groups.mapInPandas(partial, ", ".join(f"{c} long" for c in ("node", "bytes", *names)))
    found = parts.groupBy("node").agg(F.sum("bytes"), *[
        (F.min if c.startswith("min") else F.max)(c) for c in names]).collect()
    return {r[0]: (r[1], np.array(r[2:]).reshape(-1, 2)) for r in found}


def dividing_points(groups: DataFrame, levels: list, parts: dict[int, dict], shards: int,
                    tolerance: float) -> None:
    """Gives each part a ``cut`` so that ``goal`` bytes lie below it.

    Every pass sums bytes in ``BINS`` equal ranges per part and goes on inside
    the range that holds the goal, until it is small or a single value.
    """
    while wanted := {n: p for n, p in parts.items() if "cut" not in p}:
        ranges = {key: np.zeros(shards, dtype=np.int64) for key in ("dimension", "low", "high", "width")}
        for node, p in wanted.items():
            p["width"] = max(1, -(-(p["high"] - p["low"]) // BINS))
            for key, of_parts in ranges.items():
                of_parts[node] = p[key]
        sums = summed_by_part(groups, levels, ranges)
        for node, p in wanted.items():
            below = p["below"]
            for _, at, size in (x for x in sums if x[0] == node):
                if below + size >= p["goal"]:
                    break
                below += size
            p["below"], p["low"] = below, p["low"] + at * p["width"]
            p["high"] = p["low"] + p["width"]
            if p["width"] == 1 or size <= tolerance * p["bytes"]:
                near_end = below + size - p["goal"] < p["goal"] - below
                p["cut"] = p["high"] if near_end else p["low"]


def positions(groups: DataFrame) -> np.ndarray:
    """Per dimension and step, the share of all bytes that lies below the step's
    middle, so that widths of different dimensions compare. ``STEPS`` sums per
    dimension reach the driver."""
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("dimension"), F.floor(F.col(d) / TIES).alias("step"))
                                for i, d in enumerate(DIMENSIONS)]))
    sums = groups.select(steps.alias("at"), "_bytes").groupBy("at.dimension", "at.step").agg(F.sum("_bytes"))
    held = np.zeros((len(DIMENSIONS), STEPS))
    for dimension, step, size in sums.collect():
        held[dimension, step] = size
    return (held.cumsum(axis=1) - held / 2) / max(held[0].sum(), 1)


def place_large(sizes: list[int], shards: int) -> tuple[list[int], np.ndarray]:
    """A shard for each size, the largest first and always where least lies, and
    the bytes that each shard then holds."""
    held = np.zeros(shards, dtype=np.int64)
    homes = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        homes[i] = int(held.argmin())
        held[homes[i]] += sizes[i]
    return homes, held


def room_left(held: np.ndarray, rest: int) -> np.ndarray:
    """How ``rest`` more bytes are shared out so that shards end up level; a shard
    that already holds more gets none."""
    order = np.sort(held)
    levels = (order.cumsum() + rest) / np.arange(1, len(held) + 1)
    reached = np.append(levels[:-1] <= order[1:], True)
    return np.maximum(levels[reached.argmax()] - held, 0)


def grow_tree(groups: DataFrame, room: np.ndarray, tolerance: float) -> list[dict[str, np.ndarray]]:
    """Splits level by level until every part is one shard, in proportion to the
    ``room`` of the shards.

    A level lists, for each part by its first shard, the dimension to look at,
    the value to cut at and the number of shards below the cut. Only sums over
    at most ``BINS`` ranges per part reach the driver.
    """
    shards, spread = len(room), positions(groups)
    levels: list[dict[str, np.ndarray]] = []
    counts = {0: shards}
    while any(n > 1 for n in counts.values()):
        parts = {}
        for node, (size, ends) in extents(groups, levels).items():
            if (n := counts[node]) > 1:
                low, high = (spread[range(len(DIMENSIONS)), ends[:, i] // TIES] for i in (0, 1))
                widest = int(np.argmax(high - low))
                below, whole = room[node:node + n // 2].sum(), room[node:node + n].sum()
                parts[node] = {"dimension": widest, "low": int(ends[widest, 0]), "below": 0,
                               "high": int(ends[widest, 1]) + 1, "bytes": size,
                               "goal": size * (below / whole if whole else 0.5)}
        dividing_points(groups, levels, parts, shards, tolerance)
        level = {key: np.zeros(shards, dtype=np.int64) for key in ("dimension", "cut", "left")}
        for node, n in list(counts.items()):
            if n > 1:
                part = parts.get(node, {"dimension": 0, "cut": 0})
                level["dimension"][node], level["cut"][node] = part["dimension"], part["cut"]
                level["left"][node] = n // 2
                counts[node], counts[node + n // 2] = n // 2, n - n // 2
        levels.append(level)
    return levels


def shard_documents(docs: DataFrame, shards: int = 40, tolerance: float = 0.001) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each document.

    ``size`` is the text's UTF-8 bytes (null: none) plus 16. Shards get nearly
    equal sizes; slots number a shard's documents from 0. Equal texts share a
    shard, unless together they are larger than one; then they are spread by
    ``doc_id``. The metadata are language, source and length; null values count
    as one value. An empty table gives an empty table.
    """
    ship_with_tasks()
    text = F.coalesce("text", F.lit(""))
    rows = stored_in_slices(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"),
        F.pmod(F.xxhash64("lang"), F.lit(STEPS)).alias("_lang"),
        F.pmod(F.xxhash64("source"), F.lit(STEPS)).alias("_source")), "sizes")
    full = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // shards))
    large = max(1, int(LARGE * full))
    # Fewer texts than shards can be this heavy, so the table is small at any scale.
    heavy = F.broadcast(rows.groupBy("_text").agg(F.sum("size").alias("_all")).where(F.col("_all") > full))
    parts = F.ceil(F.coalesce(F.col("_all"), F.lit(0)) / large)
    spread = rows.join(heavy, "_text", "left").withColumn("_part", F.when(
        F.col("_all").isNotNull(), F.pmod(F.xxhash64("doc_id"), parts)).otherwise(0)).drop("_all")
    spread = stored(spread, "parts")
    ties = F.pmod(F.xxhash64("_text", "_part"), F.lit(TIES))
    length = F.least(F.floor(F.log2(F.min("size")) * 100), F.lit(STEPS - 1))
    groups = stored(spread.groupBy("_text", "_part").agg(
        F.sum("size").alias("_bytes"), F.min("_lang").alias("_lang"),
        F.min("_source").alias("_source"), length.alias("_length")).select(
        "_text", "_part", "_bytes", *[(F.col(d) * TIES + ties).alias(d) for d in DIMENSIONS]), "groups")
    # At most shards / LARGE groups are large.
    placed = groups.where(F.col("_bytes") > large).select("_text", "_part", "_bytes").orderBy("_text", "_part").collect()
    small = groups.where(F.col("_bytes") <= large)
    large_homes, held = place_large([r["_bytes"] for r in placed], shards)
    levels = grow_tree(small, room_left(held, full * shards - int(held.sum())), tolerance)

    @F.pandas_udf("int")
    def home(lang: pd.Series, source: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series(descend(np.column_stack([lang, source, length]), levels))

    homes = small.select("_text", "_part", home(*DIMENSIONS).alias("shard")).unionByName(
        docs.sparkSession.createDataFrame([(r["_text"], r["_part"], shard) for r, shard in zip(placed, large_homes)],
                                          "_text long, _part long, shard int"))
    by_text = spread.join(homes, ["_text", "_part"]).select(
        "doc_id", "size", "text_crc32", "shard", SLICE)
    return numbered(by_text, "shard", [F.col("doc_id")], "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents in 40 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
