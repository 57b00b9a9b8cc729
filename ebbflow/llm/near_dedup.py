"""Groups of nearly equal documents by MinHash and odd sketches.

Texts with equal shingles are one node. Nodes that share a band of MinHash
values form clusters; within a cluster, odd sketches tell which pairs can be
similar enough, and these are compared on their full sets. Only the links that
hold a group together are returned, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.common import read_table, stored
from ebbflow.llm.components import components
from ebbflow.llm.shingles import WordNumbers, mixed, shingle_set
from ebbflow.session import ship_with_tasks

#: Bands of MinHash values. A pair at similarity 0.8 shares none of 24 bands of
#: 4 with a chance of 3 in a million.
BANDS, ROWS = 24, 4
#: Bits of an odd sketch.
BITS = 512
#: Similarity that sketches must suggest; five standard errors below 0.8.
SUGGESTED = 0.55
#: Nodes of a cluster that are compared in one task with as many others.
BLOCK = 512
#: Sets compared with one set at a time.
AT_ONCE = 32
#: Texts whose sets are held in memory at a time.
TEXTS_AT_ONCE = 500


def in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time. Nothing is copied."""
    for batch in batches:
        for low in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(low, TEXTS_AT_ONCE)


def min_hashes(found: np.ndarray) -> np.ndarray:
    """One MinHash value per band and row of a non-empty set."""
    factors = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for low in range(0, len(found), 4096):
        np.minimum(least, (found[low:low + 4096, None] * factors).min(axis=0), out=least)
    return least


def odd_sketch(hashes: np.ndarray) -> bytes:
    """Bits that are set where an odd number of MinHash values fall."""
    places = mixed(hashes + np.arange(len(hashes), dtype=np.uint64)) % np.uint64(BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=BITS) % 2 == 1).tobytes()


def most_different_bits(similarity: float) -> float:
    """Expected bits that differ between two sketches at this similarity."""
    flips = 2 * BANDS * ROWS * (1 - similarity)
    return BITS / 2 * (1 - np.exp(-2 * flips / BITS))


def set_number(found: np.ndarray) -> int:
    """A 64-bit number that stands for a whole set."""
    total = mixed(np.array([mixed(found).sum(), np.bitwise_xor.reduce(found)]) + np.uint64(len(found)))
    return int(mixed(total[:1] + total[1:] * np.uint64(3)).astype(np.int64)[0])


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``_id``, ``_text`` (a hash), ``n_shingles``, and for texts with words
    ``node``, ``bands`` and ``sketch``."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for part in in_parts(batches):
            rows = []
            for text in part.column("_bytes"):
                found = shingle_set(text.as_py(), numbers, width)
                if len(found):
                    hashes = min_hashes(found)
                    band = np.arange(BANDS, dtype=np.uint64)
                    for row in hashes.reshape(BANDS, ROWS).T:
                        band = mixed(band + row)
                    rows.append((len(found), set_number(found), band.astype(np.int64), odd_sketch(hashes)))
                else:
                    rows.append((0, None, None, None))
            sizes, nodes, bands, sketches = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("_id"), part.column("_text"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["_id", "_text", "n_shingles", "node", "bands", "sketch"])

    return docs.mapInArrow(sign, "_id long, _text long, n_shingles long, node long, bands array<long>, "
                                 "sketch binary")


def linked(sets: list[np.ndarray], sketches: np.ndarray, blocks: np.ndarray,
           percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets, as pairs of their places.

    Sets are similar if ``percent`` of their union is common. Sets that links
    connect already are not compared again. If ``blocks`` holds two values, only
    sets of different blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    two = blocks.min(initial=0) != blocks.max(initial=0)
    most = most_different_bits(SUGGESTED)
    links = []
    for a in range(len(sets) - 1):
        rest = slice(a + 1, None)
        differ = np.bitwise_count(sketches[rest] ^ sketches[a]).sum(axis=1)
        possible = ((differ <= most) & (100 * np.minimum(sizes[rest], sizes[a]) >= percent * np.maximum(sizes[rest], sizes[a])))
        if two:
            possible &= blocks[rest] != blocks[a]
        others = a + 1 + np.flatnonzero(possible)
        others = others[np.argsort(differ[others - a - 1], kind="stable")]
        while len(others := others[group[others] != group[a]]):
            now, others = others[:AT_ONCE], others[AT_ONCE:]
            joined = np.concatenate([sets[b] for b in now])
            at = np.searchsorted(sets[a], joined)
            same = sets[a][np.minimum(at, sizes[a] - 1)] == joined
            both = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes[now]) - sizes[now])
            for b in now[100 * both >= percent * (sizes[a] + sizes[now] - both)]:
                if group[a] != group[b]:
                    links.append((a, int(b)))
                    group[group == group[b]] = group[a]
    return links


def similar_links(docs: DataFrame, signed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the distinct sets of ``signed``: ``node`` and ``other``."""
    nodes = stored(signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct("_id", "_text")).alias("_row"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")), "nodes")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("other"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    clusters = stored(components(bands.join(hubs, "band").select("node", "other")), "clusters")
    # A cluster is cut into blocks, and every two blocks of it meet in one task.
    cuts = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_cuts"))
    placed = clusters.join(cuts, "component").withColumn(
        "_block", F.pmod(F.xxhash64("node"), F.col("_cuts")).cast("int"))
    wanted = placed.join(nodes.select("node", "_row._id", "_row._text", "sketch"), "node").select(
        "node", F.col("_id").alias("_wid"), F.col("_text").alias("_wtext"), "sketch", "component", "_block", "_cuts")
    texts = docs.join(wanted, docs["_id"].eqNullSafe(wanted["_wid"]) & (docs["_text"] == wanted["_wtext"])).select(
        "node", "sketch", "component", "_block", "_cuts", "_bytes")

    def with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for part in in_parts(batches):
            sets = [shingle_set(text.as_py(), numbers, width).tobytes() for text in part.column("_bytes")]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sets, pa.binary())],
                                             names=[*part.schema.names[:-1], "_set"])

    sets = texts.mapInArrow(with_sets, "node long, sketch binary, component long, _block int, _cuts int, _set binary")
    met = sets.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_cuts") - 1))).withColumns({
        "_low": F.least("_block", "_with"), "_high": F.greatest("_block", "_with")})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("node").sort_values("node")
        node = frame["node"].to_numpy()
        links = linked([np.frombuffer(s, dtype=np.uint64) for s in frame["_set"]],
                       np.array([np.frombuffer(s, dtype=np.uint64) for s in frame["sketch"]]),
                       frame["_block"].to_numpy(), percent)
        return pd.DataFrame([(node[a], node[b]) for a, b in links], columns=["node", "other"], dtype="int64")

    return met.groupBy("component", "_low", "_high").applyInPandas(compare, "node long, other long")


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Adds ``n_shingles``, ``component_id`` and ``kept`` to ``docs``, replacing
    columns of those names.

    Documents are linked if ``percent`` of the union of their sets of
    ``width``-word shingles is common. ``component_id`` is the least ``doc_id``
    that links lead to; ``kept`` marks the document of that id. A text without
    words has no shingles and no links. Rows with one id each follow their own
    text; a null id is passed over unless all of a group are null.
    """
    ship_with_tasks()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.drop("n_shingles", "component_id", "kept").withColumns({
        "_id": F.col("doc_id").cast("long"), "_text": F.xxhash64(text)})
    bare = keyed.select("_id", "_text", text.cast("binary").alias("_bytes"))
    signed = stored(signatures(bare, width), "signatures")
    links = stored(similar_links(bare, signed, width, percent), "links")
    groups = stored(components(links), "groups")
    least = signed.where("node is not null").groupBy("node").agg(F.min("_id").alias("_least"), F.first("n_shingles").alias("_n"))
    named = least.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("_least").alias("component_id"))
    of_node = named.join(ids, "component").select("node", "component_id")
    # Equal rows of signatures stand for equal texts, so one row each is enough.
    of_text = signed.select("_text", "node", "n_shingles").distinct().join(of_node, "node", "left").select(
        F.col("_text").alias("_key"), "n_shingles", "component_id")
    return (keyed.join(of_text, F.col("_text") == F.col("_key"))
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_id")))
            .withColumn("kept", F.col("_id").eqNullSafe(F.col("component_id")))
            .drop("_id", "_text", "_key"))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents on four-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs, width=4).select("doc_id", "n_shingles", "component_id", "kept")
