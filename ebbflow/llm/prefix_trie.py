"""What conversations share: a trie of their first turns.

Conversations are sorted by their turns and dealt to tasks in that order, so a
subtree lies in one task or in neighbouring ones. Each task writes its part of the
trie as balanced parentheses and reads off every subtree that no other task can
hold. The nodes on its two edges, the spines, may go on next door; a few rounds
merge them, hundreds of neighbours at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import BLANKS, stored

#: Turns that a task holds at once.
SHARD_TURNS = 500_000
#: Neighbours whose spines are merged in one task.
FAN = 512
#: Conversation ids in one written piece of a long list.
PIECE_IDS = 500
#: Parentheses in one block of the search for closing ones.
BLOCK = 64
#: Characters of a turn's digest.
DIGEST = 32
NO_CONVERSATION = np.iinfo(np.int64).max
NOTHING = hashlib.sha256(b"").hexdigest()

#: ``kind``: a finished ``node``, a ``spine`` node with what hangs below it, or
#: ``ids`` of conversations that end at a spine node.
PARTS = ("kind string, key string, conv_id long, depth long, parent_conv_id long, parent_key string, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
         "n_words long, n_ends long, ids string, place long, task long")


def as_parts(part: pd.DataFrame) -> pd.DataFrame:
    """``part`` with the columns of ``PARTS``, null where it has none."""
    kinds = {name: object if kind == "string" else "Int64" for name, kind in map(str.split, PARTS.split(", "))}
    return part.reindex(columns=list(kinds)).astype(kinds)


def find_closes(opening: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The place of the parenthesis that closes each of ``opens``.

    ``opening`` tells for each place whether a parenthesis opens there. A tree
    over blocks keeps the least depth in each, so a search skips every block that
    stays inside the subtree.
    """
    depth = np.cumsum(np.where(opening, 1, -1))
    n_blocks = 1 << max(0, int(-(-len(depth) // BLOCK) - 1).bit_length())
    blocks = np.full((n_blocks, BLOCK), len(depth) + 1)
    blocks.reshape(-1)[:len(depth)] = depth
    least = np.full(2 * n_blocks, len(depth) + 1)
    least[n_blocks:] = blocks.min(axis=1)
    for i in range(n_blocks - 1, 0, -1):
        least[i] = min(least[2 * i], least[2 * i + 1])
    flat = blocks.reshape(-1)
    target = depth[opens] - 1
    found = np.full(len(opens), -1)

    def scan(which: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """Looks from ``at`` to the end of its block; returns what is not found."""
        missed = []
        while len(which):
            hit = flat[at] == target[which]
            found[which[hit]] = at[hit]
            which, at = which[~hit], at[~hit] + 1
            missed.append(which[at % BLOCK == 0])
            which, at = which[at % BLOCK != 0], at[at % BLOCK != 0]
        return missed

    inside = (opens + 1) % BLOCK != 0
    which = np.concatenate([np.flatnonzero(~inside), *scan(np.flatnonzero(inside), opens[inside] + 1)])
    node = n_blocks + opens[which] // BLOCK + 1
    while (over := least[node] > target[which]).any():
        node = np.where(over, np.where(node % 2 == 1, (node + 1) // 2, node + 1), node)
    while (high := node < n_blocks).any():
        below = 2 * node[high]
        node[high] = np.where(least[below] <= target[which[high]], below, below + 1)
    scan(which, (node - n_blocks) * BLOCK)
    return found


def summarize(nodes: pd.DataFrame, last: bool) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Finished nodes, and the spines with everything else folded into them.

    ``nodes`` come in the trie's order, parents first, each with the
    conversations that end there (``n_ends``) and the sums of the finished
    subtrees that hang from it. With ``last`` there are no neighbours, so every
    node is finished.
    """
    depth = nodes["depth"].to_numpy()
    n = len(depth)
    rank = np.arange(n)
    opens = 2 * rank - depth
    opening = np.zeros(2 * n, dtype=bool)
    opening[opens] = True
    closes = find_closes(opening, opens)
    end = np.cumsum(opening)[closes]

    def below(values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each node's subtree."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[rank]

    parent = np.full(n, -1)
    least = nodes["conv_id"].to_numpy().copy()
    levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])
    for above, level in zip(levels[-2::-1], levels[:0:-1]):
        parent[level] = above[np.searchsorted(above, level) - 1]
        np.minimum.at(least, parent[level], least[level])

    hanging = nodes["n_children"].to_numpy()
    pair = np.zeros(2 * n, dtype=np.int64)  # an opening and a closing one side by side: no child here
    pair[opens] = ~opening[opens + 1] & (hanging == 0)
    pairs = np.cumsum(pair)
    convs = below((nodes["n_ends"] + nodes["n_convs"]).to_numpy())
    own = (convs - 1) * nodes["n_words"].to_numpy()
    found = pd.DataFrame({
        "kind": "node", "key": nodes["key"], "conv_id": least, "depth": depth, "n_convs": convs,
        "n_children": hanging + np.bincount(parent[1:], minlength=n),
        "n_leaves": pairs[closes] - pairs[opens] + pair[opens] + below(nodes["n_leaves"].to_numpy()),
        "saved_tokens": below(own + nodes["saved_tokens"].to_numpy())})
    edge = np.zeros(n, dtype=bool)
    if not last:
        edge[:np.argmin(np.append(depth == rank, False))] = True
        at = n - 1
        while at >= 0:
            edge[at] = True
            at = parent[at]
    open_above = (parent >= 0) & edge[parent]  # the parent's least conversation is not known yet
    found["parent_conv_id"] = pd.Series(least[parent], dtype="Int64").mask(open_above | (parent < 0))
    found["parent_key"] = np.where(open_above, nodes["key"].to_numpy()[parent], None)

    spines = nodes[edge].copy()
    hung = np.flatnonzero(~edge & open_above)
    place = np.cumsum(edge) - 1
    for name, values in (("n_convs", convs), ("n_leaves", found["n_leaves"].to_numpy()),
                         ("saved_tokens", found["saved_tokens"].to_numpy()), ("n_children", np.ones(n, dtype=np.int64))):
        total = spines[name].to_numpy().copy()
        np.add.at(total, place[parent[hung]], values[hung])
        spines[name] = total
    spines["conv_id"] = least[edge]
    return found[~edge], spines


def merge_spines(parts: pd.DataFrame, last: bool) -> tuple[pd.DataFrame, pd.DataFrame]:
    """``summarize`` over the spines of neighbours, in their order."""
    together = parts.groupby("key", sort=False).agg(
        {"depth": "first", "n_words": "first", "conv_id": "min", "n_ends": "sum", "n_convs": "sum",
         "n_children": "sum", "n_leaves": "sum", "saved_tokens": "sum"}).reset_index()
    return summarize(together, last)


def shard(rows: list[tuple]) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """Finished nodes, spines and ids at the spines of sorted conversations."""
    depth, words, turn, parent, ends = [0], [0], [""], [-1], []
    branch, before = [0], ""
    for _, path, sizes in rows:
        length = len(path) // DIGEST
        shared = 0
        while (shared < min(length, len(branch) - 1)
               and path[shared * DIGEST:(shared + 1) * DIGEST] == before[shared * DIGEST:(shared + 1) * DIGEST]):
            shared += 1
        del branch[shared + 1:]
        for d in range(shared, length):
            parent.append(branch[-1])
            branch.append(len(depth))
            depth.append(d + 1)
            words.append(sizes[d])
            turn.append(path[d * DIGEST:(d + 1) * DIGEST])
        ends.append(branch[-1])
        before = path
    ids = np.array([row[0] for row in rows], dtype=np.int64)
    ends = np.array(ends)
    n = len(depth)
    keys = [hashlib.md5(b"").hexdigest()]
    for i in range(1, n):
        keys.append(hashlib.md5((keys[parent[i]] + turn[i]).encode()).hexdigest())
    least = np.full(n, NO_CONVERSATION)
    np.minimum.at(least, ends, ids)
    nodes = pd.DataFrame({"key": keys, "depth": depth, "n_words": words, "conv_id": least,
                          "n_ends": np.bincount(ends, minlength=n)})
    nodes[["n_convs", "n_children", "n_leaves", "saved_tokens"]] = 0
    finished, spines = summarize(nodes, False)
    starts, stops = np.searchsorted(ends, np.arange(n)), np.searchsorted(ends, np.arange(n), "right")

    def listed(at: int, a: int, b: int) -> str:
        return ",".join(map(str, ids[a:b].tolist()))

    finished["ends_sha256"] = [
        hashlib.sha256(listed(i, starts[i], stops[i]).encode()).hexdigest() if stops[i] > starts[i] else NOTHING
        for i in finished.index]
    pieces = [(keys[i], listed(i, a, min(a + PIECE_IDS, stops[i])))
              for i in spines.index for a in range(starts[i], stops[i], PIECE_IDS)]
    return finished, spines, pd.DataFrame(pieces, columns=["key", "ids"])


def prefix_parts(batches: Iterator[pd.DataFrame], shard_turns: int) -> Iterator[pd.DataFrame]:
    """The parts of the trie in one task's conversations, a shard at a time."""
    task, place, spines = TaskContext.get().partitionId(), 0, []

    def numbered(part: pd.DataFrame, kind: str) -> pd.DataFrame:
        nonlocal place
        part = part.assign(kind=kind, task=task, place=np.arange(place, place + len(part)))
        place += len(part)
        return as_parts(part)

    def write(rows: list[tuple]) -> Iterator[pd.DataFrame]:
        finished, edges, ids = shard(rows)
        spines.append(edges)
        yield numbered(finished, "node")
        yield numbered(ids, "ids")

    rows, held = [], 0
    for batch in batches:
        for row in zip(batch["conv_id"], batch["path"], batch["sizes"]):
            rows.append(row)
            held += 1 + len(row[2])
            if held >= shard_turns:
                yield from write(rows)
                rows, held = [], 0
    if rows:
        yield from write(rows)
    if spines:
        finished, edges = merge_spines(pd.concat(spines), False)
        yield numbered(finished, "node")
        yield numbered(edges, "spine")


def hash_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each key's pieces, which come in order and joined by commas."""
    key, digest = None, None
    for batch in batches:
        done = []
        for at, ids in zip(batch["key"], batch["ids"]):
            if at != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per ``conv_id``, the digests of its turns in order and their word counts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    kept = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        "turn", role.alias("role"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"),
        F.regexp_count(text, F.lit(f"[^{BLANKS}]+")).cast("long").alias("words")).alias("at"))
    if conversations is not None:
        kept = kept.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = kept.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))

    def each(name: str) -> Column:
        return F.transform("turns", lambda turn: turn[name])

    return ordered.select("conv_id", F.array_join(each("digest"), "").alias("path"), each("words").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS,
                fan: int = FAN) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name more ``conv_id``, also ones without turns. Turns are ordered by
    ``turn``, nulls first, then by role. A null role or text counts as empty;
    rows without ``conv_id`` take no part; a repeated row is a further turn; no
    conversation gives an empty table; other columns are ignored.

    Returns ``conv_id`` (the least conversation that starts so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (ends of the
    trie below or here), ``saved_tokens`` (words of last turns that need not be
    read again, summed over the subtree) and ``ends_sha256`` (digest of the ids of
    conversations without a further turn). That digest reads a node's ids in
    order, so one task streams them, in pieces.
    """
    paths = conversation_paths(turns, conversations)
    parts = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInPandas(
        lambda batches: prefix_parts(batches, shard_turns), PARTS), "trie")
    nodes = parts.where("kind = 'node' AND ends_sha256 IS NOT NULL")
    merged = parts.where("kind = 'node' AND ends_sha256 IS NULL")
    spines = parts.where("kind = 'spine'")
    tasks = (spines.agg(F.max("task")).first()[0] or 0) + 1
    last = False
    while not last:
        last = tasks <= fan

        def merge(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            finished, edges = merge_spines(rows.sort_values(["task", "place"]), last)
            edges = edges.assign(kind="spine")
            both = pd.concat([finished, edges]) if len(edges) else finished
            return as_parts(both.assign(task=int(group[0]), place=np.arange(len(both))))

        level = stored(spines.groupBy(F.floor(F.col("task") / fan).alias("group")).applyInPandas(merge, PARTS), "spines")
        merged = merged.unionByName(level.where("kind = 'node'"))
        spines, tasks = level.where("kind = 'spine'"), -(-tasks // fan)
    digests = parts.where("kind = 'ids'").repartition("key").sortWithinPartitions("key", "task", "place").select(
        "key", "ids").mapInPandas(hash_lists, "key string, ends_sha256 string")
    named = merged.select(F.col("key").alias("_key"), F.col("conv_id").alias("_conv_id"))
    late = merged.drop("ends_sha256").join(digests, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
    return nodes.unionByName(late).join(named, F.col("parent_key") == F.col("_key"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_conv_id").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", "ends_sha256")
