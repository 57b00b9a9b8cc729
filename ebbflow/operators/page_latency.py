"""How long changes wait for the page that delivers them, for every watcher.

Watchers times changes is far more than can be stored, but watchers share pages:
a page is known by the change it starts with, and so are all pages after it. The
log is cut into blocks of changes. A watcher enters a block at one of its first few
changes, as many as a page holds, so each block has few ways through it.

These ways form a tree, as two that meet never part. Watchers are numbered along it,
so that those who get a page lie next to each other. A wait is then held once, with
the range of watchers it counts for, and quantiles are read from these.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbflow.operators.changes import ChangePredicate
from ebbflow.operators.watch import DEFAULT_MAX_EVENTS, check_limits, last_passed_seq
from ebbflow.session import ship_with_tasks, work_root

KEYS_PER_BLOCK = 10_000
#: Ranges of waits per log that are searched side by side, at most.
MAX_RANGES = 256
#: Numbers for the watchers that start on one way through a block; those that come
#: from the block before without having met another way start at a quarter.
SLOTS = 2**32
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "max_ms": 1.0}

WAYS = ("log int, block long, exits array<long>, pages array<long>, entered array<boolean>, "
        "started array<boolean>, waits array<long>")
NUMBERS = ("log int, block long, first array<long>, last array<long>, reached array<boolean>, "
           "next_last array<long>, next_pages array<long>")
STARTS = "log int, after long, watcher long, pages long"
COUNTS = "log int, part int, low long, high long, n long"
WAITS = "log int, part int, low long, high long, n long, wait long"


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _greatest(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The greatest of ``values[i:ends[i]]`` for every i."""
    starts = np.arange(len(values))
    level = np.log2(ends - starts).astype(int)
    out = np.empty_like(values)
    for k in range(level.max() + 1):
        on = np.flatnonzero(level == k)
        out[on] = np.maximum(values[on], values[ends[on] - 2**k])
        values = np.maximum(values[:-2**k], values[2**k:])
    return out


class Block:
    """The pages that start in one block. Keys of the next block follow the block's
    ``own`` ones, as far as a page may reach."""

    def __init__(self, keys: pd.DataFrame, marks: pd.DataFrame, size: int, per_block: int):
        keys = keys.sort_values("change_seq")
        self.own = own = min(per_block, len(keys))
        self.copies = keys["copies"].to_numpy(np.int64)
        self.committed = keys["committed"].to_numpy(np.int64)
        upto = np.cumsum(self.copies)
        self.before, self.size = upto - self.copies, size
        self.ends = np.minimum(np.searchsorted(upto, self.before + size) + 1, len(keys))
        self.delivered = _greatest(keys["received"].to_numpy(np.int64), self.ends)
        # Every way through the block, page by page; way[i] is one that has a page at i.
        at, steps = np.minimum(np.arange(size), own), []
        way, self.pages = np.full(own + 1, -1), np.zeros(size, dtype=np.int64)
        while len(on := np.flatnonzero(at < own)):
            steps.append((on, at[on]))
            free = on[way[at[on]] < 0]
            way[at[free]] = free
            self.pages[on] += 1
            at[on] = self.ends[at[on]]
        self.exits = at - own
        self.on_way, self.at = (np.concatenate(x) for x in zip(*steps))
        self.passed = np.repeat(np.arange(len(steps)), [len(on) for on, _ in steps])
        # Where watchers start, and the page at which they meet one of these ways.
        afters = [a for given in marks["afters"] if given is not None for a in given]
        self.afters = np.array(afters, dtype=np.int64)
        first = np.searchsorted(keys["change_seq"].to_numpy()[:own], self.afters, side="right")
        self.starts, self.start_of = np.unique(first, return_inverse=True)
        meets, alone, self.alone_pages = self.starts.copy(), [], np.zeros(len(self.starts), dtype=np.int64)
        while len(on := np.flatnonzero((meets < own) & (way[np.minimum(meets, own)] < 0))):
            alone.append((on, meets[on]))
            self.alone_pages[on] += 1
            meets[on] = self.ends[meets[on]]
        self.alone = tuple(np.concatenate(x) for x in zip(*alone)) if alone else (np.array([], int),) * 2
        self.meets, self.way = meets, np.where(meets < own, way[np.minimum(meets, own)], -1)

    def number(self, numbers: pd.Series) -> np.ndarray:
        """The number of each start. On one way, they are in the order in which they meet it."""
        order = np.lexsort((self.starts, self.meets))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        joined = self.way >= 0
        last = np.where(joined, numbers["last"][self.way],
                        numbers["next_last"][np.where(joined, 0, self.meets - self.own)])
        return last * SLOTS + np.where(joined, SLOTS // 2, SLOTS // 4) + place

    def pages_left(self, numbers: pd.Series) -> np.ndarray:
        """The pages of each start up to the end of the log."""
        later = numbers["next_pages"]
        from_here = np.zeros(self.own + 1, dtype=np.int64)
        from_here[self.at] = self.pages[self.on_way] - self.passed + later[self.exits[self.on_way]]
        exits = np.where(self.way >= 0, 0, self.meets - self.own)
        return self.alone_pages + np.where(self.way >= 0, from_here[np.minimum(self.meets, self.own)], later[exits])

    def deliveries(self, numbers: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages by their first key, each with a range of watchers that get it."""
        own_number = self.number(numbers)
        low, high = numbers["first"][self.on_way] * SLOTS, np.empty(len(self.at), dtype=np.int64)
        wanted = numbers["reached"][self.on_way]
        for way in np.unique(self.on_way):
            rows, starts = self.on_way == way, np.flatnonzero(self.way == way)
            starts = starts[np.argsort(own_number[starts])]
            met = np.searchsorted(self.meets[starts], self.at[rows], side="right")
            base = numbers["last"][way] * SLOTS
            upto = np.append(base + SLOTS // 2 - 1, own_number[starts])[met]
            high[rows] = np.where(met == len(starts), base + SLOTS - 1, upto)
            wanted[rows] |= met > 0
        at = np.concatenate([self.at[wanted], self.alone[1]])
        low = np.concatenate([low[wanted], own_number[self.alone[0]]])
        high = np.concatenate([high[wanted], own_number[self.alone[0]]])
        order = np.lexsort((low, at))
        at, low, high = at[order], low[order], high[order]
        # Ranges of one page that adjoin become one.
        new = np.ones(len(at), dtype=bool)
        new[1:] = (at[1:] != at[:-1]) | (low[1:] != high[:-1] + 1)
        firsts = np.flatnonzero(new)
        return at[firsts], low[firsts], high[np.append(firsts[1:], len(at))[:len(firsts)] - 1]

    def waits(self, numbers: pd.Series, cuts: np.ndarray) -> pd.DataFrame:
        """Every wait with its range of watchers and how many copies had it."""
        at, low, high = self.deliveries(numbers)
        lengths = self.ends[at] - at
        page = np.repeat(np.arange(len(at)), lengths)
        key = np.arange(len(page)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + at[page]
        # A page that is full leaves out further copies of its last change.
        taken = np.minimum(self.copies[key], self.size - (self.before[key] - self.before[at[page]]))
        wait = self.delivered[at[page]] - self.committed[key]
        return pd.DataFrame({"part": np.searchsorted(cuts, wait), "low": low[page], "high": high[page],
                             "n": taken, "wait": wait})


def _summarise(size: int, per_block: int):
    """Where each way through a block leads, and an outline of the waits in it."""
    def run(group: tuple, keys: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        block = Block(keys, marks, size, per_block)
        entered, started = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
        entered[(block.meets - block.own)[block.way < 0]] = True
        started[block.way[block.way >= 0]] = True
        i = np.arange(block.own)
        some = np.sort(block.delivered[i] - block.committed[np.minimum(i + i % size, block.ends[i] - 1)])
        outline = some[np.linspace(0, len(some) - 1, 65).astype(int)]
        return pd.DataFrame([(*group, block.exits, block.pages, entered, started, outline)], columns=_columns(WAYS))
    return run


def _number_ways(ways: pd.DataFrame) -> pd.DataFrame:
    """Number the ways through all blocks of a log, so that those that lead into one
    lie next to each other and before it. Ways that no watcher takes get no number.
    A row per block comes in, whatever the numbers of watchers and changes."""
    ways = ways.sort_values("block")
    exits, pages, entered, started = (np.stack(ways[c].to_numpy()) for c in ("exits", "pages", "entered", "started"))
    n, size = exits.shape
    reached, inner = np.zeros((n + 1, size), dtype=bool), np.zeros((n + 1, size), dtype=np.int64)
    total = np.zeros((n + 1, size), dtype=np.int64)
    for b in range(n + 1):
        taken = reached[b] | (started[b] if b < n else False)
        total[b] = taken * (1 + inner[b])
        if b < n:
            reached[b + 1] = entered[b]
            reached[b + 1, exits[b][taken]] = True
            np.add.at(inner[b + 1], exits[b], total[b])
    first, left = np.zeros((n + 1, size), dtype=np.int64), np.zeros((n + 1, size), dtype=np.int64)
    first[n] = np.cumsum(total[n]) - total[n]
    for b in range(n - 1, -1, -1):
        order = np.argsort(exits[b], kind="stable")
        into = exits[b][order]
        before = np.cumsum(total[b][order]) - total[b][order]
        first[b, order] = first[b + 1][into] + before - (np.cumsum(inner[b + 1]) - inner[b + 1])[into]
        left[b] = pages[b] + left[b + 1][exits[b]]
    last = first + total - 1
    return pd.DataFrame({"log": ways["log"].to_numpy(), "block": ways["block"].to_numpy(), "first": list(first[:-1]),
                         "last": list(last[:-1]), "reached": list(reached[:-1]), "next_last": list(last[1:]),
                         "next_pages": list(left[1:])})


def _per_block(size: int, per_block: int, result: str, cuts: dict[int, np.ndarray] | None = None):
    """Of one block: the number and pages of the watchers that start in it, or its
    waits, or only how many of these lie in each part."""
    def run(group: tuple, keys: pd.DataFrame, numbers: pd.DataFrame) -> pd.DataFrame:
        block, row = Block(keys, numbers, size, per_block), numbers.iloc[0]
        if result == STARTS:
            found = pd.DataFrame({"after": block.afters, "watcher": block.number(row)[block.start_of],
                                  "pages": block.pages_left(row)[block.start_of]})
        else:
            found = block.waits(row, cuts[group[0]])
            if result == COUNTS:
                found = found.groupby(["part", "low", "high"], as_index=False)["n"].sum()
        return found.assign(log=group[0])[_columns(result)]
    return run


def _covering(places: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of the weights at or before each place."""
    order = np.argsort(places)
    return np.append(0, np.cumsum(weights[order]))[np.searchsorted(places[order], at, side="right")]


def _count_part(group: tuple, counts: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """How many waits of one part each watcher has."""
    who = starts["watcher"].to_numpy()
    low, high, n = (counts[c].to_numpy(np.int64) for c in ("low", "high", "n"))
    found = _covering(low, n, who) - _covering(high + 1, n, who)
    return pd.DataFrame({"log": group[0], "part": group[1], "watcher": who, "n": found})[found > 0]


def _pick(group: tuple, waits: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
    """The wait at each wanted rank of a watcher's own ones, by halving: of the waits in
    order, count those in the lower half that are the watcher's, for all at once."""
    waits = waits.sort_values("wait")
    who, place = np.unique(wanted["watcher"].to_numpy(), return_inverse=True)
    low = np.searchsorted(who, waits["low"].to_numpy())
    high = np.searchsorted(who, waits["high"].to_numpy(), side="right")
    n, index, width = waits["n"].to_numpy(np.int64), np.arange(len(waits)), len(who) + 1
    rank, half = wanted["rank"].to_numpy(np.int64).copy(), np.zeros(len(wanted), dtype=np.int64)
    for bit in range(max(len(waits) - 1, 0).bit_length() - 1, -1, -1):
        live = np.isin(index >> (bit + 1), half) & (low < high)
        index, low, high, n = index[live], low[live], high[live], n[live]
        lower = (index >> bit) % 2 == 0
        base, at = (index[lower] >> (bit + 1)) * width, half * width + place
        below = _covering(base + low[lower], n[lower], at) - _covering(base + high[lower], n[lower], at)
        upper = rank > below
        rank -= np.where(upper, below, 0)
        half = 2 * half + upper
    return wanted[["log", "watcher", "tag"]].assign(wait=waits["wait"].to_numpy()[half])


def page_latency(changes: DataFrame, cursors: DataFrame, event: str = "*",
                 max_events: int = DEFAULT_MAX_EVENTS, keys_per_block: int = KEYS_PER_BLOCK) -> DataFrame:
    """Per watcher outside ``dlq``: the time from each change's commit to the
    page that delivered it, over the replayed call-and-resume loop. A page is
    delivered when its last row was received. Latencies are in milliseconds,
    null for a watcher without changes. Quantiles are exact."""
    check_limits(0, max_events)
    ship_with_tasks()
    work_root(changes.sparkSession)
    size, table = int(max_events), ["schema_name", "table_name"]
    per_block = max(keys_per_block, size)
    live = cursors.where(F.col("status") != "dlq").select(
        "watcher_id", *table, last_passed_seq(F.col("last_processed_pk")).alias("after"))
    # One row per captured table.
    logs = live.select(*table).distinct().withColumn("log", F.row_number().over(Window.orderBy(*table)))
    live = live.join(F.broadcast(logs), table).drop(*table)

    keys = (changes.where(ChangePredicate(event).column_expr()).join(F.broadcast(logs), table)
            .groupBy("log", "change_seq").agg(
                F.count(F.lit(1)).alias("copies"), F.unix_micros(F.min("commit_timestamp")).alias("committed"),
                F.unix_micros(F.min("received_at")).alias("received"))
            .repartitionByRange("log", "change_seq").withColumn("_slice", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("log").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = keys.groupBy("log", "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        "log", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("log", "_slice").orderBy("change_seq")) - 1
    placed = keys.withColumn("_inside", inside).join(F.broadcast(slices), ["log", "_slice"]).withColumn(
        "_at", F.col("_before") + F.col("_inside"))
    block = F.floor(F.col("_at") / per_block)
    placed = placed.select("log", block.alias("block"), "_at", "change_seq", "copies", "committed", "received").checkpoint()
    # A page may reach into the next block.
    reach = (F.col("_at") >= per_block) & (F.col("_at") % per_block < size)
    paged = placed.withColumn("block", F.explode(F.when(reach, F.array(F.col("block") - 1, "block"))
                                                 .otherwise(F.array("block")))).drop("_at").groupBy("log", "block")

    ends = placed.groupBy("log", "block").agg(F.max("change_seq").alias("_last")).withColumn(
        "_from", F.lag("_last", 1, -1).over(Window.partitionBy("log").orderBy("block")))
    marks = (live.select("log", "after").distinct().alias("m")
             .join(F.broadcast(ends.alias("e")), F.expr("m.log = e.log AND m.after >= e._from AND m.after < e._last"))
             .groupBy("e.log", "e.block").agg(F.collect_list("m.after").alias("afters")))
    ways = paged.cogroup(marks.groupBy("log", "block")).applyInPandas(_summarise(size, per_block), WAYS).checkpoint()
    numbers = (ways.groupBy("log").applyInPandas(_number_ways, NUMBERS)
               .join(marks, ["log", "block"], "left").checkpoint().groupBy("log", "block"))

    def per_block_of(result: str, cuts=None) -> DataFrame:
        return paged.cogroup(numbers).applyInPandas(_per_block(size, per_block, result, cuts), result)

    # A few numbers per captured table: where its waits are cut into parts of like size.
    outlines = ways.select("log", "block", F.explode("waits").alias("wait")).groupBy("log").agg(
        F.percentile_approx("wait", [i / MAX_RANGES for i in range(1, MAX_RANGES)]).alias("cuts"),
        F.count_distinct("block").alias("blocks")).collect()
    cuts = {r["log"]: np.unique(np.array(r["cuts"])[
        np.linspace(0, MAX_RANGES - 2, min(r["blocks"], MAX_RANGES - 1)).astype(int)]) for r in outlines}
    starts = per_block_of(STARTS).checkpoint()
    parts = per_block_of(COUNTS, cuts).groupBy("log", "part", "low", "high").agg(F.sum("n").alias("n")).checkpoint()
    asked = starts.select("log", "watcher").distinct().join(
        F.broadcast(parts.select("log", F.col("part").alias("_part")).distinct()), "log")
    counted = parts.groupBy("log", "part").cogroup(asked.groupBy("log", "_part")).applyInPandas(
        _count_part, "log int, part int, watcher long, n long")
    own = Window.partitionBy("log", "watcher")
    upto = F.sum("n").over(own.orderBy("part"))
    counted = counted.select("*", (upto - F.col("n")).alias("below"), F.sum("n").over(own).alias("total")).checkpoint()
    position = {tag: (F.col("total") - 1).cast("double") * F.lit(q) for tag, q in QUANTILES.items()}
    ranks = F.explode(F.array(*[
        F.struct(F.lit(f"{tag}_{side}").alias("tag"), (cut(at) + 1 - F.col("below")).cast("long").alias("rank"))
        for tag, at in position.items() for side, cut in (("low", F.floor), ("high", F.ceil))]))
    wanted = counted.select("log", "part", "watcher", "n", ranks.alias("r")).select(
        "log", "part", "watcher", "n", "r.*").where("rank BETWEEN 1 AND n").drop("n")
    picked = per_block_of(WAITS, cuts).groupBy("log", "part").cogroup(wanted.groupBy("log", "part")).applyInPandas(
        _pick, "log int, watcher long, tag string, wait long")
    values = picked.groupBy("log", "watcher").agg(*[
        F.max(F.when(F.col("tag") == f"{tag}_{side}", F.col("wait") / F.lit(1000.0))).alias(f"{tag}_{side}")
        for tag in QUANTILES for side in ("low", "high")])
    totals = counted.groupBy("log", "watcher").agg(F.max("total").alias("total"))
    spread = starts.join(totals, ["log", "watcher"]).join(values, ["log", "watcher"]).select(
        "log", "after", "pages", F.col("total").alias("changes"), *[
            (F.col(f"{tag}_low") + (F.col(f"{tag}_high") - F.col(f"{tag}_low")) * (at - F.floor(at))).alias(tag)
            for tag, at in position.items()])
    return live.join(spread, ["log", "after"], "left").select(
        "watcher_id", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"), *QUANTILES)
