"""Bounded watches, cursors over change keys, and paging.

A bounded watch returns the first N matching changes inside a time window and
the reason it closed: ``max_events`` when exactly N rows were taken, else
``timeout``. On a stored log the wall clock becomes the window
``start <= received_at < start + timeout_ms``.

A watcher's high-water mark is a change key: ``change_seq`` as decimal text
left-padded with zeros to 20 digits. Keys compare as plain strings, so a
resumed watch takes only keys strictly above the mark; an empty mark passes
everything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.functions.json_values import as_string, effective_image, json_kind, value_at
from ebbflow.functions.ordered import bucket_widths, items_above
from ebbflow.operators.changes import ChangePredicate
from ebbflow.session import read_if_exists, ship_with_tasks, work_root

DEFAULT_TIMEOUT_MS = 60_000
DEFAULT_MAX_EVENTS = 50
KEY_WIDTH = 20
MAX_SEQ = 2**63 - 1


def change_key(seq: Column | str = "change_seq") -> Column:
    """The 20-digit, zero-padded text key of a change sequence number."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.lpad(c.cast("string"), KEY_WIDTH, "0")


def last_passed_seq(mark: Column) -> Column:
    """The greatest change number whose 20-digit text key is at or below
    ``mark`` in string order, -1 when there is none. Any text may be a mark."""
    digits = F.regexp_extract(mark, f"^[0-9]{{0,{KEY_WIDTH}}}", 0)
    after = F.substring(mark, F.length(digits) + 1, F.lit(1))
    wide = "decimal(21,0)"
    at_zeros = F.rpad(digits, KEY_WIDTH, "0").cast(wide)
    passed = (F.when(F.length(digits) == KEY_WIDTH, at_zeros)
              .when(after > "9", F.rpad(digits, KEY_WIDTH, "9").cast(wide))
              .otherwise(at_zeros - 1))
    return F.least(passed, F.lit(MAX_SEQ).cast(wide)).cast("long")


def to_micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(round(t.timestamp() * 1_000_000))


def ts_lit(t: dt.datetime) -> Column:
    """An exact timestamp literal, independent of the session time zone."""
    return F.timestamp_micros(F.lit(to_micros(t)))


def in_window(col: str, start: dt.datetime, timeout_ms: int) -> Column:
    """``start <= col < start + timeout_ms``."""
    begin = to_micros(start)
    end = begin + int(timeout_ms) * 1000
    return (F.col(col) >= F.timestamp_micros(F.lit(begin))) & (
        F.col(col) < F.timestamp_micros(F.lit(end)))


def check_limits(timeout_ms: int, max_events: int) -> None:
    if int(max_events) < 1:
        raise ValueError("max_events must be at least 1")
    if int(timeout_ms) < 0:
        raise ValueError("timeout_ms must not be negative")


@dataclass
class BoundedBatch:
    """The rows of one bounded call and a one-row summary with its reason."""

    rows: DataFrame
    summary: DataFrame

    max_events: int = DEFAULT_MAX_EVENTS

    def with_reason(self) -> DataFrame:
        """Rows with ``closed_reason`` on each; an empty batch yields one row
        of nulls carrying the reason, so the reason is never lost. The at most
        N rows are packed into one array and unpacked beside the reason, so
        the input is read once."""
        return packed_with_reason(self.rows, self.max_events)


def close_summary(rows: DataFrame, max_events: int) -> DataFrame:
    """One row: how many rows were taken and the close reason."""
    return rows.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.when(F.col("rows") == int(max_events), F.lit("max_events"))
        .otherwise(F.lit("timeout")).alias("closed_reason"))


def attach_reason(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Right join of at most N capped rows to the single summary row."""
    one = summary.select(F.lit(1).alias("_one"), "closed_reason")
    joined = rows.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one", "right")
    return joined.drop("_one")


def packed_with_reason(rows: DataFrame, max_events: int) -> DataFrame:
    packed = rows.agg(F.collect_list(F.struct(*rows.columns)).alias("_r"))
    reason = (F.when(F.size("_r") == int(max_events), F.lit("max_events"))
              .otherwise(F.lit("timeout")))
    out = packed.select(F.explode_outer("_r").alias("_x"), reason.alias("closed_reason"))
    return out.select(*[F.col(f"_x.{c}").alias(c) for c in rows.columns], "closed_reason")


def first_n(candidates: DataFrame, order: list[str], max_events: int) -> DataFrame:
    """The first N rows by ``order``: a top-N that keeps N rows per task and
    merges them, never sorting the whole input."""
    return candidates.orderBy(*order).limit(int(max_events))


def bounded_watch(changes: DataFrame, schema: str, table: str,
                  predicate: ChangePredicate | None = None,
                  start: dt.datetime | None = None, timeout_ms: int = DEFAULT_TIMEOUT_MS,
                  max_events: int = DEFAULT_MAX_EVENTS) -> BoundedBatch:
    """The first N changes of ``schema.table`` in the window that match the
    predicate, by ``change_seq``, copies kept. Visibility, predicate and
    replay filters go before the cap."""
    check_limits(timeout_ms, max_events)
    predicate = predicate or ChangePredicate()
    cond = (F.col("schema_name") == schema) & (F.col("table_name") == table)
    if start is not None:
        cond = cond & in_window("received_at", start, timeout_ms)
    candidates = changes.where(cond).where(predicate.column_expr())
    rows = first_n(candidates, ["change_seq"], max_events).select(
        "change_seq", "event_type", "row_key", "new_row", "old_row", "received_at")
    return BoundedBatch(rows, close_summary(rows, max_events), max_events)


def skip_replayed(changes: DataFrame, cursors: DataFrame, watcher_id: str) -> DataFrame:
    """Changes of the watcher's table above its mark. One watcher's cursor is
    one row, so the join is a broadcast of a single row."""
    cursor = (cursors.where(F.col("watcher_id") == watcher_id)
              .select("schema_name", "table_name", F.col("last_processed_pk").alias("_mark")))
    keyed = changes.withColumn("key", change_key())
    joined = keyed.join(F.broadcast(cursor), ["schema_name", "table_name"], "inner")
    return (joined.where((F.col("_mark") == "") | (F.col("key") > F.col("_mark")))
            .select("change_seq", "key", "event_type", "row_key", "commit_timestamp"))


def window_head(changes: DataFrame, start: dt.datetime, timeout_ms: int,
                event: str = "*") -> DataFrame:
    """Per captured table, the greatest key in the window with its commit time.
    One row per table: the max over the keys above any mark is this head
    whenever the head is above the mark."""
    cand = changes.where(in_window("received_at", start, timeout_ms))
    if event != "*":
        cand = cand.where(F.col("event_type") == event)
    return (cand.groupBy("schema_name", "table_name")
            .agg(F.max_by(F.struct(change_key().alias("k"), "commit_timestamp"),
                          F.col("change_seq")).alias("head"))
            .select("schema_name", "table_name", F.col("head.k").alias("head_key"),
                    F.col("head.commit_timestamp").alias("head_at")))


def cursor_high_water(changes: DataFrame, cursors: DataFrame, start: dt.datetime,
                      timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Per watcher with a non-empty batch in the window: the greatest key, its
    commit time, and that key as idempotency key. Watchers in ``dlq`` get
    nothing. The change log is reduced to one head per table before the join
    with the cursor table, so no change row meets any cursor row."""
    heads = window_head(changes, start, timeout_ms)
    live = cursors.where(F.col("status") != "dlq")
    joined = live.join(heads, ["schema_name", "table_name"], "inner")
    return (joined.where((F.col("last_processed_pk") == "")
                         | (F.col("head_key") > F.col("last_processed_pk")))
            .select("watcher_id", F.col("head_key").alias("last_processed_pk"),
                    F.col("head_at").alias("last_processed_at"),
                    F.col("head_key").alias("idempotency_key")))


class CursorDeadLettered(RuntimeError):
    """The watcher's cursor is in status ``dlq``: it must not be read."""


def table_watch(changes: DataFrame, cursors: DataFrame, watcher_id: str,
                start: dt.datetime, event: str = "*", timeout_ms: int = DEFAULT_TIMEOUT_MS,
                max_events: int = DEFAULT_MAX_EVENTS) -> tuple[BoundedBatch, DataFrame]:
    """One resumable watch call: the first N changes of the watcher's table in
    the window with keys above its mark, and the advanced cursor row (the
    greatest key taken, its commit time, the key as idempotency key).

    The caller writes the batch first and the cursor after, so the mark never
    moves past rows that were not delivered."""
    check_limits(timeout_ms, max_events)
    cursor = cursors.where(F.col("watcher_id") == watcher_id)
    status = cursor.select("status").limit(1).collect()
    if status and status[0]["status"] == "dlq":
        raise CursorDeadLettered(f"cursor {watcher_id} is dead-lettered")
    mark = cursor.select("schema_name", "table_name",
                         F.col("last_processed_pk").alias("_mark"))
    cand = (changes.where(in_window("received_at", start, timeout_ms))
            .where(ChangePredicate(event).column_expr())
            .withColumn("_key", change_key())
            .join(F.broadcast(mark), ["schema_name", "table_name"], "inner")
            .where((F.col("_mark") == "") | (F.col("_key") > F.col("_mark"))))
    taken = first_n(cand, ["change_seq"], max_events)
    rows = taken.select("change_seq", "event_type", "row_key", "new_row", "old_row",
                        "received_at")
    head = taken.agg(F.max_by(F.struct(F.col("_key").alias("k"), "commit_timestamp"),
                              F.col("change_seq")).alias("h")).where(F.col("h").isNotNull())
    advanced = cursor.join(
        F.broadcast(head.withColumn("watcher_id", F.lit(watcher_id))), "watcher_id", "inner")
    advanced = advanced.select(
        "watcher_id", "schema_name", "table_name",
        F.col("h.k").alias("last_processed_pk"),
        F.col("h.commit_timestamp").alias("last_processed_at"),
        F.col("h.k").alias("idempotency_key"),
        F.lit("committed").alias("status"), "attempts", "updated_at")
    return BoundedBatch(rows, close_summary(rows, max_events), max_events), advanced


def cursor_lag(cursors: DataFrame, changes: DataFrame) -> DataFrame:
    """How far each watcher is behind: distinct changes of its table above its
    mark, the oldest arrival among them and the newest key.

    Distinct keys are counted per range bucket of ``change_seq`` and each
    mark reads the buckets above it from running sums (``items_above``), so
    no mark is joined with every pending change and a busy table is spread
    over its buckets. Marks are 20-digit keys or empty; any other mark text is
    compared as a string against its table's keys directly."""
    keys = (changes.groupBy("schema_name", "table_name", "change_seq")
            .agg(F.min("received_at").alias("received_at")))
    heads = keys.groupBy("schema_name", "table_name").agg(
        F.max("change_seq").alias("head_seq"))
    mark = F.col("last_processed_pk")
    numeric = mark.rlike("^[0-9]{20}$")
    as_long = F.when(mark == "", F.lit(-1).cast("long")).when(
        numeric, mark.cast("decimal(20,0)").cast("long"))
    regular = cursors.where((mark == "") | (numeric & as_long.isNotNull()))
    probes = regular.select("schema_name", "table_name", F.col("watcher_id").alias("pid"),
                            as_long.alias("v"))
    items = keys.select("schema_name", "table_name", F.col("change_seq").alias("v"),
                        F.col("received_at").alias("x"))
    counted = items_above(items, probes, ["schema_name", "table_name"], strict=True)
    counted = counted.select(F.col("pid").alias("watcher_id"), F.col("n").alias("lag"),
                             F.col("x_min").alias("oldest_pending_at"))
    odd = cursors.where(~((mark == "") | (numeric & as_long.isNotNull())))
    odd_counts = (odd.select("watcher_id", "schema_name", "table_name", "last_processed_pk")
                  .join(keys, ["schema_name", "table_name"], "inner")
                  .where(change_key() > F.col("last_processed_pk"))
                  .groupBy("watcher_id").agg(F.count(F.lit(1)).alias("lag"),
                                             F.min("received_at").alias("oldest_pending_at")))
    found = counted.unionByName(odd_counts)
    out = (cursors.join(found, "watcher_id", "left")
           .join(heads, ["schema_name", "table_name"], "left"))
    lag = F.coalesce(F.col("lag"), F.lit(0)).cast("bigint")
    return out.select(
        "watcher_id", "status", "last_processed_pk", lag.alias("lag"),
        F.when(lag > 0, F.col("oldest_pending_at")).alias("oldest_pending_at"),
        F.when(lag > 0, change_key("head_seq")).alias("head_pk"))


#: Chunks per table when the chunk width is derived from the data: at most
#: this many, and about one per ``KEYS_PER_CHUNK`` distinct keys below that.
TARGET_CHUNKS = 4096
KEYS_PER_CHUNK = 10_000
MAX_SLICES = 4096
#: Marks far above all keys count as lying in this chunk, so that its id fits a long.
MAX_CHUNK = 2**50
#: Parts that the watchers of one table are dealt into to walk its chunks.
WALK_PARTS = 32
SUMMARY_SCHEMA = ("schema_name string, table_name string, chunk long, watcher_id string, after long, last_seq long, "
                  "fill_out array<long>, closes array<long>, first_close array<long>")
ENTRY_SCHEMA = ("schema_name string, table_name string, chunk long, fill_in long, after long, watcher_id string, "
                "page_in long, open_cursor long, open_full boolean")
PATH_SCHEMA = ("schema_name string, table_name string, chunk long, fill_in long, after long, page long, "
               "cursor long, seqs array<long>")


def _simulate(seqs, copies, fill: int, page: int, size: int):
    """One watcher's paging over keys in order, from a fill and page number:
    each key takes up to the room left in the page; a page that fills up
    closes and the key's remaining copies are dropped. Runs of single keys
    are paged arithmetically; only keys with copies are stepped one by one."""
    copies = np.asarray(copies, dtype=np.int64)
    n = len(copies)
    pages = np.empty(n, dtype=np.int64)
    taken = np.ones(n, dtype=np.int64)
    multi = np.flatnonzero(copies > 1)
    start = 0
    for stop in list(multi) + [n]:
        run = stop - start
        if run > 0:
            pos = fill + np.arange(run, dtype=np.int64)
            pages[start:stop] = page + pos // size
            page, fill = page + (fill + run) // size, (fill + run) % size
        if stop < n:
            take = min(int(copies[stop]), size - fill)
            pages[stop] = page
            taken[stop] = take
            fill += take
            if fill == size:
                page, fill = page + 1, 0
        start = stop + 1
    return pages.tolist(), taken.tolist(), fill, page


def _summarise_chunk(size: int):
    """The paging of one chunk as a function of the fill it starts with: the fill it
    ends with, the pages it closes and the key that closes the first, for every
    starting fill. Watchers whose mark lies in the chunk get the same, from their
    mark on."""
    def run(group: tuple, keys: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        keys = keys.sort_values("change_seq", kind="stable")
        seqs, copies = keys["change_seq"].to_numpy(), keys["copies"].to_numpy().astype(np.int64)
        found = []
        if len(seqs):
            fill, closes = np.arange(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
            start = 0
            for stop in [*np.flatnonzero(copies > 1), len(copies)]:
                total = fill + (stop - start)
                closes, fill = closes + total // size, total % size
                if stop < len(copies):
                    total = fill + copies[stop]
                    closes, fill = closes + (total >= size), np.where(total >= size, 0, total)
                start = stop + 1
            first = np.searchsorted(np.cumsum(copies), size - np.arange(size))
            closing = np.append(seqs, -1)[first]
            found.append((*group, None, -1, int(seqs[-1]), fill.tolist(), closes.tolist(), closing.tolist()))
        for watcher, after in zip(starts["watcher_id"], starts["after"]):
            i = np.searchsorted(seqs, after, side="right")
            _, _, fill, page = _simulate(seqs[i:], copies[i:], 0, 0, size)
            found.append((*group, watcher, int(after), -1, [fill], [page], [-1]))
        return pd.DataFrame(found, columns=[c.split()[0] for c in SUMMARY_SCHEMA.split(", ")])
    return run


def _walk_chunks(chunks: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Walk some watchers of one table through its chunks, from their mark on: the
    fill and page each enters a chunk with, and the cursor of the page that is still
    open at the chunk's end, which a later chunk may fill."""
    columns = [c.split()[0] for c in ENTRY_SCHEMA.split(", ")]
    if not len(chunks) or not len(starts):
        return pd.DataFrame([], columns=columns)
    chunks = chunks.sort_values("chunk")
    numbers, own = chunks["chunk"].to_numpy(), starts["chunk"].to_numpy()
    fill, page = (np.array([x[0] for x in starts[c]], dtype=np.int64) for c in ("fill_out", "closes"))
    entered = []
    for number, fill_out, closes in zip(numbers, chunks["fill_out"], chunks["closes"]):
        on = np.flatnonzero(own < number)
        entered.append((on, fill[on], page[on]))
        page[on] += np.asarray(closes)[fill[on]]
        fill[on] = np.asarray(fill_out)[fill[on]]
    cursor, full = np.full(len(own), chunks["last_seq"].iloc[-1]), np.zeros(len(own), dtype=bool)
    watchers = starts["watcher_id"].to_numpy()
    table = {c: chunks[c].iloc[0] for c in columns[:2]}
    parts = []
    for number, closing, (on, fill_in, page_in) in zip(numbers[::-1], chunks["first_close"][::-1], entered[::-1]):
        parts.append(pd.DataFrame({**table, "chunk": number, "fill_in": fill_in, "after": -1, "watcher_id": watchers[on],
                                   "page_in": page_in, "open_cursor": cursor[on], "open_full": full[on]}))
        closed = np.asarray(closing)[fill_in]
        cursor[on] = np.where(closed >= 0, closed, cursor[on])
        full[on] |= closed >= 0
    parts.append(pd.DataFrame({**table, "chunk": own, "fill_in": 0, "after": starts["after"].to_numpy(),
                               "watcher_id": watchers, "page_in": 0, "open_cursor": cursor, "open_full": full}))
    return pd.concat(parts)[columns]


def _page_chunk(size: int):
    """The pages of one chunk for each fill and mark that watchers enter it with,
    numbered from 0. The last has no cursor yet if it isn't full."""
    def run(group: tuple, keys: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        keys = keys.sort_values("change_seq", kind="stable")
        seqs, copies = keys["change_seq"].to_numpy(), keys["copies"].to_numpy()
        found = []
        for fill_in, after in zip(entries["fill_in"], entries["after"]):
            i = np.searchsorted(seqs, after, side="right")
            pages, taken, _, open_page = _simulate(seqs[i:], copies[i:], int(fill_in), 0, size)
            rows, pages = np.repeat(seqs[i:], taken), np.repeat(np.asarray(pages, dtype=np.int64), taken)
            ends = [*(np.flatnonzero(np.diff(pages)) + 1), len(rows)] if len(rows) else []
            for start, end in zip([0, *ends], ends):
                closed = pages[start] < open_page
                found.append((*group, fill_in, after, pages[start], rows[end - 1] if closed else None, rows[start:end]))
        out = pd.DataFrame(found, columns=[c.split()[0] for c in PATH_SCHEMA.split(", ")])
        return out.astype({"cursor": "Int64"})
    return run


def watch_pages(changes: DataFrame, cursors: DataFrame, event: str = "*",
                max_events: int = DEFAULT_MAX_EVENTS,
                chunk_width: int | None = None, keys_per_chunk: int = KEYS_PER_CHUNK,
                heavy_keys: int | None = None) -> DataFrame:
    """Each watcher's call-and-resume loop replayed in one pass: pages of N
    changes above its mark, each with its cursor (greatest key) and reason.

    A page ends after N rows; the next page starts above its last key, so a
    copy split by a page end is dropped. Copies are folded into one
    ``(change_seq, copies)`` pair per key, and keys are cut into chunks of
    ``change_seq`` (``chunk_width`` wide, or by default about one per
    ``keys_per_chunk`` keys and at most ``TARGET_CHUNKS`` per table; a chunk
    holding more than ``heavy_keys`` keys is cut again into slices of its
    own range). Each chunk's paging is summarised once per table as a
    function of the fill it starts with, and watchers walk those small
    summaries. All that enter a chunk with the same fill share its pages, which
    are cut once; they meet the watchers last, so the result, which is as large as
    watchers times changes, is never shuffled."""
    check_limits(0, max_events)
    size = int(max_events)
    ship_with_tasks()
    work_root(changes.sparkSession)
    keys = (changes.where(ChangePredicate(event).column_expr())
            .groupBy("schema_name", "table_name", "change_seq")
            .agg(F.count(F.lit(1)).alias("copies")))
    tables_key = ["schema_name", "table_name"]
    if chunk_width is None:
        widths = bucket_widths(keys.withColumnRenamed("change_seq", "v"), tables_key,
                               TARGET_CHUNKS, keys_per_chunk)
    else:
        widths = keys.select(*tables_key).distinct().select(
            *tables_key, F.lit(0).cast("long").alias("_lo"),
            F.lit(int(chunk_width)).cast("long").alias("_w"))
    coarse = keys.join(widths, tables_key, "inner").withColumn(
        "_b", F.floor((F.col("change_seq") - F.col("_lo")) / F.col("_w")).cast("long"))
    # A coarse chunk holding a burst of keys is cut again into slices of its
    # own range. Chunk ids stay ordered by key: each coarse chunk owns a block
    # of MAX_SLICES + 2 ids, one per slice plus one below and one above them
    # for marks that fall outside the slices' keys.
    stats = (coarse.groupBy(*tables_key, "_b")
             .agg(F.count(F.lit(1)).alias("_c"), F.min("change_seq").alias("_vmin"),
                  F.max("change_seq").alias("_vmax"))
             .where(F.col("_c") > int(heavy_keys if heavy_keys is not None
                                      else 4 * keys_per_chunk)))
    slices = F.least(F.lit(MAX_SLICES), F.ceil(F.col("_c") / F.lit(keys_per_chunk)))
    span = (F.col("_vmax") - F.col("_vmin") + 1).cast("double") / slices

    def chunk_id(value: Column) -> Column:
        inside = F.least(F.floor((value - F.col("_vmin")).cast("double") / span), slices - 1)
        part = (F.when(F.col("_c").isNull(), F.lit(0))
                .when(value < F.col("_vmin"), F.lit(-1))
                .when(value > F.col("_vmax"), slices)
                .otherwise(inside))
        return (F.col("_b") * (MAX_SLICES + 2) + part + 1).cast("long")

    # Read by three passes below: computed once.
    folded = (coarse.join(stats, [*tables_key, "_b"], "left")
              .withColumn("chunk", chunk_id(F.col("change_seq")))
              .select(*tables_key, "change_seq", "copies", "chunk")
              .checkpoint())
    after = F.col("after")
    live = (cursors.where(F.col("status") != "dlq")
            .select("watcher_id", *tables_key, last_passed_seq(F.col("last_processed_pk")).alias("after"))
            .join(widths, tables_key)
            .withColumn("_b", F.least(F.floor((after - F.col("_lo")) / F.col("_w")), F.lit(MAX_CHUNK)).cast("long"))
            .join(stats, [*tables_key, "_b"], "left")
            .select("watcher_id", *tables_key, "after",
                    F.when(after < 0, F.lit(-1).cast("long")).otherwise(chunk_id(after)).alias("chunk")))
    chunk = [*tables_key, "chunk"]
    summaries = (folded.groupBy(*chunk).cogroup(live.groupBy(*chunk))
                 .applyInPandas(_summarise_chunk(size), SUMMARY_SCHEMA).checkpoint())
    parts = F.explode(F.sequence(F.lit(0), F.lit(WALK_PARTS - 1)))
    walkers = [*tables_key, "part"]
    entries = (summaries.where("watcher_id IS NULL").withColumn("part", parts).groupBy(*walkers)
               .cogroup(summaries.where("watcher_id IS NOT NULL")
                        .withColumn("part", F.pmod(F.hash("watcher_id"), F.lit(WALK_PARTS))).groupBy(*walkers))
               .applyInPandas(_walk_chunks, ENTRY_SCHEMA).checkpoint())
    state = [*chunk, "fill_in", "after"]
    pages = (folded.groupBy(*chunk).cogroup(entries.select(*state).distinct().groupBy(*chunk))
             .applyInPandas(_page_chunk(size), PATH_SCHEMA))
    full = F.col("cursor").isNotNull() | F.col("open_full")
    # Small tables with a large result: as many tasks as set, however few bytes each reads.
    tasks = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries.repartition(tasks, *state).join(pages.repartition(tasks, *state), state).select(
        "watcher_id", (F.col("page_in") + F.col("page")).alias("page"), F.explode("seqs").alias("change_seq"),
        change_key(F.coalesce("cursor", "open_cursor")).alias("page_cursor"),
        F.when(full, F.lit("max_events")).otherwise(F.lit("timeout")).alias("closed_reason"))


def keyed_watch(changes: DataFrame, schema: str, table: str, key_column: str, start: dt.datetime,
                mark: str = "", idempotency_column: str | None = None,
                predicate: ChangePredicate | None = None, timeout_ms: int = DEFAULT_TIMEOUT_MS,
                max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """A resumable watch whose position is a text column of the watched rows
    instead of the log position: the first N matching changes with a key above
    ``mark`` (an empty mark passes all; a row without a text key has key '').

    Every row carries ``next_mark``, the greatest key taken, its row's
    ``next_idempotency_key``, and the ``closed_reason``; an empty batch is one
    row of nulls carrying these. Write the batch first and save the mark after."""
    check_limits(timeout_ms, max_events)
    columns = ["change_seq", "event_type", "row_key", "key", "new_row", "old_row", "received_at"]
    found = (changes.where((F.col("schema_name") == schema) & (F.col("table_name") == table)
                           & in_window("received_at", start, timeout_ms))
             .where((predicate or ChangePredicate()).column_expr())
             .withColumn("key", image_text(key_column))
             .withColumn("_once", image_text(idempotency_column or key_column)))
    if mark:
        found = found.where(F.col("key") > mark)
    packed = first_n(found, ["change_seq"], max_events).agg(
        F.collect_list(F.struct(*columns)).alias("_r"),
        F.max_by(F.struct("key", "_once"), F.struct("key", -F.col("change_seq"))).alias("_last"))
    return packed.select(
        F.explode_outer("_r").alias("_x"),
        F.coalesce("_last.key", F.lit(mark)).alias("next_mark"),
        F.coalesce("_last._once", F.lit("")).alias("next_idempotency_key"),
        F.when(F.size("_r") == int(max_events), F.lit("max_events"))
        .otherwise(F.lit("timeout")).alias("closed_reason")).select(
        "_x.*", "next_mark", "next_idempotency_key", "closed_reason")


# ---------------------------------------------------------------- saved watch

TAKEN = ("change_seq long, call long, event_type string, row_key string, key string, once string, "
         "mark_after string, closed_reason string")
#: Matching changes that one step of a saved watch looks at.
STEP_CHANGES = 200_000


def image_text(column: str) -> Column:
    """A column of the image that filters read, if it holds a text, else ''."""
    value = value_at(effective_image(), column)
    return F.coalesce(F.when(json_kind(value) == "string", as_string(value)), F.lit(""))


def take_calls(batches: Iterator[pd.DataFrame], mark: str, call: int, max_events: int,
               step: int) -> Iterator[pd.DataFrame]:
    """Cuts changes in order into calls of ``max_events`` with a key above the mark
    that the call before left. The last call stays open if all ``step`` changes
    asked for came, as more may follow; then it is left to the next step."""
    held: list[tuple] = []
    seen = 0

    def closed(reason: str) -> pd.DataFrame:
        taken = pd.DataFrame(held, columns=["change_seq", "event_type", "row_key", "key", "once"])
        return taken.assign(call=call, mark_after=max(taken["key"]), closed_reason=reason)[
            ["change_seq", "call", "event_type", "row_key", "key", "once", "mark_after", "closed_reason"]]

    for batch in batches:
        seen += len(batch)
        for row in batch.itertuples(index=False, name=None):
            if mark and row[3] <= mark:
                continue
            held.append(row)
            if len(held) == max_events:
                full = closed("max_events")
                yield full
                mark, call, held = full["mark_after"].iloc[0], call + 1, []
    if held and seen < step:
        yield closed("timeout")


def saved_watch(changes: DataFrame, schema: str, table: str, key_column: str, run_dir: str,
                predicate: ChangePredicate | None = None, idempotency_column: str | None = None,
                max_events: int = DEFAULT_MAX_EVENTS, step: int = STEP_CHANGES) -> DataFrame:
    """Run a watch call after call until it has caught up with the log, and save
    where it stands in ``run_dir``.

    Each call takes the first ``max_events`` matching changes whose ``key_column``,
    a text of the caller's own, lies above the saved mark; the mark then becomes the
    greatest key taken. Steps of at most ``step`` changes are paged in one task each,
    as every call depends on the one before. A step writes its changes first and the
    mark after, so a stop between the two only repeats the step into the same
    folder. Returns all changes taken so far, by this run and earlier ones."""
    ship_with_tasks()
    check_limits(0, max_events)
    spark, step = changes.sparkSession, max(step, int(max_events))
    found = (changes.where((F.col("schema_name") == schema) & (F.col("table_name") == table))
             .where((predicate or ChangePredicate()).column_expr())
             .select("change_seq", "event_type", "row_key", image_text(key_column).alias("key"),
                     image_text(idempotency_column or key_column).alias("once")))
    while True:
        saved = read_if_exists(spark, f"{run_dir}/cursor")
        last = saved.orderBy(F.desc("call")).first() if saved is not None else None
        mark, call, seq = (last["mark"], last["call"] + 1, last["change_seq"]) if last else ("", 0, None)
        after = found if seq is None else found.where(F.col("change_seq") > seq)
        above = after.where(F.col("key") > mark) if mark else after
        target = f"{run_dir}/taken/first_call={call}"
        (above.dropDuplicates(["change_seq"]).orderBy("change_seq").limit(step)
         .mapInPandas(partial(take_calls, mark=mark, call=call, max_events=int(max_events), step=step), TAKEN)
         .write.mode("overwrite").parquet(target))
        end = spark.read.schema(TAKEN).parquet(target).groupBy("call").agg(
            F.max("change_seq").alias("change_seq"), F.first("mark_after").alias("mark"),
            F.max_by("once", F.struct("key", -F.col("change_seq"))).alias("idempotency_key"),
            F.first("closed_reason").alias("closed_reason")).orderBy(F.desc("call")).limit(1)
        if (closing := end.first()) is None:
            break
        end.write.mode("append").parquet(f"{run_dir}/cursor")
        if closing["closed_reason"] == "timeout":
            break
    return spark.read.schema(TAKEN).parquet(f"{run_dir}/taken/*").drop("once")
