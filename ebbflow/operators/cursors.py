"""Advancing watcher cursors with idempotency and monotonic checks.

A request to advance a watcher's mark gets the first verdict that holds
against the cursor state before it: ``dlq_terminal`` when the cursor is
dead-lettered; ``deduped`` when the cursor's idempotency key is set and equal
to the request's; ``non_monotonic`` when the cursor's mark is set and the
requested key is not above it (plain string order); else ``committed``,
which moves the mark, its time and idempotency key, and sets the status.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbflow.functions.ordered import PER_BUCKET, bucket_widths
from ebbflow.session import ship_with_tasks

def verdict(status: Column, mark: Column, idem: Column, key: Column, req_idem: Column) -> Column:
    return (F.when(status == "dlq", F.lit("dlq_terminal"))
            .when((idem != "") & (idem == req_idem), F.lit("deduped"))
            .when((mark != "") & (key <= mark), F.lit("non_monotonic"))
            .otherwise(F.lit("committed")))


def cursor_advance(cursors: DataFrame, commits: DataFrame) -> DataFrame:
    """Merge each watcher's latest request (by ``requested_at``, then larger
    ``commit_id``) into the cursor table, with its verdict; watchers without
    a request keep their row with a null verdict, and requests for unknown
    watchers are dropped."""
    latest = commits.groupBy("watcher_id").agg(F.max_by(
        F.struct(F.col("last_processed_pk").alias("a_pk"),
                 F.col("last_processed_at").alias("a_at"),
                 F.col("idempotency_key").alias("a_idem")),
        F.struct("requested_at", "commit_id")).alias("a"))
    joined = cursors.join(latest, "watcher_id", "left")
    v = F.when(F.col("a").isNotNull(), verdict(
        F.col("status"), F.col("last_processed_pk"), F.col("idempotency_key"),
        F.col("a.a_pk"), F.col("a.a_idem")))
    joined = joined.withColumn("verdict", v)
    moved = F.col("verdict") == "committed"
    return joined.select(
        "watcher_id",
        F.when(moved, F.col("a.a_pk")).otherwise(F.col("last_processed_pk"))
        .alias("last_processed_pk"),
        F.when(moved, F.col("a.a_at")).otherwise(F.col("last_processed_at"))
        .alias("last_processed_at"),
        F.when(moved, F.col("a.a_idem")).otherwise(F.col("idempotency_key"))
        .alias("idempotency_key"),
        F.when(moved, F.lit("committed")).otherwise(F.col("status")).alias("status"),
        "verdict")


REPLAY_SCHEMA = ("commit_id long, watcher_id string, verdict string, mark_after string, "
                 "mark_at timestamp, idem_after string, status_after string")


def _replay_one_watcher(frame: pd.DataFrame) -> pd.DataFrame:
    """Apply one watcher's requests in order; the exact, sequential rule."""
    frame = frame.sort_values(["requested_at", "commit_id"], kind="stable")
    first = frame.iloc[0]
    status, mark = first["status0"], first["mark0"]
    mark_at, idem = first["at0"], first["idem0"]
    out = []
    for row in frame.itertuples(index=False):
        if status == "dlq":
            v = "dlq_terminal"
        elif idem != "" and idem == row.idempotency_key:
            v = "deduped"
        elif mark != "" and row.last_processed_pk <= mark:
            v = "non_monotonic"
        else:
            v = "committed"
            mark, mark_at, idem = row.last_processed_pk, row.last_processed_at, row.idempotency_key
            status = "committed"
        out.append((row.commit_id, row.watcher_id, v, mark, mark_at, idem, status))
    cols = ["commit_id", "watcher_id", "verdict", "mark_after", "mark_at", "idem_after",
            "status_after"]
    frame = pd.DataFrame(out, columns=cols)
    for c in ["watcher_id", "verdict", "mark_after", "idem_after", "status_after"]:
        frame[c] = frame[c].astype(object)
    return frame


def cursor_commit_replay(cursors: DataFrame, commits: DataFrame,
                         per_bucket: int = PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Apply every request in request order; returns each request's verdict
    and mark after it, and the final cursor table.

    The mark after a run of requests is the running maximum of the requested
    keys as long as every request that raises the maximum commits; the
    idempotency key in force is then that of the request that first reached
    the maximum. Both come from running window aggregates per watcher. A
    watcher where a raising request is blocked as a duplicate breaks that
    rule; only such watchers are replayed one request at a time."""
    base = cursors.select(
        "watcher_id", F.col("status").alias("status0"), F.col("last_processed_pk").alias("mark0"),
        F.col("last_processed_at").alias("at0"), F.col("idempotency_key").alias("idem0"))
    reqs = commits.join(base, "watcher_id", "left")
    unknown = reqs.where(F.col("status0").isNull()).select(
        "commit_id", "watcher_id", F.lit("no_cursor").alias("verdict"),
        F.lit(None).cast("string").alias("mark_after"))
    known = reqs.where(F.col("status0").isNotNull())

    # The best request before each one: greatest key, earliest on ties. A
    # running maximum is split into request-time buckets (sized from each
    # watcher's range and count, see bucket_widths): the maximum of the
    # earlier buckets (a short window over one row per bucket) combined with
    # the running maximum inside the row's own bucket.
    item = F.struct(
        F.struct(F.col("last_processed_pk").alias("pk"),
                 (-F.unix_micros("requested_at")).alias("t"),
                 (-F.col("commit_id")).alias("c")).alias("key"),
        F.struct("last_processed_pk", "idempotency_key", "last_processed_at").alias("val"))
    widths = bucket_widths(known.select("watcher_id", F.unix_micros("requested_at").alias("v")),
                           ["watcher_id"], per_bucket=per_bucket)
    known = known.join(widths, "watcher_id", "inner")
    bucket = F.floor((F.unix_micros("requested_at") - F.col("_lo")) / F.col("_w")).cast("long")
    known = known.withColumn("_b", bucket).withColumn("_item", item).drop("_lo", "_w")
    per_bucket = known.groupBy("watcher_id", "_b").agg(F.max("_item").alias("_bmax"))
    earlier = Window.partitionBy("watcher_id").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    before_bucket = per_bucket.select("watcher_id", "_b", F.max("_bmax").over(earlier)
                                      .alias("_pmax"))
    inside = Window.partitionBy("watcher_id", "_b").orderBy("requested_at", "commit_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    known = (known.withColumn("_imax", F.max("_item").over(inside))
             .join(before_bucket, ["watcher_id", "_b"], "inner"))
    scanned = known.withColumn("prev", F.greatest("_imax", "_pmax")["val"])
    raised = (F.col("prev").isNotNull() & (F.col("prev.last_processed_pk") > F.col("mark0"))
              & (F.col("status0") != "dlq"))
    mark = F.when(raised, F.col("prev.last_processed_pk")).otherwise(F.col("mark0"))
    idem = F.when(raised, F.col("prev.idempotency_key")).otherwise(F.col("idem0"))
    at = F.when(raised, F.col("prev.last_processed_at")).otherwise(F.col("at0"))
    status = F.when(F.col("status0") == "dlq", F.lit("dlq")).when(raised, F.lit("committed")) \
        .otherwise(F.col("status0"))
    scanned = scanned.select("*", mark.alias("m"), idem.alias("i"), at.alias("t"),
                             status.alias("s"))
    v = verdict(F.col("s"), F.col("m"), F.col("i"), F.col("last_processed_pk"),
                F.col("idempotency_key"))
    scanned = scanned.withColumn("verdict", v)
    blocked = (F.col("verdict") == "deduped") & ((F.col("m") == "")
                                                  | (F.col("last_processed_pk") > F.col("m")))
    broken = scanned.where(blocked).select("watcher_id").distinct()

    committed = F.col("verdict") == "committed"
    fast = scanned.join(broken, "watcher_id", "left_anti").select(
        "commit_id", "watcher_id", "verdict",
        F.when(committed, F.col("last_processed_pk")).otherwise(F.col("m")).alias("mark_after"),
        F.when(committed, F.col("last_processed_at")).otherwise(F.col("t")).alias("mark_at"),
        F.when(committed, F.col("idempotency_key")).otherwise(F.col("i")).alias("idem_after"),
        F.when(committed, F.lit("committed")).otherwise(F.col("s")).alias("status_after"),
        "requested_at")

    ship_with_tasks()
    slow_in = known.join(broken, "watcher_id", "left_semi").select(
        "commit_id", "watcher_id", "last_processed_pk", "last_processed_at", "idempotency_key",
        "requested_at", "status0", "mark0", "at0", "idem0")
    slow = slow_in.groupBy("watcher_id").applyInPandas(_replay_one_watcher, REPLAY_SCHEMA)
    slow = slow.join(commits.select("commit_id", "requested_at"), "commit_id", "left")
    steps = fast.unionByName(slow)

    per_request = steps.select("commit_id", "watcher_id", "verdict", "mark_after").unionByName(
        unknown)
    last = steps.groupBy("watcher_id").agg(F.max_by(
        F.struct("mark_after", "mark_at", "idem_after", "status_after"),
        F.struct("requested_at", "commit_id")).alias("z"))
    final = cursors.join(last, "watcher_id", "left").select(
        "watcher_id", "schema_name", "table_name",
        F.coalesce(F.col("z.mark_after"), F.col("last_processed_pk")).alias("last_processed_pk"),
        F.when(F.col("z").isNotNull(), F.col("z.mark_at")).otherwise(F.col("last_processed_at"))
        .alias("last_processed_at"),
        F.coalesce(F.col("z.idem_after"), F.col("idempotency_key")).alias("idempotency_key"),
        F.coalesce(F.col("z.status_after"), F.col("status")).alias("status"),
        "attempts", "updated_at")
    return per_request, final

