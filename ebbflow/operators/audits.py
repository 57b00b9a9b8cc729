"""Health checks over the stored feeds: daily rates, and what was lost.

Each compares what one table promises with what another received: outbox rows
with the messages on their channels, watcher marks with late changes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbflow.functions.ordered import value_slices
from ebbflow.functions.stats import rate, wilson_high, wilson_low
from ebbflow.functions.times import utc_date
from ebbflow.operators.outbox import settled_ids
from ebbflow.operators.watch import last_passed_seq
from ebbflow.session import ship_with_tasks

def daily_rates(outbox: DataFrame, dead_letters: DataFrame, messages: DataFrame,
                changes: DataFrame, trials: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per UTC day and measure: successes among the day's trials, with the 95%
    Wilson interval. Copies of a change count once, at its first receipt."""
    dead = settled_ids(dead_letters).withColumn("_dead", F.lit(True))
    sent = (messages.groupBy("message_id")
            .agg(F.min("received_at").alias("at"), F.count(F.lit(1)).alias("copies")))
    first = (changes.groupBy("change_seq")
             .agg(F.min("commit_timestamp").alias("at"), F.min("received_at").alias("received")))
    delay = F.unix_micros("received") - F.unix_micros("at")

    def counted(rows: DataFrame, measure: str, at: str, success: Column) -> DataFrame:
        return (rows.select(utc_date(at).alias("day"), success.alias("_ok")).groupBy("day")
                .agg(F.count_if("_ok").alias("successes"), F.count(F.lit(1)).alias("trials"))
                .withColumn("measure", F.lit(measure)))

    parts = [
        counted(outbox, "outbox_acknowledged", "inserted_at", F.col("forwarded_at").isNotNull()),
        counted(outbox.join(dead, "id", "left"), "outbox_dead_lettered", "inserted_at",
                F.col("_dead").isNotNull()),
        counted(sent, "messages_redelivered", "at", F.col("copies") > 1),
        counted(first, "changes_late", "at", delay > int(late_ms) * 1000),
        counted(trials, "trials_missed", "started_at", ~F.col("observed")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    k, n = F.col("successes"), F.col("trials")
    return out.select("day", "measure", "successes", "trials", rate(k, n).alias("rate"),
                      wilson_low(k, n).alias("ci_low"), wilson_high(k, n).alias("ci_high"))


def delivery_audit(outbox: DataFrame, dead_letters: DataFrame, messages: DataFrame) -> DataFrame:
    """Each outbox row's settled state against the receipts on its channel:
    ``lost`` when acknowledged but never received, ``delivered_anyway`` when
    dead-lettered but received, ``unacknowledged`` when received but still owed.

    Receipts are counted per message and channel before they meet the outbox."""
    per_channel = messages.groupBy(F.col("message_id").alias("id"), "channel").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"))
    dead = settled_ids(dead_letters).withColumn("_dead", F.lit(True))
    here = F.col("channel") == F.col("destination")
    rows = (outbox.select("id", "destination", F.col("forwarded_at").isNotNull().alias("_acked"))
            .join(per_channel, "id", "left")
            .groupBy("id", "destination", "_acked")
            .agg(F.coalesce(F.sum(F.when(here, F.col("n"))), F.lit(0)).alias("receipts"),
                 F.coalesce(F.sum(F.when(~here, F.col("n"))), F.lit(0)).alias("misrouted"),
                 F.min(F.when(here, F.col("first"))).alias("first_received_at"))
            .join(dead, "id", "left"))
    state = (F.when(F.col("_dead"), F.lit("dead_lettered"))
             .when(F.col("_acked"), F.lit("forwarded")).otherwise(F.lit("pending")))
    received = F.col("receipts") > 0
    verdict = (F.when(received & (F.col("state") == "dead_lettered"), F.lit("delivered_anyway"))
               .when(received & (F.col("state") == "pending"), F.lit("unacknowledged"))
               .when(~received & (F.col("state") == "forwarded"), F.lit("lost"))
               .otherwise(F.lit("ok")))
    return rows.withColumn("state", state).select(
        "id", "destination", "state", "receipts", "misrouted", "first_received_at",
        verdict.alias("verdict"))


PASSED = "watcher_id string, n long, first long, last long"


def _passed_keys(changes: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
    """For each mark (key ``v``, time ``at``): how many changes of one slice up to
    ``v`` arrived after ``at``, times the mark's ``sign``, and the first and last
    arrival among them.

    The changes up to a key are a few blocks whose lengths are powers of two, so
    each length is sorted once by arrival and searched for all marks together."""
    changes = changes.sort_values("v", kind="stable")
    arrived = np.sort(changes["at"].to_numpy())
    n = len(arrived)
    rank = np.empty(n, dtype=np.int64)
    rank[np.argsort(changes["at"].to_numpy(), kind="stable")] = np.arange(n)
    levels = n.bit_length()
    upto = np.searchsorted(changes["v"].to_numpy(), marks["v"].to_numpy(), side="right")
    upto = np.where(upto == n, 1 << levels, upto)
    after = np.searchsorted(arrived, marks["at"].to_numpy(), side="right")
    count, first, last = np.zeros(len(marks), np.int64), np.full(len(marks), n), np.full(len(marks), -1)
    for level in range(levels + 1):
        asked = np.flatnonzero((upto >> level) & 1)
        if len(asked):
            # A block's ranks lie together: its number, times n, is added to each.
            ranks = np.sort((np.arange(n) >> level) * n + rank)
            block = (upto[asked] >> level) - 1
            low = np.searchsorted(ranks, block * n + after[asked])
            high = np.searchsorted(ranks, (block + 1) * n)
            some = high > low
            asked, low, high = asked[some], low[some], high[some]
            count[asked] += high - low
            first[asked] = np.minimum(first[asked], ranks[low] % n)
            last[asked] = np.maximum(last[asked], ranks[high - 1] % n)
    found = count > 0
    return pd.DataFrame({"watcher_id": marks["watcher_id"][found], "n": (count * marks["sign"].to_numpy())[found],
                         "first": arrived[first[found]], "last": arrived[last[found]]})


def watch_loss_audit(cursors: DataFrame, commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Per watcher, the changes that arrived after its mark had passed their
    key, so that a resumed watch skipped them.

    While a mark stands, it loses the changes up to its key that arrive: those that
    arrive after it was set, less those that arrive after the next one was set. So
    no watcher meets each change. A table's changes are cut into slices by key, and
    a mark is counted in the slices that still received changes after it."""
    ship_with_tasks()
    tables = ["schema_name", "table_name"]
    arrived = changes.groupBy(*tables, "change_seq").agg(F.min("received_at").alias("at")).select(
        *tables, F.col("change_seq").alias("v"), F.unix_micros("at").alias("at"))
    sliced = value_slices(arrived, tables)
    slices = (sliced.groupBy(*tables, F.col("slice").alias("_slice"))
              .agg(F.min("v").alias("_least"), F.max("at").alias("_latest")))

    by_time = Window.partitionBy("watcher_id").orderBy("at")
    marks = (commits.select("watcher_id", last_passed_seq(F.col("last_processed_pk")).alias("v"),
                            F.unix_micros("requested_at").alias("at"))
             .groupBy("watcher_id", "at").agg(F.max("v").alias("v"))
             .withColumn("before", F.max("v").over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
             .where("v >= 0 AND (before IS NULL OR v > before)"))
    signed = marks.select("watcher_id", "v", "at", F.lit(1).alias("sign")).unionByName(
        marks.select("watcher_id", F.lag("v").over(by_time).alias("v"), "at", F.lit(-1).alias("sign")).where(
            "v IS NOT NULL"))
    asked = (signed.join(cursors.select("watcher_id", *tables), "watcher_id")
             .join(F.broadcast(slices), tables).where("v >= _least AND at < _latest"))
    asked = asked.select(*tables, "_slice", "watcher_id", "v", "at", "sign")
    lost = (sliced.groupBy(*tables, "slice").cogroup(asked.groupBy(*tables, "_slice"))
            .applyInPandas(_passed_keys, PASSED)
            .groupBy("watcher_id").agg(F.sum("n").alias("lost"), F.min("first").alias("first"),
                                       F.max("last").alias("last")))
    return cursors.select("watcher_id").join(lost, "watcher_id", "left").select(
        "watcher_id", F.coalesce("lost", F.lit(0)).cast("long").alias("lost"),
        F.timestamp_micros("first").alias("first_lost_at"), F.timestamp_micros("last").alias("last_lost_at"))
