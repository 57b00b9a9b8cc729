"""Live bounded watches and subscriptions, and resumable per-watcher streams.

A bounded live call writes at most N rows to its sink, in key order within
each micro-batch, and stops on count or on its deadline. Rows are written
once per micro-batch id: a replayed micro-batch overwrites its own output
folder, so a restart never duplicates a row. Because a checkpoint also
consumes the rows beyond the cap, a capped call resumes from a key mark, not
from source offsets.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.operators.changes import ChangePredicate
from ebbflow.operators.channels import SubscriptionDenied, is_member, topic_tenant_of
from ebbflow.operators.watch import change_key, check_limits, in_window
from ebbflow.session import read_if_exists
from ebbflow.streaming.runner import for_each_batch, run_to_end


class CappedSink:
    """Appends each micro-batch's first rows by ``order`` until ``cap`` rows
    were written in all; each micro-batch goes to its own folder, replaced
    when the micro-batch is replayed."""

    def __init__(self, path: str, order: list[str], cap: int):
        self.path, self.order, self.cap = path, order, int(cap)
        self.reached = False

    def written_before(self, spark: SparkSession, batch_id: int) -> int:
        done = read_if_exists(spark, self.path)
        if done is None:
            return 0
        return done.where(F.col("batch_id") < batch_id).count()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.written_before(spark, batch_id)
        remaining = self.cap - before
        if remaining <= 0:
            self.reached = True
            return
        target = os.path.join(self.path, f"batch_id={batch_id}")
        batch.orderBy(*self.order).limit(remaining).write.mode("overwrite").parquet(target)
        self.reached = before + spark.read.parquet(target).count() >= self.cap


def _bounded_run(stream: DataFrame, sink: CappedSink, checkpoint: str,
                 timeout_s: float | None, available_now: bool) -> DataFrame:
    spark = stream.sparkSession
    start = for_each_batch(stream, sink, checkpoint, available_now=available_now,
                           processing_time="1 second")
    run_to_end(start, timeout_s, should_stop=lambda: sink.reached)
    written = read_if_exists(spark, sink.path)
    n = 0 if written is None else written.count()
    reason = "max_events" if n >= sink.cap else "timeout"
    summary = spark.createDataFrame([(n, reason)], "rows long, closed_reason string")
    summary.write.mode("overwrite").json(os.path.join(os.path.dirname(sink.path), "summary"))
    return summary


def watch_stream(changes: DataFrame, schema: str, table: str, predicate: ChangePredicate,
                 start: dt.datetime, timeout_ms: int, max_events: int, sink_path: str,
                 checkpoint: str, wall_timeout_s: float | None = None,
                 available_now: bool = True) -> DataFrame:
    """Live bounded watch over a change stream: the first N matching changes
    of ``schema.table`` in the window go to the sink; returns the one-row
    summary with the close reason, written also when nothing arrived."""
    check_limits(timeout_ms, max_events)
    cand = (changes.where((F.col("schema_name") == schema) & (F.col("table_name") == table)
                          & in_window("received_at", start, timeout_ms))
            .where(predicate.column_expr())
            .select("change_seq", "event_type", "row_key", "new_row", "old_row", "received_at"))
    sink = CappedSink(sink_path, ["change_seq"], max_events)
    return _bounded_run(cand, sink, checkpoint, wall_timeout_s, available_now)


def subscribe_stream(messages: DataFrame, memberships: DataFrame, user_id: str | None,
                     channel: str, event: str | None, start: dt.datetime, timeout_ms: int,
                     max_events: int, sink_path: str, checkpoint: str, private: bool = False,
                     wall_timeout_s: float | None = None,
                     available_now: bool = True) -> DataFrame:
    """Live bounded subscription to one channel, authorized before the stream
    starts; a denied private subscription raises and writes nothing."""
    check_limits(timeout_ms, max_events)
    if private and not is_member(memberships, user_id, topic_tenant_of(channel)):
        raise SubscriptionDenied(f"user {user_id} may not subscribe to {channel}")
    cand = messages.where((F.col("channel") == channel)
                          & in_window("received_at", start, timeout_ms))
    if event is not None:
        cand = cand.where(F.col("event") == event)
    cand = cand.select("msg_seq", "message_id", "event",
                       F.coalesce(F.col("payload"), F.lit("{}")).alias("payload"), "received_at")
    sink = CappedSink(sink_path, ["msg_seq"], max_events)
    return _bounded_run(cand, sink, checkpoint, wall_timeout_s, available_now)


# ------------------------------------------------------------ resumable watch

PASSED_COLS = ["watcher_id", "change_seq", "event_type", "row_key", "commit_timestamp"]
TABLE = ["schema_name", "table_name"]
#: Parts that a table's changes are dealt into when they meet its watchers.
TABLE_PARTS = 64


#: Micro-batches after which the marks of all watchers are written again.
FULL_MARKS_EVERY = 16


class SavedMarks:
    """The mark of every watcher before and after each micro-batch.

    A micro-batch adds the marks it raised; every ``FULL_MARKS_EVERY``th also
    repeats all others. So a micro-batch writes what changed and reads a bounded
    number of folders, however many watchers there are and however long the
    stream runs. A replayed micro-batch replaces its own folder.
    """

    def __init__(self, path: str, cursors: DataFrame):
        self.path = path
        self.initial = cursors.where(F.col("status") != "dlq").select(
            "watcher_id", "schema_name", "table_name", F.col("last_processed_pk").alias("mark"),
            F.col("last_processed_at").alias("mark_at"))

    def before(self, batch_id: int) -> DataFrame:
        """The marks that ``batch_id`` starts from. A watcher without a saved mark,
        such as one added between two runs, starts from the cursor table."""
        saved = read_if_exists(self.initial.sparkSession, self.path)
        if batch_id == 0 or saved is None:
            return self.initial
        full = (batch_id - 1) // FULL_MARKS_EVERY * FULL_MARKS_EVERY
        latest = saved.where(F.col("batch_id").between(full, batch_id - 1)).groupBy("watcher_id").agg(
            F.max_by(F.struct("mark", "mark_at"), "batch_id").alias("saved"))
        known = F.col("saved").isNotNull()
        return self.initial.join(latest, "watcher_id", "left").select(
            "watcher_id", "schema_name", "table_name",
            F.when(known, F.col("saved.mark")).otherwise(F.col("mark")).alias("mark"),
            F.when(known, F.col("saved.mark_at")).otherwise(F.col("mark_at")).alias("mark_at"))

    def save(self, batch_id: int, passed: DataFrame) -> None:
        """Raises marks to the greatest key ``k`` passed in this micro-batch."""
        marks = passed.groupBy("watcher_id").agg(
            F.max("k").alias("mark"), F.max_by("commit_timestamp", "k").alias("mark_at"))
        if batch_id % FULL_MARKS_EVERY == 0:
            others = self.before(batch_id).join(marks, "watcher_id", "left_anti")
            marks = marks.unionByName(others.select("watcher_id", "mark", "mark_at"))
        marks.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

    def final(self) -> DataFrame:
        saved = read_if_exists(self.initial.sparkSession, self.path)
        last = saved.agg(F.max("batch_id")).first()[0] if saved is not None else None
        return self.before(0 if last is None else last + 1)


def resumable_watch(changes: DataFrame, cursors: DataFrame, sink_path: str, checkpoint: str,
                    wall_timeout_s: float | None = None, available_now: bool = True,
                    key: Column | None = None, predicate: ChangePredicate | None = None) -> DataFrame:
    """Follow every live watcher's table as a stream, dropping replays.

    ``key`` orders the changes of a table and tells replays apart: by default the
    padded change number, or any text of the caller's own, such as a column of the
    row image. Keys compare as text; a change without one is left out.
    ``predicate`` keeps matching changes only.

    A micro-batch passes the changes whose key is above the mark it began with,
    once per key, and raises each mark to the greatest key passed (see
    ``SavedMarks``). The sink holds each change once, and which watchers took what
    follows each mark they had; ``passed_changes`` reads one row per watcher and
    change from it. A replayed micro-batch starts from the same marks and
    overwrites its own output, so a restart adds no rows. Returns the passed rows
    after the run and writes the final marks."""
    spark = changes.sparkSession
    root = os.path.dirname(sink_path.rstrip("/"))
    marks = SavedMarks(os.path.join(root, "mark_versions"), cursors)
    keyed = changes if predicate is None else changes.where(predicate.column_expr())
    keyed = keyed.select("schema_name", "table_name", *PASSED_COLS[1:],
                         (change_key() if key is None else key).alias("k")).where("k IS NOT NULL")

    def step(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(sink_path, "changes", f"batch_id={batch_id}")
        batch.dropDuplicates([*TABLE, "k"]).write.mode("overwrite").parquet(target)
        heads = spark.read.schema(batch.schema).parquet(target).groupBy(*TABLE).agg(
            F.max("k").alias("k"), F.max_by("commit_timestamp", "k").alias("commit_timestamp"))
        # Who passes anything passes the head of its table, so no watcher meets each change.
        raised = (marks.before(batch_id).join(F.broadcast(heads), TABLE)
                  .where((F.col("mark") == "") | (F.col("k") > F.col("mark")))
                  .select("watcher_id", *TABLE, F.col("mark").alias("above"), "k", "commit_timestamp"))
        target = os.path.join(sink_path, "watchers", f"batch_id={batch_id}")
        raised.write.mode("overwrite").parquet(target)
        marks.save(batch_id, spark.read.schema(raised.schema).parquet(target))

    run_to_end(for_each_batch(keyed, step, checkpoint, available_now=available_now,
                              processing_time="1 second"), wall_timeout_s)
    (marks.final().select("watcher_id", F.col("mark").alias("last_processed_pk"),
                          F.col("mark_at").alias("last_processed_at"))
     .write.mode("overwrite").parquet(os.path.join(root, "marks")))
    return passed_changes(spark, sink_path)


def passed_changes(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row per watcher and change that ``resumable_watch`` passed to it, read from
    its sink. The changes of a table are dealt into parts, each with a copy of its
    watchers, as the rows are as many as watchers times changes."""
    taken = read_if_exists(spark, os.path.join(sink_path, "changes"))
    watchers = read_if_exists(spark, os.path.join(sink_path, "watchers"))
    if taken is None or watchers is None:
        return spark.createDataFrame(
            [], "watcher_id string, change_seq long, event_type string, row_key string, "
                "commit_timestamp timestamp")
    part = F.pmod(F.hash("k"), F.lit(TABLE_PARTS))
    copies = watchers.select("batch_id", *TABLE, "watcher_id", "above",
                             F.explode(F.sequence(F.lit(0), F.lit(TABLE_PARTS - 1))).alias("part"))
    keys = ["batch_id", *TABLE, "part"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (taken.withColumn("part", part).repartition(tasks, *keys).join(copies.repartition(tasks, *keys), keys)
            .where((F.col("above") == "") | (F.col("k") > F.col("above"))).select(*PASSED_COLS))
