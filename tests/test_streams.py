"""Streams equal their batch forms across micro-batches and restarts."""

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from ebbflow.operators.changes import ChangePredicate
from ebbflow.sources.tables import stream_table
from ebbflow.streaming import watch as live

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
CHANGES = ("change_seq long, event_type string, schema_name string, table_name string, "
           "row_key string, new_row string, old_row string, commit_timestamp timestamp, "
           "received_at timestamp")
CURSOR = ("watcher_id string, schema_name string, table_name string, last_processed_pk string, "
          "last_processed_at timestamp, idempotency_key string, status string, attempts long, "
          "updated_at timestamp")


def at(s):
    return T0 + dt.timedelta(seconds=s)


def add_part(spark, folder, table, rows, schema):
    """One more part file in the table's folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, f"{table}.parquet"))


def change(seq, event="INSERT", new='{"a":1}', key=None, commit=None, table="t"):
    return (seq, event, "public", table, key or f"r{seq}", new, None,
            at(commit if commit is not None else seq), at(seq))


def run_dirs():
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "src")
    os.makedirs(src)
    return root, src


def test_resumable_watch_restart_drops_replays(spark):
    root, src = run_dirs()
    cursors = spark.createDataFrame([("w", "public", "t", "", None, "", "idle", 0, T0)], CURSOR)
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    add_part(spark, src, "row_changes", [change(s) for s in (1, 2, 3)], CHANGES)
    first = live.resumable_watch(stream_table(spark, src, "row_changes", 1), cursors, sink, ckpt)
    assert sorted(r["change_seq"] for r in first.collect()) == [1, 2, 3]
    add_part(spark, src, "row_changes", [change(s) for s in (2, 3, 4, 5)], CHANGES)
    both = live.resumable_watch(stream_table(spark, src, "row_changes", 1), cursors, sink, ckpt)
    assert sorted(r["change_seq"] for r in both.collect()) == [1, 2, 3, 4, 5]
    marks = spark.read.parquet(os.path.join(root, "marks")).collect()
    assert [(m["watcher_id"], m["last_processed_pk"]) for m in marks] == [("w", "5".zfill(20))]


def test_resumable_watch_stores_a_change_once_for_all_watchers(spark):
    root, src = run_dirs()
    cursors = spark.createDataFrame([(f"w{i}", "public", "t", "", None, "", "idle", 0, T0) for i in range(20)], CURSOR)
    add_part(spark, src, "row_changes", [change(s) for s in range(50)], CHANGES)
    sink = os.path.join(root, "sink")
    passed = live.resumable_watch(stream_table(spark, src, "row_changes"), cursors, sink, os.path.join(root, "ckpt"))
    assert passed.distinct().count() == passed.count() == 20 * 50
    assert spark.read.option("recursiveFileLookup", True).schema("k string").parquet(sink).count() == 50 + 20


def test_resumable_watch_by_the_callers_own_key(spark):
    def job(seq, name, state="running", table="t"):
        return change(seq, "UPDATE", f'{{"name":"{name}","state":"{state}"}}', table=table)

    root, src = run_dirs()
    ahead = ("ahead", "public", "t", "b", T0, "", "idle", 0, T0)
    cursors = [("all", "public", "t", "", None, "", "idle", 0, T0), ahead,
               ("stopped", "public", "t", "", None, "", "dlq", 0, T0)]

    def watch(rows):
        found = live.resumable_watch(
            stream_table(spark, src, "row_changes", 1), spark.createDataFrame(rows, CURSOR),
            os.path.join(root, "sink"), os.path.join(root, "ckpt"),
            key=F.get_json_object("new_row", "$.name"),
            predicate=ChangePredicate("UPDATE", "state", "eq", "running"))
        return sorted((r["watcher_id"], r["change_seq"]) for r in found.collect())

    # The other table has the same keys; one change has no key and one does not match.
    add_part(spark, src, "row_changes", [job(9, "a"), job(8, "c"), job(7, "d", "done"), job(6, "a", table="u"),
                                         change(5, "UPDATE", '{"state":"running"}')], CHANGES)
    first = [("ahead", 8), ("all", 8), ("all", 9)]
    assert watch(cursors) == first
    # Keys seen before come again under new numbers; a watcher joins between the runs.
    add_part(spark, src, "row_changes", [job(10, "c"), job(11, "b"), job(12, "ca")], CHANGES)
    late = ("late", "public", "t", "b", None, "", "idle", 0, T0)
    both = sorted(first + [("ahead", 12), ("all", 12), ("late", 10), ("late", 12)])
    assert watch(cursors + [late]) == both
    assert watch(cursors + [late]) == both
    marks = spark.read.parquet(os.path.join(root, "marks")).collect()
    assert {m["watcher_id"]: m["last_processed_pk"] for m in marks} == {"all": "ca", "ahead": "ca", "late": "ca"}


def test_marks_hold_over_many_batches(spark, monkeypatch):
    monkeypatch.setattr(live, "FULL_MARKS_EVERY", 2)
    cursors = spark.createDataFrame([(w, "public", "t", "0", None, "", "idle", 0, T0) for w in "ab"], CURSOR)
    marks = live.SavedMarks(os.path.join(run_dirs()[0], "marks"), cursors)
    passed = "watcher_id string, k string, commit_timestamp timestamp"
    steps = [[("a", "1", at(1))], [("b", "5", at(2))], [], [("a", "3", at(3)), ("a", "2", at(4))], []]
    for batch_id, rows in enumerate(steps):
        marks.save(batch_id, spark.createDataFrame(rows, passed))

    def held(frame):
        return {r["watcher_id"]: r["mark"] for r in frame.collect()}

    assert [held(marks.before(b)) for b in range(6)] == [
        {"a": "0", "b": "0"}, {"a": "1", "b": "0"}, {"a": "1", "b": "5"}, {"a": "1", "b": "5"},
        {"a": "3", "b": "5"}, {"a": "3", "b": "5"}]
    assert held(marks.final()) == {"a": "3", "b": "5"}


def test_watch_stream_caps_across_batches_and_restarts(spark):
    root, src = run_dirs()
    add_part(spark, src, "row_changes", [change(s) for s in (1, 2, 3)], CHANGES)
    add_part(spark, src, "row_changes", [change(s) for s in (4, 5, 6)], CHANGES)
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    args = ("public", "t", ChangePredicate("INSERT"), T0, 3_600_000, 4, sink, ckpt)
    summary = live.watch_stream(stream_table(spark, src, "row_changes", 1), *args)
    assert summary.collect()[0]["closed_reason"] == "max_events"
    again = live.watch_stream(stream_table(spark, src, "row_changes", 1), *args)
    assert again.collect()[0]["rows"] == 4
    assert sorted(r["change_seq"] for r in spark.read.parquet(sink).collect()) == [1, 2, 3, 4]


def test_watch_stream_reports_timeout_when_nothing_arrives(spark):
    root, src = run_dirs()
    add_part(spark, src, "row_changes", [change(1, table="other")], CHANGES)
    summary = live.watch_stream(stream_table(spark, src, "row_changes"), "public", "t",
                                ChangePredicate(), T0, 60_000, 5, os.path.join(root, "sink"),
                                os.path.join(root, "ckpt"))
    assert [(r["rows"], r["closed_reason"]) for r in summary.collect()] == [(0, "timeout")]


MSGS = ("msg_seq long, message_id string, channel string, event string, payload string, "
        "private boolean, sender_id string, sent_at timestamp, received_at timestamp")


OUTBOX = ("id string, destination string, event_type string, payload string, "
          "inserted_at timestamp, forwarded_at timestamp")
DEAD = "id string, source_id string, payload string, error string, failed_at timestamp"


def test_triage_stream_equals_batch_triage(spark, sf001):
    from ebbflow.plans import retrieval, streams

    live = {r["ticket_id"]: r["routing"] for r in streams.ticket_triage_stream(spark, sf001).collect()}
    batch = {r["ticket_id"]: r["routing"] for r in retrieval.ticket_triage(spark, sf001).collect()}
    assert live and live == batch
