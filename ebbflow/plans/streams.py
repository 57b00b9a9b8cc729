"""Named streaming jobs: each reads its table as a file stream, runs to the
end of the available data, and returns the final result read from its sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ebbflow.operators import outbox as outbox_ops
from ebbflow.operators.watch import attach_reason
from ebbflow.plans import outbox as outbox_plan
from ebbflow.plans import watch as watch_plan
from ebbflow.plans.channels import CHANNEL_WINDOW_MS, _subscriber
from ebbflow.plans.common import STAMP_AT, WINDOW_START, sql_has_keys
from ebbflow.session import new_work_dir, read_if_exists
from ebbflow.sources.tables import read_table, stream_table
from ebbflow.streaming import feeds
from ebbflow.streaming import watch as live

WALL_TIMEOUT_S = 600.0


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_work_dir(spark, job)
    return os.path.join(root, "sink"), os.path.join(root, "checkpoint")


def watch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bounded watch of ``bounded_watch``, run live over the change stream."""
    sink, ckpt = _dirs(spark, "watch_stream")
    summary = live.watch_stream(
        stream_table(spark, data_dir, "row_changes"), watch_plan.WATCH_SCHEMA,
        watch_plan.WATCH_TABLE, watch_plan.WATCH_PREDICATE, WINDOW_START, watch_plan.WATCH_MS,
        watch_plan.MAX_EVENTS, sink, ckpt, WALL_TIMEOUT_S)
    cols = ("change_seq long, event_type string, row_key string, new_row string, "
            "old_row string, received_at timestamp")
    rows = read_if_exists(spark, sink)
    rows = rows if rows is not None else spark.createDataFrame([], cols)
    return attach_reason(rows.select("change_seq", "event_type", "row_key", "new_row", "old_row",
                                     "received_at"), summary)


def subscribe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The private subscription of ``channel_subscribe``, run live."""
    user, channel = _subscriber(spark, data_dir)
    sink, ckpt = _dirs(spark, "subscribe_stream")
    summary = live.subscribe_stream(
        stream_table(spark, data_dir, "channel_messages"),
        read_table(spark, data_dir, "memberships"), user, channel, None, WINDOW_START,
        CHANNEL_WINDOW_MS, 50, sink, ckpt, private=True, wall_timeout_s=WALL_TIMEOUT_S)
    cols = "msg_seq long, message_id string, event string, payload string, received_at timestamp"
    rows = read_if_exists(spark, sink)
    rows = rows if rows is not None else spark.createDataFrame([], cols)
    return attach_reason(rows.select("msg_seq", "message_id", "event", "payload", "received_at"),
                         summary)


def tenant_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit inserts fanned out to allowed subscribers, reading the change
    stream once for all tenants and writing deliveries per micro-batch."""
    sink, ckpt = _dirs(spark, "tenant_fanout")
    return feeds.tenant_fanout_stream(stream_table(spark, data_dir, "row_changes"),
                                      read_table(spark, data_dir, "channel_joins"),
                                      read_table(spark, data_dir, "memberships"), sink, ckpt,
                                      WALL_TIMEOUT_S)


def resumable_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live watcher following its table over the change stream."""
    sink, ckpt = _dirs(spark, "resumable_watch")
    return live.resumable_watch(stream_table(spark, data_dir, "row_changes"),
                                read_table(spark, data_dir, "watch_cursors"), sink, ckpt,
                                WALL_TIMEOUT_S)


PASSED_CHANGES_SQL = """
SELECT DISTINCT w.watcher_id, r.change_seq, r.event_type, r.row_key, r.commit_timestamp
FROM watch_cursors w JOIN row_changes r USING (schema_name, table_name)
WHERE w.status <> 'dlq'
  AND (w.last_processed_pk = '' OR lpad(CAST(r.change_seq AS VARCHAR), 20, '0') > w.last_processed_pk)
"""


def inbox_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts kept by the consumer-side dedup with a one-hour horizon."""
    sink, ckpt = _dirs(spark, "inbox_dedup")
    return feeds.inbox_dedup_stream(stream_table(spark, data_dir, "channel_messages"), sink,
                                    ckpt, feeds.HOUR_MS, WALL_TIMEOUT_S)


def snapshot_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current copy of every captured table, merged from the stream."""
    root = new_work_dir(spark, "snapshot_merge_stream")
    return feeds.snapshot_merge_stream(stream_table(spark, data_dir, "row_changes"),
                                       os.path.join(root, "snapshot"),
                                       os.path.join(root, "checkpoint"), WALL_TIMEOUT_S)


MERGED_SNAPSHOT_SQL = f"""
WITH rel AS (
  SELECT DISTINCT ON (change_seq) * FROM row_changes
  WHERE event_type = 'DELETE' OR (event_type IN ('INSERT', 'UPDATE') AND {sql_has_keys('new_row')})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY schema_name, table_name, row_key
                               ORDER BY commit_timestamp DESC, change_seq DESC) AS rn FROM rel)
SELECT schema_name, table_name, row_key, new_row AS row_image, change_seq AS last_change_seq,
       commit_timestamp AS last_commit_timestamp
FROM ranked WHERE rn = 1 AND event_type <> 'DELETE'
"""


def queue_drain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox drained continuously with the stand-in sender."""
    root = new_work_dir(spark, "queue_drain_stream")
    sender = outbox_ops.TestSender(outbox_plan.DEAD_DESTINATIONS, outbox_plan.FLAKY_DESTINATIONS)
    return feeds.queue_drain_stream(
        stream_table(spark, data_dir, "outbox"), read_table(spark, data_dir, "dead_letters"),
        sender, os.path.join(root, "work"), os.path.join(root, "checkpoint"), STAMP_AT,
        outbox_plan.DRAIN_MAX, True, WALL_TIMEOUT_S)


DRAINED_OUTCOMES_SQL = f"""
WITH s AS ({outbox_plan.DELIVERY_STATUSES_SQL})
SELECT id, destination, CASE WHEN status = 'sent' THEN 'forwarded' ELSE 'dead_lettered' END
       AS outcome, attempts, CASE WHEN status <> 'sent' THEN status END AS error
FROM s
"""


def ticket_triage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets routed as their embeddings are filled, read from the change
    stream; decisions, hand-offs and ticket versions are written per
    micro-batch."""
    root = new_work_dir(spark, "ticket_triage_stream")
    return feeds.ticket_triage_stream(stream_table(spark, data_dir, "row_changes"),
                                      read_table(spark, data_dir, "support_tickets"),
                                      os.path.join(root, "work"),
                                      os.path.join(root, "checkpoint"), STAMP_AT, WALL_TIMEOUT_S)
