"""Named health checks over the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.operators import audits as ops
from ebbflow.plans.common import sql_wilson
from ebbflow.sources.tables import read_table


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: how often rows were acknowledged, dead-lettered, redelivered,
    more than a minute late, or missed."""
    return ops.daily_rates(*(read_table(spark, data_dir, name) for name in (
        "outbox", "dead_letters", "channel_messages", "row_changes", "triage_trials")))


DAILY_RATES_SQL = f"""
WITH t AS (
  SELECT 'outbox_acknowledged' AS measure, inserted_at AS made_at, forwarded_at IS NOT NULL AS ok FROM outbox
  UNION ALL SELECT 'outbox_dead_lettered', inserted_at,
    id IN (SELECT source_id FROM dead_letters WHERE source_id IS NOT NULL) FROM outbox
  UNION ALL SELECT 'messages_redelivered', min(received_at), count(*) > 1
    FROM channel_messages GROUP BY message_id
  UNION ALL SELECT 'changes_late', commit_timestamp,
    epoch_us(received_at) - epoch_us(commit_timestamp) > 60000000
    FROM (SELECT DISTINCT ON (change_seq) * FROM row_changes ORDER BY change_seq, received_at)
  UNION ALL SELECT 'trials_missed', started_at, NOT observed FROM triage_trials),
g AS (SELECT CAST(made_at AS DATE) AS day, measure, count(*) FILTER (WHERE ok) AS successes,
             count(*) AS trials FROM t GROUP BY ALL)
SELECT *, successes / trials AS rate, {sql_wilson('successes', 'trials', '-')} AS ci_low,
       {sql_wilson('successes', 'trials', '+')} AS ci_high
FROM g
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outbox row's books against what its channel received."""
    return ops.delivery_audit(*(read_table(spark, data_dir, name) for name in (
        "outbox", "dead_letters", "channel_messages")))


BOOKS_AGAINST_RECEIPTS_SQL = """
WITH r AS (
  SELECT o.id, o.destination,
         CASE WHEN o.id IN (SELECT source_id FROM dead_letters WHERE source_id IS NOT NULL)
                THEN 'dead_lettered'
              WHEN o.forwarded_at IS NOT NULL THEN 'forwarded' ELSE 'pending' END AS state,
         count(m.msg_seq) FILTER (WHERE m.channel = o.destination) AS receipts,
         count(m.msg_seq) FILTER (WHERE m.channel <> o.destination) AS misrouted,
         min(m.received_at) FILTER (WHERE m.channel = o.destination) AS first_received_at
  FROM outbox o LEFT JOIN channel_messages m ON m.message_id = o.id GROUP BY ALL)
SELECT *, CASE WHEN receipts > 0 THEN
                 CASE state WHEN 'forwarded' THEN 'ok' WHEN 'pending' THEN 'unacknowledged'
                            ELSE 'delivered_anyway' END
               WHEN state = 'forwarded' THEN 'lost' ELSE 'ok' END AS verdict
FROM r
"""


def watch_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watcher, the changes it silently skipped because they came late."""
    return ops.watch_loss_audit(*(read_table(spark, data_dir, name) for name in (
        "watch_cursors", "cursor_commits", "row_changes")))


SILENTLY_LOST_CHANGES_SQL = """
WITH k AS (SELECT schema_name, table_name, lpad(CAST(change_seq AS VARCHAR), 20, '0') AS k,
                  min(received_at) AS received_at FROM row_changes GROUP BY ALL),
l AS (SELECT w.watcher_id, k.k, k.received_at FROM watch_cursors w
      JOIN k USING (schema_name, table_name)
      WHERE EXISTS (SELECT 1 FROM cursor_commits c WHERE c.watcher_id = w.watcher_id
                    AND c.requested_at < k.received_at AND c.last_processed_pk >= k.k))
SELECT w.watcher_id, count(l.k) AS lost, min(l.received_at) AS first_lost_at,
       max(l.received_at) AS last_lost_at
FROM watch_cursors w LEFT JOIN l USING (watcher_id) GROUP BY w.watcher_id
"""
