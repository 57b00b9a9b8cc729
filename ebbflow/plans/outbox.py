"""Named jobs over the outbox, dead letters and channel receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.operators import delivery, evaluation, outbox as ops
from ebbflow.plans.common import (
    STAMP_AT,
    WINDOW_START,
    sql_has_keys,
    sql_kind,
    sql_small_object,
    sql_ts,
    sql_wilson,
)
from ebbflow.session import new_work_dir
from ebbflow.sources.tables import read_table

#: Destinations the stand-in sender always fails, and those it fails twice.
DEAD_DESTINATIONS = frozenset({"slack:security"})
FLAKY_DESTINATIONS = frozenset({"slack:infra"})
DRAIN_MS = 3 * 24 * 3600 * 1000
DRAIN_MAX = 50


def _outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outbox")


def _dead(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dead_letters")


def _sql_in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in sorted(values)) + ")"


def outbox_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue inserts mapped to outgoing messages."""
    return ops.outbox_project(read_table(spark, data_dir, "row_changes"))


QUEUE_MESSAGES_SQL = f"""
WITH q AS (SELECT *, {sql_has_keys('new_row')} AND json_type(new_row, '$.destination') = 'VARCHAR'
                     AND json_type(new_row, '$.event_type') = 'VARCHAR' AS mapped
           FROM row_changes
           WHERE schema_name = 'public' AND table_name = 'queue' AND event_type = 'INSERT')
SELECT change_seq, row_key AS source_id, coalesce(mapped, false) AS mapped,
       CASE WHEN mapped THEN json_extract_string(new_row, '$.destination') END AS channel,
       CASE WHEN mapped THEN json_extract_string(new_row, '$.event_type') END AS event,
       CASE WHEN mapped THEN CAST(json_extract(new_row, '$.payload') AS VARCHAR) END AS payload
FROM q
"""


def outbox_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox rows still owed a delivery."""
    return ops.outbox_pending(_outbox(spark, data_dir), _dead(spark, data_dir)).select(
        "id", "destination", "event_type", "payload", "inserted_at")


_PENDING_SQL = ("SELECT * FROM outbox WHERE forwarded_at IS NULL AND id NOT IN "
                "(SELECT source_id FROM dead_letters WHERE source_id IS NOT NULL)")

OWED_OUTBOX_ROWS_SQL = f"""
SELECT id, destination, event_type, payload, inserted_at FROM ({_PENDING_SQL})
"""


def outbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: owed rows and the age of the oldest at 31 March."""
    return ops.outbox_backlog(_outbox(spark, data_dir), _dead(spark, data_dir), STAMP_AT)


BACKLOG_PER_DESTINATION_SQL = f"""
SELECT destination, count(*) AS pending, min(inserted_at) AS oldest_inserted_at,
       (epoch_us({sql_ts(STAMP_AT)}) - epoch_us(min(inserted_at))) / 1000.0 AS oldest_age_ms
FROM ({_PENDING_SQL}) GROUP BY destination
"""


def drain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: forwarded, dead-lettered and pending rows."""
    return ops.drain_summary(_outbox(spark, data_dir), _dead(spark, data_dir))


SETTLEMENT_COUNTS_SQL = """
WITH t AS (SELECT o.*, o.id IN (SELECT source_id FROM dead_letters WHERE source_id IS NOT NULL)
                  AS dead FROM outbox o)
SELECT destination, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT dead AND forwarded_at IS NOT NULL) AS forwarded,
       count(*) FILTER (WHERE dead) AS dead_lettered,
       count(*) FILTER (WHERE NOT dead AND forwarded_at IS NULL) AS pending
FROM t GROUP BY destination
"""


def dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per destination and error kind."""
    return ops.dead_letter_report(_dead(spark, data_dir), _outbox(spark, data_dir))


DEAD_LETTERS_BY_KIND_SQL = """
WITH t AS (SELECT d.*, o.destination,
                  CASE WHEN d.error IS NULL THEN 'unknown' ELSE trim(split_part(d.error, ':', 1)) END
                  AS error_kind
           FROM dead_letters d LEFT JOIN outbox o ON o.id = d.source_id)
SELECT destination, error_kind, count(*) AS letters, count(DISTINCT source_id) AS sources,
       count(*) - count(DISTINCT source_id) AS repeats, min(failed_at) AS first_failed_at,
       max(failed_at) AS last_failed_at
FROM t GROUP BY destination, error_kind
"""

_SQL_VALID = (f"(coalesce(length(destination) BETWEEN 1 AND 255 "
              f"AND length(event_type) BETWEEN 1 AND 255, false) "
              f"AND {sql_small_object('payload')})")


def outbox_ack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledge owed rows a stand-in sender forwards; the new outbox state."""
    ledger = new_work_dir(spark, "outbox_ack")
    return ops.outbox_ack(_outbox(spark, data_dir), _dead(spark, data_dir), DEAD_DESTINATIONS,
                          STAMP_AT, ledger_path=ledger)


ACKED_OUTBOX_STATE_SQL = f"""
WITH p AS ({_PENDING_SQL}),
a AS (SELECT id FROM p WHERE {_SQL_VALID} AND destination NOT IN {_sql_in(DEAD_DESTINATIONS)})
SELECT o.id, o.destination, o.event_type, o.payload, o.inserted_at,
       CASE WHEN o.id IN (SELECT id FROM a) THEN {sql_ts(STAMP_AT)} ELSE o.forwarded_at END
       AS forwarded_at
FROM outbox o
"""


def dead_letter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter the owed rows that fail, once per source: the letters are
    appended to a dead-letter ledger, and the same rows are stamped in the
    ack ledger so the outbox no longer owes them; returns the letters."""
    out = new_work_dir(spark, "dead_letter_sink")
    letters = ops.dead_letter_sink(_outbox(spark, data_dir), _dead(spark, data_dir),
                                   DEAD_DESTINATIONS, STAMP_AT)
    letters.write.mode("append").parquet(f"{out}/dead_letters")
    written = spark.read.parquet(f"{out}/dead_letters")
    (written.select(F.col("source_id").alias("id"), F.col("failed_at").alias("acked_at"))
     .write.mode("append").parquet(f"{out}/acks"))
    return written


NEW_DEAD_LETTERS_SQL = f"""
WITH f AS (SELECT *, CASE WHEN NOT {_SQL_VALID} THEN 'INVALID_PAYLOAD'
                          WHEN destination IN {_sql_in(DEAD_DESTINATIONS)} THEN 'UPSTREAM_ERROR' END
                     AS error FROM ({_PENDING_SQL})),
h AS (SELECT *, sha256('dead-letter:' || id || ':{STAMP_AT.isoformat()}') AS h FROM f
      WHERE error IS NOT NULL)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
       || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS id,
       id AS source_id, payload, error, {sql_ts(STAMP_AT)} AS failed_at
FROM h
"""


def deliver_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every owed row with the stand-in sender; statuses written once."""
    out = new_work_dir(spark, "deliver_with_retry")
    rows = ops.outbox_pending(_outbox(spark, data_dir), _dead(spark, data_dir))
    sender = ops.TestSender(DEAD_DESTINATIONS, FLAKY_DESTINATIONS)
    (ops.deliver_with_retry(rows, sender, sent_path=f"{out}/sent")
     .write.parquet(f"{out}/statuses"))
    return spark.read.parquet(f"{out}/statuses")


DELIVERY_STATUSES_SQL = f"""
SELECT id, destination,
       CASE WHEN NOT {_SQL_VALID} THEN 'INVALID_PAYLOAD'
            WHEN destination IN {_sql_in(DEAD_DESTINATIONS)} THEN 'UPSTREAM_ERROR' ELSE 'sent' END
       AS status,
       CASE WHEN NOT {_SQL_VALID} THEN 0 WHEN destination IN {_sql_in(DEAD_DESTINATIONS)} THEN 3
            WHEN destination IN {_sql_in(FLAKY_DESTINATIONS)} THEN 3 ELSE 1 END AS attempts
FROM ({_PENDING_SQL})
"""


def queue_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One drain pass of 50 owed rows inserted in the three days from 10
    March, with the dead-letter store on."""
    run_dir = new_work_dir(spark, "queue_drain")
    sender = ops.TestSender(DEAD_DESTINATIONS, FLAKY_DESTINATIONS)
    result = ops.queue_drain(_outbox(spark, data_dir), _dead(spark, data_dir), sender, run_dir,
                             WINDOW_START, STAMP_AT, DRAIN_MS, DRAIN_MAX, True)
    result.summary.write.mode("overwrite").json(f"{run_dir}/summary")
    return result.outcomes


ONE_DRAIN_PASS_SQL = f"""
WITH b AS (SELECT * FROM ({_PENDING_SQL})
           WHERE inserted_at >= {sql_ts(WINDOW_START)}
             AND epoch_us(inserted_at) < epoch_us({sql_ts(WINDOW_START)}) + {DRAIN_MS * 1000}
           ORDER BY inserted_at, id LIMIT {DRAIN_MAX}),
s AS ({DELIVERY_STATUSES_SQL.replace(f"FROM ({_PENDING_SQL})", "FROM b")})
SELECT id, destination, CASE WHEN status = 'sent' THEN 'forwarded' ELSE 'dead_lettered' END
       AS outcome, attempts, CASE WHEN status <> 'sent' THEN status END AS error
FROM s
"""


def match_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outbox row's first receipt within 5 s, or a miss."""
    return delivery.match_deliveries(_outbox(spark, data_dir),
                                     read_table(spark, data_dir, "channel_messages"))


FIRST_RECEIPTS_SQL = """
WITH r AS (SELECT o.id, min(m.received_at) AS received_at FROM outbox o JOIN channel_messages m
           ON m.message_id = o.id AND m.received_at >= o.inserted_at
           AND epoch_us(m.received_at) <= epoch_us(o.inserted_at) + 5000000 GROUP BY o.id)
SELECT o.id, o.destination, o.inserted_at, r.received_at,
       (epoch_us(r.received_at) - epoch_us(o.inserted_at)) / 1000.0 AS latency_ms,
       r.received_at IS NOT NULL AS delivered
FROM outbox o LEFT JOIN r USING (id)
"""


def latency_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receipt's time since the latest insert to its destination."""
    return delivery.latency_asof(read_table(spark, data_dir, "channel_messages"),
                                 _outbox(spark, data_dir), WINDOW_START)


TIME_SINCE_LAST_INSERT_SQL = f"""
WITH l AS (SELECT m.msg_seq, max(o.inserted_at) AS last_commit FROM channel_messages m
           JOIN outbox o ON o.destination = m.channel AND o.inserted_at <= m.received_at
           GROUP BY m.msg_seq)
SELECT m.msg_seq, m.channel, m.received_at, l.last_commit,
       (epoch_us(m.received_at) - epoch_us(coalesce(l.last_commit, {sql_ts(WINDOW_START)}))) / 1000.0
       AS latency_ms
FROM channel_messages m LEFT JOIN l USING (msg_seq)
"""

_FIRST_DELIVERIES_SQL = """
SELECT message_id, arg_min(channel, (received_at, msg_seq)) AS channel,
       (epoch_us(min(received_at)) - epoch_us(arg_min(sent_at, (received_at, msg_seq)))) / 1000.0
       AS latency_ms
FROM channel_messages GROUP BY message_id
"""


def percentile_nearest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: nearest-rank p50 and p95 of first-delivery latency."""
    return delivery.percentile_nearest_rank(read_table(spark, data_dir, "channel_messages"))


NEAREST_RANK_LATENCY_SQL = f"""
WITH d AS ({_FIRST_DELIVERIES_SQL}),
r AS (SELECT channel, latency_ms, row_number() OVER (PARTITION BY channel ORDER BY latency_ms) AS rk,
             count(*) OVER (PARTITION BY channel) AS n FROM d)
SELECT channel, n,
  max(latency_ms) FILTER (WHERE rk = greatest(1, least(n, ceil(0.5 * n)))) AS p50,
  max(latency_ms) FILTER (WHERE rk = greatest(1, least(n, ceil(0.95 * n)))) AS p95
FROM r GROUP BY channel, n
"""


def percentile_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: interpolated p50, p95 and p99 of first-delivery latency."""
    return delivery.percentile_interpolated(read_table(spark, data_dir, "channel_messages"))


INTERPOLATED_LATENCY_SQL = f"""
WITH d AS ({_FIRST_DELIVERIES_SQL})
SELECT channel, count(*) AS n, quantile_cont(latency_ms, 0.5) AS p50,
       quantile_cont(latency_ms, 0.95) AS p95, quantile_cont(latency_ms, 0.99) AS p99
FROM d GROUP BY channel
"""


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: sketched p50, p95 and p99 of first-delivery latency."""
    return delivery.approx_delivery_quantiles(read_table(spark, data_dir, "channel_messages"))


def wilson_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: acknowledged share with its Wilson interval."""
    return delivery.wilson_rate(_outbox(spark, data_dir))


ACK_RATE_SQL = f"""
WITH g AS (SELECT destination, count(*) FILTER (WHERE forwarded_at IS NOT NULL) AS successes,
                  count(*) AS trials FROM outbox GROUP BY destination)
SELECT destination, successes, trials, successes / trials AS rate,
       {sql_wilson('successes', 'trials', '-')} AS ci_low,
       {sql_wilson('successes', 'trials', '+')} AS ci_high
FROM g
"""


def latency_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: delivery within 5 s and the 2 s p95 objective."""
    return delivery.latency_slo(_outbox(spark, data_dir),
                                read_table(spark, data_dir, "channel_messages"))


LATENCY_OBJECTIVE_SQL = f"""
WITH m AS ({FIRST_RECEIPTS_SQL}),
g AS (SELECT destination, count(*) AS n, count(*) FILTER (WHERE delivered) AS delivered,
             quantile_cont(latency_ms, 0.5) FILTER (WHERE delivered) AS p50,
             quantile_cont(latency_ms, 0.95) FILTER (WHERE delivered) AS p95,
             quantile_cont(latency_ms, 0.99) FILTER (WHERE delivered) AS p99
      FROM m GROUP BY destination)
SELECT destination, n, delivered, n - delivered AS timeouts, p50, p95, p99,
       coalesce(p95 IS NOT NULL AND p95 < 2000 AND delivered >= ceil(0.95 * n), false) AS pass
FROM g
"""



def drain_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every evaluated drain scenario, judged by its logged outcomes."""
    return evaluation.drain_reconcile(read_table(spark, data_dir, "drain_scenarios"),
                                      read_table(spark, data_dir, "drain_outcomes"))


JUDGED_DRAIN_SCENARIOS_SQL = f"""
WITH last AS (SELECT scenario_id, source_id, arg_max(outcome, outcome_id) AS outcome
              FROM drain_outcomes GROUP BY ALL),
c AS (SELECT s.scenario_id, s.run_id, s.closed_reason, s.expected_reasons,
             s.expected_forwarded, s.expected_dead_lettered, s.expected_failed,
             count(*) FILTER (WHERE l.outcome = 'forwarded') AS forwarded,
             count(*) FILTER (WHERE l.outcome = 'dead_lettered') AS dead_lettered,
             count(*) FILTER (WHERE l.outcome = 'failed') AS failed
      FROM drain_scenarios s LEFT JOIN last l USING (scenario_id) GROUP BY ALL),
j AS (SELECT *, coalesce(forwarded = expected_forwarded AND dead_lettered = expected_dead_lettered
                         AND failed = expected_failed
                         AND list_contains(expected_reasons, closed_reason), false) AS correct FROM c),
r AS (SELECT run_id, count(*)::DOUBLE AS n, (count(*) FILTER (WHERE correct))::DOUBLE AS k
      FROM j GROUP BY run_id),
w AS (SELECT run_id, k / n AS run_rate, {sql_wilson("k", "n", "-")} AS run_ci_low FROM r)
SELECT scenario_id, j.run_id, forwarded, dead_lettered, failed, correct, run_rate, run_ci_low,
       run_rate >= 0.95 AS run_pass, run_ci_low >= 0.92 AS ci_ok
FROM j JOIN w ON j.run_id IS NOT DISTINCT FROM w.run_id
"""


def outbox_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination and hour: inserted, forwarded, dead-lettered, owed
    rows and the mean time to acknowledgement."""
    return ops.outbox_throughput(_outbox(spark, data_dir), _dead(spark, data_dir))


HOURLY_OUTBOX_FLOW_SQL = """
WITH t AS (SELECT o.*, o.id IN (SELECT source_id FROM dead_letters WHERE source_id IS NOT NULL)
                  AS dead FROM outbox o)
SELECT destination, to_timestamp(floor(epoch_us(inserted_at) / 3600000000) * 3600) AS hour,
       count(*) AS inserted,
       count(*) FILTER (WHERE NOT dead AND forwarded_at IS NOT NULL) AS forwarded,
       count(*) FILTER (WHERE dead) AS dead_lettered,
       count(*) FILTER (WHERE NOT dead AND forwarded_at IS NULL) AS pending,
       avg((epoch_us(forwarded_at) - epoch_us(inserted_at)) / 1000.0)
         FILTER (WHERE NOT dead AND forwarded_at IS NOT NULL) AS mean_forward_lag_ms
FROM t GROUP BY ALL
"""


def private_queue_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every queued row on the change feed forwarded as a private message of the
    member of most tenants (the least id of those), or settled with its error."""
    memberships = read_table(spark, data_dir, "memberships")
    sender = (memberships.where("user_id IS NOT NULL").groupBy("user_id")
              .agg(F.count_distinct("tenant_id").alias("n"))
              .orderBy(F.col("n").desc(), "user_id").limit(1).collect())
    run_dir = new_work_dir(spark, "private_queue_forward")
    result = ops.forward_privately(read_table(spark, data_dir, "row_changes"), memberships,
                                   sender[0]["user_id"] if sender else None, run_dir, STAMP_AT)
    result.summary.write.json(f"{run_dir}/summary")
    return result.outcomes


PRIVATELY_FORWARDED_SQL = f"""
WITH u AS (SELECT user_id FROM memberships WHERE user_id IS NOT NULL GROUP BY user_id
           ORDER BY count(DISTINCT tenant_id) DESC, user_id LIMIT 1),
q AS (SELECT DISTINCT ON (source_id) *, channel AS destination, event AS event_type
      FROM ({QUEUE_MESSAGES_SQL}) ORDER BY source_id, change_seq),
e AS (SELECT *, CASE WHEN NOT mapped THEN NULL WHEN NOT {_SQL_VALID} THEN 'INVALID_PAYLOAD'
                     WHEN split_part(channel, ':', 1) <> 'tenant' OR split_part(channel, ':', 2)
                          NOT IN (SELECT tenant_id FROM memberships JOIN u USING (user_id))
                     THEN 'RLS_DENIED' END AS error FROM q)
SELECT source_id, channel, event,
       CASE WHEN NOT mapped THEN 'failed' WHEN error IS NULL THEN 'forwarded' ELSE 'dead_lettered' END
       AS outcome, CASE WHEN mapped AND error IS NULL THEN 1 ELSE 0 END AS attempts, error
FROM e
"""


def mapped_drain(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every audit event on the change feed, sent to its tenant's private feed."""
    run_dir = run_dir or new_work_dir(spark, "mapped_drain")
    mapping = ops.MessageMapping("tenant:{tenant_id}:audit-feed", "{event_type}", "payload")
    result = ops.drain_table(read_table(spark, data_dir, "row_changes"), "public", "audit_events", mapping,
                             run_dir, STAMP_AT)
    result.summary.write.mode("overwrite").json(f"{run_dir}/summary")
    return result.outcomes.select("change_seq", "row_key", "channel", "event", "outcome", "attempts", "error")


AUDIT_EVENTS_AS_MESSAGES_SQL = f"""
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM row_changes
           WHERE schema_name = 'public' AND table_name = 'audit_events' AND event_type = 'INSERT'),
m AS (SELECT *, {sql_has_keys('new_row')} AND {sql_kind('new_row', 'tenant_id')} = 'VARCHAR'
                AND {sql_kind('new_row', 'event_type')} = 'VARCHAR' AS mapped FROM c),
t AS (SELECT * EXCLUDE (event_type), mapped IS TRUE AS ok,
             CASE WHEN mapped THEN 'tenant:' || json_extract_string(new_row, '$.tenant_id') || ':audit-feed' END
             AS destination,
             CASE WHEN mapped THEN json_extract_string(new_row, '$.event_type') END AS event_type,
             CASE WHEN mapped THEN CAST(json_extract(new_row, '$.payload') AS VARCHAR) END AS payload FROM m)
SELECT change_seq, row_key, destination AS channel, event_type AS event,
       CASE WHEN NOT ok THEN 'failed' WHEN {_SQL_VALID} THEN 'forwarded' ELSE 'dead_lettered' END AS outcome,
       CASE WHEN ok AND {_SQL_VALID} THEN 1 ELSE 0 END AS attempts,
       CASE WHEN ok AND NOT {_SQL_VALID} THEN 'INVALID_PAYLOAD' END AS error
FROM t
"""
