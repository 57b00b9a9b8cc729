"""Named jobs over channel messages, joins and memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.operators import channels as ops
from ebbflow.operators import tenancy
from ebbflow.plans.common import (
    WINDOW_START,
    sql_is_object,
    sql_small_object,
    sql_wilson,
    sql_window,
)
from ebbflow.session import new_work_dir
from ebbflow.sources.tables import read_table

SCAN_CHANNEL = "agent:triage:urgent"
EVENT = "ticket-routed"
SUBSCRIBE_MS = 24 * 3600 * 1000
SUBSCRIBE_MAX = 5
CHANNEL_WINDOW_MS = 3 * 24 * 3600 * 1000


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_messages")


def channel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All receipts on the urgent triage channel."""
    return ops.channel_scan(_messages(spark, data_dir), SCAN_CHANNEL).select(
        "msg_seq", "message_id", "channel", "event", "payload", "private", "sender_id",
        "received_at")


MESSAGES_OF_ONE_CHANNEL_SQL = f"""
SELECT msg_seq, message_id, channel, event, coalesce(payload, '{{}}') AS payload, private,
       sender_id, received_at
FROM channel_messages WHERE channel = '{SCAN_CHANNEL}'
"""


def filter_channel_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose event is exactly ``ticket-routed``."""
    return ops.filter_channel_event(_messages(spark, data_dir), EVENT).select(
        "msg_seq", "message_id", "channel", "event", "payload", "received_at")


MESSAGES_OF_ONE_EVENT_SQL = f"""
SELECT msg_seq, message_id, channel, event, payload, received_at
FROM channel_messages WHERE event = '{EVENT}'
"""


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its validity and first failing check."""
    return ops.validate_messages(_messages(spark, data_dir))


_SQL_NAME_OK = "coalesce(length({c}) BETWEEN 1 AND 255, false)"

MESSAGE_VERDICTS_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN NOT {_SQL_NAME_OK.format(c='channel')} THEN 'channel'
                 WHEN NOT {_SQL_NAME_OK.format(c='event')} THEN 'event'
                 WHEN NOT {sql_is_object('payload')} THEN 'payload_type'
                 WHEN NOT {sql_small_object('payload')} THEN 'payload_size' END AS reason
  FROM channel_messages)
SELECT msg_seq, channel, event, coalesce(private, false) AS private, reason IS NULL AS valid,
       CASE WHEN reason IS NOT NULL THEN 'INVALID_PAYLOAD' END AS error, reason
FROM r
"""


def list_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel with its distinct senders and last receipt."""
    return ops.list_channels(_messages(spark, data_dir))


CHANNEL_LISTING_SQL = """
SELECT channel AS name, count(DISTINCT sender_id) AS member_count, max(received_at) AS last_event_at
FROM channel_messages GROUP BY channel
"""


def bounded_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, the first 5 messages of any event over a day from 10 March."""
    return ops.bounded_subscribe(_messages(spark, data_dir), None, WINDOW_START, SUBSCRIBE_MS,
                                 SUBSCRIBE_MAX)


FIRST_MESSAGES_PER_CHANNEL_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY msg_seq) AS rn
           FROM channel_messages WHERE {sql_window('received_at', WINDOW_START, SUBSCRIBE_MS)}),
k AS (SELECT * FROM c WHERE rn <= {SUBSCRIBE_MAX})
SELECT channel, msg_seq, message_id, event, coalesce(payload, '{{}}') AS payload, received_at,
       CASE WHEN max(rn) OVER (PARTITION BY channel) = {SUBSCRIBE_MAX} THEN 'max_events'
            ELSE 'timeout' END AS closed_reason
FROM k
"""


def _subscriber(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The job's subscriber: the busiest tenant feed's least member."""
    msgs = _messages(spark, data_dir).where(F.col("channel").startswith("tenant:"))
    top = (msgs.groupBy("channel").count()
           .orderBy(F.col("count").desc(), F.col("channel")).limit(1).collect())
    channel = top[0]["channel"]
    tenant = ops.topic_tenant_of(channel)
    member = (read_table(spark, data_dir, "memberships").where(F.col("tenant_id") == tenant)
              .agg(F.min("user_id").alias("u")).collect()[0]["u"])
    return member, channel


def channel_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """A member's private subscription to the busiest tenant feed: the first
    50 messages over three days from 10 March, written with the reason."""
    user, channel = _subscriber(spark, data_dir)
    batch = ops.channel_subscribe(_messages(spark, data_dir),
                                  read_table(spark, data_dir, "memberships"), user, channel, None,
                                  WINDOW_START, CHANNEL_WINDOW_MS, 50, private=True)
    out = new_work_dir(spark, "channel_subscribe")
    batch.with_reason().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "msg_seq", "message_id", "channel", "event", "payload", "received_at", "closed_reason")


_SUBSCRIBER_SQL = """
WITH busiest AS (SELECT channel FROM channel_messages WHERE starts_with(channel, 'tenant:')
                 GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1),
who AS (SELECT min(m.user_id) AS user_id FROM memberships m, busiest b
        WHERE m.tenant_id = split_part(b.channel, ':', 2))
SELECT b.channel FROM busiest b, who WHERE who.user_id IS NOT NULL
"""

PRIVATE_SUBSCRIPTION_SQL = f"""
WITH c AS ({_SUBSCRIBER_SQL}),
rows AS (SELECT msg_seq, message_id, m.channel, event, coalesce(payload, '{{}}') AS payload,
                received_at
         FROM channel_messages m JOIN c USING (channel)
         WHERE {sql_window('received_at', WINDOW_START, CHANNEL_WINDOW_MS)}
         ORDER BY msg_seq LIMIT 50),
s AS (SELECT CASE WHEN count(*) = 50 THEN 'max_events' ELSE 'timeout' END AS closed_reason
      FROM rows)
SELECT rows.*, s.closed_reason FROM s LEFT JOIN rows ON true
"""


def channel_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every outbox row: append the valid ones to a message store."""
    store = new_work_dir(spark, "channel_publish")
    return ops.channel_publish(read_table(spark, data_dir, "outbox"), store)


_SQL_OUTBOX_VALID = (f"coalesce(length(destination) BETWEEN 1 AND 255 "
                     f"AND length(event_type) BETWEEN 1 AND 255, false) "
                     f"AND {sql_small_object('payload')}")

PUBLISH_VERDICTS_SQL = f"""
SELECT id, destination AS channel, {_SQL_OUTBOX_VALID} AS ok,
       CASE WHEN NOT ({_SQL_OUTBOX_VALID}) THEN 'INVALID_PAYLOAD' END AS error
FROM outbox
"""


def channel_sender_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: exact receipts and estimated distinct senders."""
    return ops.channel_sender_estimate(_messages(spark, data_dir))


def redelivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: share of messages received more than once."""
    return ops.redelivery_rate(_messages(spark, data_dir))


REDELIVERY_SHARE_SQL = f"""
WITH m AS (SELECT channel, message_id, count(*) AS c FROM channel_messages GROUP BY ALL),
g AS (SELECT channel, count(*) AS messages, count(*) FILTER (WHERE c >= 2) AS redelivered
      FROM m GROUP BY channel)
SELECT channel, messages, redelivered, redelivered / messages AS rate,
       {sql_wilson('redelivered', 'messages', '-')} AS ci_low,
       {sql_wilson('redelivered', 'messages', '+')} AS ci_high
FROM g
"""


def user_tenant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known user's sorted tenants."""
    return tenancy.user_tenant_ids(read_table(spark, data_dir, "memberships"),
                                   read_table(spark, data_dir, "channel_joins"),
                                   _messages(spark, data_dir))


USER_TENANTS_SQL = """
WITH u AS (SELECT user_id FROM memberships UNION SELECT user_id FROM channel_joins
           UNION SELECT sender_id FROM channel_messages),
t AS (SELECT user_id, list_sort(list(DISTINCT tenant_id)) AS tenant_ids FROM memberships GROUP BY 1)
SELECT u.user_id, coalesce(t.tenant_ids, []::VARCHAR[]) AS tenant_ids
FROM u LEFT JOIN t USING (user_id) WHERE u.user_id IS NOT NULL
"""


def _audit_reader(spark: SparkSession, data_dir: str) -> str:
    """The job's reader: the least user holding a membership."""
    return (read_table(spark, data_dir, "memberships").agg(F.min("user_id").alias("u"))
            .collect()[0]["u"])


def tenant_visible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit changes visible to the least member user."""
    return tenancy.tenant_visible_rows(read_table(spark, data_dir, "row_changes"),
                                       read_table(spark, data_dir, "memberships"),
                                       _audit_reader(spark, data_dir))


def _sql_effective_tenant() -> str:
    from ebbflow.plans.common import sql_effective
    img = sql_effective()
    return (f"(CASE WHEN json_type({img}, '$.tenant_id') = 'VARCHAR' "
            f"THEN json_extract_string({img}, '$.tenant_id') END)")


VISIBLE_AUDIT_ROWS_SQL = f"""
WITH me AS (SELECT min(user_id) AS u FROM memberships),
own AS (SELECT DISTINCT tenant_id FROM memberships, me WHERE user_id = me.u),
a AS (SELECT change_seq, event_type, row_key, {_sql_effective_tenant()} AS tenant_id, commit_timestamp
      FROM row_changes WHERE schema_name = 'public' AND table_name = 'audit_events')
SELECT a.* FROM a WHERE tenant_id IN (SELECT tenant_id FROM own)
"""

_SQL_TOPIC_TENANT = ("(CASE WHEN split_part(channel, ':', 1) = 'tenant' AND "
                     "split_part(channel, ':', 2) <> '' AND len(string_split(channel, ':')) >= 2 "
                     "THEN split_part(channel, ':', 2) END)")


def authorize_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel join request with its verdict."""
    return tenancy.authorize_subscriptions(read_table(spark, data_dir, "channel_joins"),
                                           read_table(spark, data_dir, "memberships"))


SUBSCRIPTION_VERDICTS_SQL = f"""
WITH j AS (SELECT *, {_SQL_TOPIC_TENANT} AS t, coalesce(private, false) AS p FROM channel_joins)
SELECT join_id, user_id, channel, p AS private, t AS tenant_id,
       (NOT p) OR coalesce(EXISTS (SELECT 1 FROM memberships m
                                   WHERE m.user_id = j.user_id AND m.tenant_id = j.t), false) AS allowed
FROM j
"""


def authorize_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with whether its sender may send it."""
    return tenancy.authorize_sends(_messages(spark, data_dir),
                                   read_table(spark, data_dir, "memberships"))


SEND_VERDICTS_SQL = f"""
WITH j AS (SELECT *, {_SQL_TOPIC_TENANT} AS t, coalesce(private, false) AS p FROM channel_messages)
SELECT msg_seq, message_id, channel, sender_id, p AS private,
       (NOT p) OR coalesce(EXISTS (SELECT 1 FROM memberships m
                                   WHERE m.user_id = j.sender_id AND m.tenant_id = j.t), false) AS allowed
FROM j
"""


def tenant_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and cross-tenant deliveries per recipient of tenant feeds."""
    return tenancy.tenant_leakage_audit(_messages(spark, data_dir),
                                        read_table(spark, data_dir, "channel_joins"),
                                        read_table(spark, data_dir, "memberships"))


LEAKAGE_COUNTS_SQL = f"""
WITH tm AS (SELECT channel, message_id, {_SQL_TOPIC_TENANT} AS t, received_at FROM channel_messages),
d AS (SELECT DISTINCT tm.message_id, j.user_id, tm.t FROM tm JOIN channel_joins j
      ON j.channel = tm.channel AND j.requested_at <= tm.received_at
      WHERE tm.t IS NOT NULL AND j.user_id IS NOT NULL),
f AS (SELECT d.*, EXISTS (SELECT 1 FROM memberships m WHERE m.user_id = d.user_id
                          AND m.tenant_id = d.t) AS own FROM d)
SELECT user_id, count(*) FILTER (WHERE own) AS own_deliveries,
       count(*) FILTER (WHERE NOT own) AS cross_deliveries,
       count(*) FILTER (WHERE own) >= 1 AND count(*) FILTER (WHERE NOT own) = 0 AS passed
FROM f GROUP BY user_id
"""


def tenant_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit inserts delivered to every allowed subscriber of their tenant feed."""
    return tenancy.tenant_fanout(read_table(spark, data_dir, "row_changes"),
                                 read_table(spark, data_dir, "channel_joins"),
                                 read_table(spark, data_dir, "memberships"))


FANOUT_DELIVERIES_SQL = """
WITH e AS (SELECT DISTINCT ON (change_seq) change_seq, received_at,
                  json_extract_string(new_row, '$.tenant_id') AS tenant_id
           FROM row_changes WHERE schema_name = 'public' AND table_name = 'audit_events'
             AND event_type = 'INSERT' AND json_type(new_row, '$.tenant_id') = 'VARCHAR')
SELECT DISTINCT e.change_seq, 'tenant:' || e.tenant_id || ':audit-feed' AS channel, j.user_id,
       e.tenant_id
FROM e JOIN channel_joins j ON j.channel = 'tenant:' || e.tenant_id || ':audit-feed'
  AND j.private AND j.user_id IS NOT NULL AND j.requested_at <= e.received_at
  AND EXISTS (SELECT 1 FROM memberships m WHERE m.user_id = j.user_id AND m.tenant_id = e.tenant_id)
"""


def channel_join_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and tenant: private joins, denials and malformed topics."""
    return tenancy.channel_join_denials(read_table(spark, data_dir, "channel_joins"),
                                        read_table(spark, data_dir, "memberships"))


JOIN_DENIALS_SQL = f"""
WITH v AS ({SUBSCRIPTION_VERDICTS_SQL}),
j AS (SELECT v.*, c.requested_at FROM v JOIN channel_joins c USING (join_id) WHERE v.private)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, tenant_id, count(*) AS requests,
       count(*) FILTER (WHERE NOT allowed) AS denied,
       count(*) FILTER (WHERE tenant_id IS NULL) AS malformed,
       count(*) FILTER (WHERE NOT allowed) / count(*) AS denied_share
FROM j GROUP BY ALL
"""


def tenant_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's first 50 audit changes of its own tenants over the three
    days from 10 March."""
    return tenancy.tenant_watch(read_table(spark, data_dir, "row_changes"),
                                read_table(spark, data_dir, "memberships"),
                                WINDOW_START, CHANNEL_WINDOW_MS)


MEMBERS_FIRST_CHANGES_SQL = f"""
WITH v AS (SELECT *, {_sql_effective_tenant()} AS tenant_id FROM row_changes
           WHERE schema_name = 'public' AND table_name = 'audit_events'
             AND {sql_window('received_at', WINDOW_START, CHANNEL_WINDOW_MS)}),
p AS (SELECT m.user_id, v.*, row_number() OVER (PARTITION BY m.user_id ORDER BY change_seq) AS n
      FROM v JOIN (SELECT DISTINCT user_id, tenant_id FROM memberships) m USING (tenant_id))
SELECT user_id, change_seq, event_type, row_key, new_row, old_row, received_at,
       CASE WHEN max(n) OVER (PARTITION BY user_id) >= 50 THEN 'max_events' ELSE 'timeout' END
       AS closed_reason
FROM p WHERE user_id IS NOT NULL QUALIFY n <= 50
"""
