"""Tenancy: which rows and messages a user may see or send, by membership.

Memberships are ``(user_id, tenant_id)`` edges. A private channel
``tenant:<id>:...`` is open only to members of that tenant; public channels
skip the check. Ids are compared as exact text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbflow.functions.json_values import as_string, effective_image, json_kind, value_at
from ebbflow.functions.ordered import items_above
from ebbflow.functions.times import utc_date
from ebbflow.functions.topics import tenant_topic, topic_tenant
from ebbflow.operators.changes import ChangePredicate
from ebbflow.operators.watch import (
    DEFAULT_MAX_EVENTS,
    DEFAULT_TIMEOUT_MS,
    check_limits,
    in_window,
)

AUDIT_SCHEMA, AUDIT_TABLE = "public", "audit_events"
#: Parts that the events of one tenant feed are dealt into when they meet its subscribers.
FEED_PARTS = 32


def member_pairs(memberships: DataFrame) -> DataFrame:
    """Distinct ``(user_id, tenant_id)`` edges with a ``member`` flag."""
    return (memberships.select("user_id", "tenant_id").where("user_id IS NOT NULL")
            .distinct().withColumn("member", F.lit(True)))


def user_tenant_ids(memberships: DataFrame, joins: DataFrame, messages: DataFrame) -> DataFrame:
    """Every known user with the sorted array of its tenants, empty if none."""
    users = (memberships.select("user_id")
             .unionByName(joins.select("user_id"))
             .unionByName(messages.select(F.col("sender_id").alias("user_id")))
             .where(F.col("user_id").isNotNull()).distinct())
    tenants = memberships.groupBy("user_id").agg(
        F.sort_array(F.collect_set("tenant_id")).alias("tenant_ids"))
    return users.join(tenants, "user_id", "left").select(
        "user_id", F.coalesce(F.col("tenant_ids"), F.array().cast("array<string>"))
        .alias("tenant_ids"))


def tenant_visible_rows(changes: DataFrame, memberships: DataFrame, user_id: str | None) -> DataFrame:
    """Audit changes whose effective image carries a string ``tenant_id`` of one
    of the user's tenants."""
    audit = changes.where((F.col("schema_name") == AUDIT_SCHEMA)
                          & (F.col("table_name") == AUDIT_TABLE))
    value = value_at(effective_image(), "tenant_id")
    tagged = audit.select(
        "change_seq", "event_type", "row_key",
        F.when(json_kind(value) == "string", as_string(value)).alias("tenant_id"),
        "commit_timestamp")
    if user_id is None:
        return tagged.where(F.lit(False))
    own = memberships.where(F.col("user_id") == user_id).select("tenant_id").distinct()
    return tagged.join(own, "tenant_id", "left_semi").select(
        "change_seq", "event_type", "row_key", "tenant_id", "commit_timestamp")


def tenant_watch(changes: DataFrame, memberships: DataFrame, start: dt.datetime,
                 timeout_ms: int = DEFAULT_TIMEOUT_MS, max_events: int = DEFAULT_MAX_EVENTS,
                 predicate: ChangePredicate | None = None) -> DataFrame:
    """For every member, the first N matching audit changes of the member's own
    tenants in the window, with the close reason. Hidden changes take no place.

    A member's first N lie among the first N of each of its tenants, so the log
    is cut to N changes a tenant before it meets the members."""
    check_limits(timeout_ms, max_events)
    value = value_at(effective_image(), "tenant_id")
    order = ["change_seq", "received_at"]

    def first(rows: DataFrame, group: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
        return rows.withColumn("_place", place).where(F.col("_place") <= int(max_events))

    visible = (changes.where((F.col("schema_name") == AUDIT_SCHEMA)
                             & (F.col("table_name") == AUDIT_TABLE)
                             & in_window("received_at", start, timeout_ms))
               .where((predicate or ChangePredicate()).column_expr())
               .select("change_seq", "event_type", "row_key", "new_row", "old_row", "received_at",
                       F.when(json_kind(value) == "string", as_string(value)).alias("tenant_id"))
               .where("tenant_id IS NOT NULL"))
    members = member_pairs(memberships).select("user_id", "tenant_id")
    taken = first(first(visible, "tenant_id").join(members, "tenant_id"), "user_id")
    full = F.max("_place").over(Window.partitionBy("user_id")) == int(max_events)
    return taken.select("user_id", "change_seq", "event_type", "row_key", "new_row", "old_row",
                        "received_at", F.when(full, F.lit("max_events"))
                        .otherwise(F.lit("timeout")).alias("closed_reason"))


def _authorize(requests: DataFrame, memberships: DataFrame, user_col: str) -> DataFrame:
    t = topic_tenant("channel")
    private = F.coalesce(F.col("private"), F.lit(False))
    keyed = requests.withColumn("_tenant", t).withColumn("_private", private)
    pairs = member_pairs(memberships).withColumnRenamed("user_id", "_user") \
        .withColumnRenamed("tenant_id", "_tenant")
    joined = keyed.join(pairs, (keyed[user_col] == pairs["_user"])
                        & (keyed["_tenant"] == pairs["_tenant"]), "left") \
        .drop(pairs["_tenant"]).drop("_user")
    allowed = ~F.col("_private") | F.coalesce(F.col("member"), F.lit(False))
    return joined.withColumn("allowed", allowed)


def authorize_subscriptions(joins: DataFrame, memberships: DataFrame) -> DataFrame:
    """Each join request with the topic's tenant and whether it is allowed:
    a private request only for a member of that tenant; malformed topics are
    denied."""
    out = _authorize(joins, memberships, "user_id")
    return out.select("join_id", "user_id", "channel",
                      F.col("_private").alias("private"),
                      F.col("_tenant").alias("tenant_id"), "allowed")


def channel_join_denials(joins: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per UTC day and topic tenant: private join requests, how many were
    denied, and how many named no tenant at all (malformed topics), to watch
    for probing of other tenants' feeds."""
    verdicts = authorize_subscriptions(joins, memberships).where("private").join(
        joins.select("join_id", "requested_at"), "join_id")
    day = utc_date("requested_at")
    return verdicts.groupBy(day.alias("day"), "tenant_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("allowed")).alias("denied"),
        F.count_if(F.col("tenant_id").isNull()).alias("malformed")).withColumn(
        "denied_share", F.col("denied") / F.col("requests"))


def authorize_sends(messages: DataFrame, memberships: DataFrame) -> DataFrame:
    """Each message with whether its sender may send it; denied rows are
    reported, never delivered."""
    out = _authorize(messages, memberships, "sender_id")
    return out.select("msg_seq", "message_id", "channel", "sender_id",
                      F.col("_private").alias("private"), "allowed")


def allowed_sends(messages: DataFrame, memberships: DataFrame) -> DataFrame:
    """Only the messages whose sender may send them."""
    ok = authorize_sends(messages, memberships).where("allowed").select("msg_seq")
    return messages.join(ok, "msg_seq", "left_semi")


def tenant_leakage_audit(messages: DataFrame, joins: DataFrame, memberships: DataFrame) -> DataFrame:
    """Own-tenant and cross-tenant deliveries per recipient of tenant feeds.

    A recipient receives a message of a channel it joined at or before the
    receipt. Deliveries are counted per (recipient, channel) from the
    channel's receipt times above the recipient's first join, never by
    pairing every message with every subscriber."""
    tenant_msgs = (messages.withColumn("t", topic_tenant("channel")).where(F.col("t").isNotNull())
                   .groupBy("channel", "t", "message_id")
                   .agg(F.max("received_at").alias("last_received")))
    subs = (joins.where(F.col("user_id").isNotNull())
            .groupBy("channel", "user_id").agg(F.min("requested_at").alias("first_join")))
    items = tenant_msgs.select("channel", F.unix_micros("last_received").alias("v"),
                               F.lit(1).alias("x"))
    probes = subs.select("channel", F.concat_ws("\u0000", "channel", "user_id").alias("pid"),
                         F.unix_micros("first_join").alias("v"))
    counted = items_above(items, probes, ["channel"], strict=False)
    per_sub = (subs.withColumn("pid", F.concat_ws("\u0000", "channel", "user_id"))
               .join(counted, "pid", "inner")
               .where(F.col("n") > 0)
               .withColumn("t", topic_tenant("channel")))
    flagged = per_sub.join(member_pairs(memberships).withColumnRenamed("tenant_id", "t"),
                           ["user_id", "t"], "left")
    is_own = F.coalesce(F.col("member"), F.lit(False))
    out = flagged.groupBy("user_id").agg(
        F.sum(F.when(is_own, F.col("n")).otherwise(0)).cast("bigint").alias("own_deliveries"),
        F.sum(F.when(~is_own, F.col("n")).otherwise(0)).cast("bigint").alias("cross_deliveries"))
    return out.withColumn("passed", (F.col("own_deliveries") >= 1)
                          & (F.col("cross_deliveries") == 0))


def tenant_fanout(changes: DataFrame, joins: DataFrame, memberships: DataFrame) -> DataFrame:
    """Each audit insert republished on its tenant's private feed, delivered
    to every allowed subscriber of that feed who joined at or before it.

    A feed's deliveries are its events times its subscribers, so the events of one
    feed are dealt into parts, each with a copy of the subscribers."""
    value = value_at("new_row", "tenant_id")
    events = (changes.where((F.col("schema_name") == AUDIT_SCHEMA)
                            & (F.col("table_name") == AUDIT_TABLE)
                            & (F.col("event_type") == "INSERT"))
              .dropDuplicates(["change_seq"])
              .select("change_seq", "received_at",
                      F.when(json_kind(value) == "string", as_string(value)).alias("tenant_id"))
              .where(F.col("tenant_id").isNotNull())
              .withColumn("channel", tenant_topic("tenant_id")))
    allowed = (authorize_subscriptions(joins.where(F.col("private")), memberships)
               .where("allowed AND user_id IS NOT NULL"))
    first_join = (joins.join(allowed.select("join_id"), "join_id", "left_semi")
                  .groupBy("channel", "user_id").agg(F.min("requested_at").alias("first_join"))
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FEED_PARTS - 1)))))
    part = F.pmod(F.hash("change_seq"), F.lit(FEED_PARTS))
    joined = events.withColumn("part", part).join(first_join, ["channel", "part"], "inner").where(
        F.col("first_join") <= F.col("received_at"))
    return joined.select("change_seq", "channel", "user_id", "tenant_id")
