"""Tenant isolation: visible rows, subscription and send checks, and an
audit that catches a planted cross-tenant delivery."""

import datetime as dt

import pytest

from ebbflow.operators import tenancy

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
MEMBERS = "user_id string, tenant_id string, role string, joined_at timestamp"
JOINS = "join_id long, user_id string, channel string, private boolean, requested_at timestamp"
MSGS = ("msg_seq long, message_id string, channel string, event string, payload string, "
        "private boolean, sender_id string, sent_at timestamp, received_at timestamp")
CHANGES = ("change_seq long, event_type string, schema_name string, table_name string, "
           "row_key string, new_row string, old_row string, commit_timestamp timestamp, "
           "received_at timestamp")


@pytest.fixture
def members(spark):
    return spark.createDataFrame([("ua", "A", None, T0), ("ub", "B", None, T0),
                                  ("uab", "A", None, T0), ("uab", "B", None, T0)], MEMBERS)


def test_visible_rows_only_own_tenant(spark, members):
    rows = [(i, "INSERT", "public", "audit_events", f"r{i}", f'{{"id":"r{i}","tenant_id":"{t}"}}',
             None, T0, T0) for i, t in enumerate("AAABB")]
    rows.append((9, "DELETE", "public", "audit_events", "r9", None, '{"id":"r9"}', T0, T0))
    rows.append((10, "INSERT", "public", "audit_events", "r10", '{"tenant_id":1}', None, T0, T0))
    df = spark.createDataFrame(rows, CHANGES)
    seen = tenancy.tenant_visible_rows(df, members, "ua").collect()
    assert sorted(r["change_seq"] for r in seen) == [0, 1, 2]
    assert tenancy.tenant_visible_rows(df, members, "nobody").count() == 0
    assert tenancy.tenant_visible_rows(df, members, None).count() == 0


def test_subscription_checks_first_two_parts(spark, members):
    joins = spark.createDataFrame([
        (1, "ua", "tenant:A:audit-feed", True, T0), (2, "ub", "tenant:A:audit-feed", True, T0),
        (3, "ub", "tenant:A", False, T0), (4, "ua", "Tenant:A:x", True, T0),
        (5, None, "tenant:A:x", True, T0), (6, "ua", "tenant::x", True, T0),
        (7, "ua", "tenant:A:x:extra", None, T0), (8, "ua", "tenant:A:x:extra", True, T0)], JOINS)
    got = {r["join_id"]: (r["allowed"], r["tenant_id"])
           for r in tenancy.authorize_subscriptions(joins, members).collect()}
    assert got == {1: (True, "A"), 2: (False, "A"), 3: (True, "A"), 4: (False, None),
                   5: (False, "A"), 6: (False, None), 7: (True, "A"), 8: (True, "A")}


def test_sends_denied_are_withheld(spark, members):
    msgs = spark.createDataFrame([
        (1, "m1", "tenant:A:audit-feed", "e", "{}", True, "ua", T0, T0),
        (2, "m2", "tenant:A:audit-feed", "e", "{}", True, "ub", T0, T0)], MSGS)
    verdicts = {r["msg_seq"]: r["allowed"] for r in tenancy.authorize_sends(msgs, members).collect()}
    assert verdicts == {1: True, 2: False}
    assert [r["msg_seq"] for r in tenancy.allowed_sends(msgs, members).collect()] == [1]


def test_leakage_audit_catches_planted_leak(spark, members):
    later = T0 + dt.timedelta(minutes=5)
    msgs = spark.createDataFrame([
        (1, "m1", "tenant:A:audit-feed", "e", "{}", True, "ua", later, later),
        (2, "m1", "tenant:A:audit-feed", "e", "{}", True, "ua", later, later),
        (3, "m2", "tenant:B:audit-feed", "e", "{}", True, "ub", later, later),
        (4, "m3", "tenant:A:audit-feed", "e", "{}", True, "ua", T0, T0)], MSGS)
    joins = spark.createDataFrame([
        (1, "ua", "tenant:A:audit-feed", True, T0 + dt.timedelta(minutes=1)),
        (2, "ub", "tenant:B:audit-feed", True, T0),
        # Made up for the test: a subscriber of A's feed who is not in tenant A.
        (3, "ub", "tenant:A:audit-feed", True, T0)], JOINS)
    got = {r["user_id"]: (r["own_deliveries"], r["cross_deliveries"], r["passed"])
           for r in tenancy.tenant_leakage_audit(msgs, joins, members).collect()}
    assert got == {"ua": (1, 0, True), "ub": (1, 2, False)}
