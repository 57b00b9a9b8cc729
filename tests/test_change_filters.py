"""Strict JSON predicates on effective images, and change-log jobs on small
hand-made logs (including empty images, typed and untyped values)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ebbflow.operators import changes as ops
from ebbflow.operators import watch

SCHEMA = ("change_seq long, event_type string, schema_name string, table_name string, "
          "row_key string, new_row string, old_row string, commit_timestamp timestamp, "
          "received_at timestamp")
T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def log(spark, rows):
    full = []
    for i, r in enumerate(rows):
        seq, event, new, old = r[:4]
        table = r[4] if len(r) > 4 else "t"
        at = T0 + dt.timedelta(seconds=i)
        full.append((seq, event, "public", table, f"k{seq}", new, old, at, at))
    return spark.createDataFrame(full, SCHEMA)


VALUES = {
    1: '{"c":1}', 2: '{"c":1.0}', 3: '{"c":"1"}', 4: '{"c":true}', 5: '{"c":null}',
    6: '{"d":1}', 7: None, 8: "{}",
}


@pytest.fixture
def images(spark):
    return log(spark, [(seq, "UPDATE", new, None) for seq, new in VALUES.items()])


def seqs(df):
    return sorted(r["change_seq"] for r in df.select("change_seq").collect())


@pytest.mark.parametrize("op,value,want", [
    ("eq", 1, [1, 2]),
    ("neq", 1, [3, 4, 5, 6, 7, 8]),
    ("gt", 0, [1, 2]),
    ("eq", None, [5]),
    ("neq", None, [1, 2, 3, 4, 6, 7, 8]),
    ("in", [1, None], [1, 2, 5]),
    ("eq", "1", [3]),
    ("eq", True, [4]),
    ("in", "not a list", []),
    ("gt", "0", []),
    ("eq", {"a": 1}, []),
])
def test_strict_predicates(images, op, value, want):
    assert seqs(ops.filter_changes(images, "c", op, value)) == want


def test_filter_reads_whole_new_image_not_old_value(spark):
    df = log(spark, [(1, "UPDATE", '{"c":null}', '{"c":5}'),
                     (2, "DELETE", None, '{"c":5}'),
                     (3, "UPDATE", "{}", '{"c":5}')])
    assert seqs(ops.filter_changes(df, "c", "eq", 5)) == [2, 3]
    assert seqs(ops.filter_changes(df, "c", "eq", None)) == [1]


def test_effective_row_and_normalize(spark):
    df = log(spark, [(1, "INSERT", '{"a":1}', None), (2, "DELETE", None, '{"a":2}'),
                     (3, "UPDATE", "{}", "{}")])
    eff = {r["change_seq"]: (r["image"], r["from_new"]) for r in ops.effective_row(df).collect()}
    assert eff == {1: ('{"a":1}', True), 2: ('{"a":2}', False), 3: (None, None)}
    norm = {r["seq"]: (r["new"], r["old"]) for r in ops.change_normalize(df).collect()}
    assert norm[3] == (None, None)


def test_transitions_compare_json_values(spark):
    df = log(spark, [(1, "UPDATE", '{"s":1.0}', '{"s":1}'), (2, "UPDATE", '{"s":"a"}', '{"s":"b"}'),
                     (3, "UPDATE", '{"s":null}', '{"s":0}'), (4, "UPDATE", '{"s":1}', '{"x":1}'),
                     (5, "INSERT", '{"s":2}', None)])
    got = {r["change_seq"]: (r["old_value"], r["new_value"])
           for r in ops.filter_transitions(df, "s").collect()}
    assert got == {2: ('"b"', '"a"'), 3: ("0", "null")}


def test_bounded_watch_cap_and_reason(spark):
    df = log(spark, [(1, "UPDATE", '{"a":1}', None), (2, "INSERT", '{"a":2}', None)])
    batch = watch.bounded_watch(df, "public", "t", ops.ChangePredicate("INSERT"), T0, 60_000, 1)
    rows = batch.with_reason().collect()
    assert [(r["change_seq"], r["closed_reason"]) for r in rows] == [(2, "max_events")]


def test_bounded_watch_empty_keeps_reason(spark):
    df = log(spark, [(1, "UPDATE", '{"a":1}', None)])
    batch = watch.bounded_watch(df, "public", "t", ops.ChangePredicate("DELETE"), T0, 60_000, 5)
    rows = batch.with_reason().collect()
    assert len(rows) == 1 and rows[0]["change_seq"] is None
    assert rows[0]["closed_reason"] == "timeout"


def test_bounded_watch_keeps_copies_and_window(spark):
    df = log(spark, [(1, "INSERT", '{"a":1}', None), (1, "INSERT", '{"a":1}', None),
                     (2, "INSERT", '{"a":2}', None)])
    late = df.withColumn("received_at", F.when(F.col("change_seq") == 2,
                                               F.col("received_at") + F.expr("INTERVAL 2 HOURS"))
                         .otherwise(F.col("received_at")))
    rows = watch.bounded_watch(late, "public", "t", None, T0, 60_000, 5).with_reason().collect()
    assert [r["change_seq"] for r in rows] == [1, 1]


def test_replay_places_late_changes_by_commit_time(spark):
    df = log(spark, [(1, "INSERT", '{"v":1}', None), (3, "DELETE", None, '{"id":"k"}'),
                     (2, "UPDATE", '{"v":2}', None)])
    same_row = df.withColumn("row_key", F.lit("k"))
    snap = ops.replay_to_snapshot(same_row).collect()
    assert len(snap) == 1 and snap[0]["row_image"] == '{"v":2}'
    assert snap[0]["last_change_seq"] == 2 and snap[0]["changes"] == 3


def test_replica_identity_modes(spark):
    df = log(spark, [(1, "UPDATE", '{"id":"a","x":1}', '{"id":"a","x":0,"y":2}')])
    cols = spark.createDataFrame(
        [("public", "t", "id", 1, "uuid", False, False, True, False, "default")],
        "schema_name string, table_name string, column_name string, ordinal int, data_type string, "
        "is_nullable boolean, is_generated boolean, is_primary_key boolean, rls_enabled boolean, "
        "replica_identity string")
    def pick(mode, k=None):
        return ops.replica_identity_view(df, cols, mode, k).collect()[0]["old"]

    assert pick("default") == '{"id":"a"}'
    assert pick("nothing") is None
    assert pick("full") == '{"id":"a","x":0,"y":2}'
    assert pick("index", ["y", "z"]) == '{"y":2}'
    assert pick("index", ["z"]) is None


def test_describe_unknown_table_is_an_error(spark):
    df = log(spark, [(1, "INSERT", '{"a":1}', None)])
    cols = spark.createDataFrame([("public", "t", "a", 1, "int", True, False, True, False, "default")],
                                 "schema_name string, table_name string, column_name string, "
                                 "ordinal int, data_type string, is_nullable boolean, "
                                 "is_generated boolean, is_primary_key boolean, "
                                 "rls_enabled boolean, replica_identity string")
    with pytest.raises(ops.InvalidTable):
        ops.describe_changes(cols, df, table="nope")


def test_echoes_of_own_writes_are_dropped(spark):
    from ebbflow.operators.changes import suppress_echoes

    changes = spark.createDataFrame(
        [(n, "s", "t", key, f"2026-03-01 00:00:{at}") for n, key, at in
         [(1, "a", "10"), (2, "a", "13"), (3, "a", "13.001"), (4, "a", "09.999"), (5, "b", "10"), (6, "a", "10")]],
        "change_seq long, schema_name string, table_name string, row_key string, at string").selectExpr(
        "change_seq", "schema_name", "table_name", "row_key", "CAST(at AS timestamp) AS received_at")
    writes = changes.where("change_seq = 1").withColumnRenamed("received_at", "written_at")
    assert sorted(r["change_seq"] for r in suppress_echoes(changes, writes).collect()) == [3, 4, 5]
