"""Audits against brute force on whole tables and against expected rows."""

import datetime as dt
import os

import numpy as np

from ebbflow.operators import audits, changes as change_ops
from ebbflow.operators.page_latency import page_latency
from ebbflow.plans import retrieval
from ebbflow.sources.tables import read_table

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_page_latency_holds_shared_pages_once(spark):
    """Many copies, small blocks and marks everywhere, against paging one by one."""
    rng = np.random.default_rng(3)
    seqs = np.sort(rng.choice(3000, 700, replace=False))
    rows = []
    for n, seq in enumerate(seqs.tolist()):
        row = (f"t{n % 2}", seq, at(seq), at(seq + int(rng.integers(0, 900))))
        rows += [row] * int(rng.choice([1, 1, 1, 1, 2, 3, 9]))
    log = spark.createDataFrame([("s", t, k, "INSERT", c, r) for t, k, c, r in rows], (
        "schema_name string, table_name string, change_seq long, event_type string, "
        "commit_timestamp timestamp, received_at timestamp"))
    marks = ["", *(f"{n:020d}" for n in range(0, 3100, 23))]
    cursors = spark.createDataFrame([(f"{t}/{m}", "s", t, m, "idle") for t in ("t0", "t1") for m in marks], (
        "watcher_id string, schema_name string, table_name string, last_processed_pk string, status string"))
    got = {r[0]: tuple(r)[1:] for r in page_latency(log, cursors, "*", 7, keys_per_block=30).collect()}
    assert len(got) == 2 * len(marks)
    for who, found in got.items():
        table, mark = who.split("/")
        left = [r for r in rows if r[0] == table and f"{r[1]:020d}" > mark]
        waits, pages = [], 0
        while left:
            page = left[:7]
            waits += [(max(r[3] for r in page) - r[2]).total_seconds() * 1000 for r in page]
            left, pages = [r for r in left if r[1] > page[-1][1]], pages + 1
        assert found[:2] == (pages, len(waits))
        if waits:
            assert np.allclose(found[2:], np.quantile(waits, [0.5, 0.95, 0.99, 1]), rtol=0, atol=1e-6)
        else:
            assert found[2:] == (None,) * 4


def test_label_audit_finds_what_exact_search_finds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = [r for r in read_table(spark, folder, "support_tickets").collect()
            if r["status"] == "resolved" and r["routing"] and r["embedding"]
            and len(r["embedding"]) == 384 and None not in r["embedding"] and any(r["embedding"])]
    vectors = np.array([r["embedding"] for r in rows], dtype=np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    far = np.round(1 - vectors @ vectors.T, 9)
    np.fill_diagonal(far, 9)
    ids = np.array([r["id"] for r in rows])
    want = set()
    for i, r in enumerate(rows):
        labels = [rows[j]["routing"] for j in np.lexsort((ids, far[i]))[:5]]
        best = max(set(labels), key=labels.count)
        if labels.count(best) >= 4 and best != r["routing"]:
            want.add((r["id"], r["routing"], best))
    got = {(r["ticket_id"], r["routing"], r["suggested"])
           for r in retrieval.label_audit(spark, folder).collect()}
    assert want and len(got & want) >= 0.95 * max(len(got), len(want))


def test_late_change_is_lost_only_to_watchers_already_past_it(spark):
    cursors = spark.createDataFrame([("ahead", "s", "t"), ("behind", "s", "t"), ("new", "s", "t")],
                                    "watcher_id string, schema_name string, table_name string")
    commits = spark.createDataFrame(
        [("ahead", f"{9:020d}", at(10)), ("ahead", f"{2:020d}", at(11)),
         ("behind", f"{4:020d}", at(10)), ("behind", f"{9:020d}", at(30))],
        "watcher_id string, last_processed_pk string, requested_at timestamp")
    log = spark.createDataFrame([("s", "t", 5, at(20)), ("s", "t", 5, at(20)), ("s", "t", 9, at(5)),
                                 ("s", "t", 10, at(40)), ("s", "t", 3, at(10))],
                                "schema_name string, table_name string, change_seq long, "
                                "received_at timestamp")
    got = {r["watcher_id"]: r["lost"] for r in audits.watch_loss_audit(cursors, commits, log).collect()}
    assert got == {"ahead": 1, "behind": 0, "new": 0}


def test_losses_are_counted_without_pairing_watchers_and_changes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    log = [("s", "t", int(k), at(int(s))) for k, s in zip(rng.permutation(900), rng.integers(0, 300, 900))]
    raised = [(f"w{w}", f"{int(k):020d}", at(int(s))) for w, k, s in zip(
        rng.integers(0, 30, 200), rng.integers(0, 900, 200), rng.integers(0, 300, 200))]
    counted = audits._passed_keys

    def counting(changes, marks):
        assert len(marks) <= 400 and len(changes) < 900
        return counted(changes, marks)

    monkeypatch.setattr(audits, "_passed_keys", counting)
    got = audits.watch_loss_audit(
        spark.createDataFrame([(f"w{w}", "s", "t") for w in range(31)],
                              "watcher_id string, schema_name string, table_name string"),
        spark.createDataFrame(raised, "watcher_id string, last_processed_pk string, requested_at timestamp"),
        spark.createDataFrame(log, "schema_name string, table_name string, change_seq long, received_at timestamp"))
    got = {r["watcher_id"]: (r["lost"], r["first_lost_at"], r["last_lost_at"]) for r in got.collect()}
    for w in range(31):
        late = [t.replace(tzinfo=None) for _, _, k, t in log if any(
            v == f"w{w}" and int(mark) >= k and since < t for v, mark, since in raised)]
        assert got[f"w{w}"] == (len(late), min(late, default=None), max(late, default=None))


def test_any_text_can_be_a_mark(spark):
    marks = {"": -1, f"{7:020d}": 7, f"{7:020d}x": 7, "0" * 19: -1, "0" * 19 + "a": 9, "x": 2**63 - 1}
    df = spark.createDataFrame(list(marks.items()), "mark string, want long")
    assert all(r["got"] == r["want"] for r in df.withColumn(
        "got", audits.last_passed_seq(df["mark"])).collect())


def test_history_closes_versions_across_days_and_deletes(spark):
    day = 86_400
    log = spark.createDataFrame(
        [(1, "INSERT", '{"n":1}', at(0)), (4, "UPDATE", '{"n":3}', at(2 * day)),
         (3, "UPDATE", '{"n":2}', at(day)), (3, "UPDATE", '{"n":2}', at(day)),
         (5, "DELETE", None, at(2 * day + 5)), (6, "INSERT", '{"n":4}', at(9 * day)),
         (7, "UPDATE", "{}", at(10 * day))],
        "change_seq long, event_type string, new_row string, commit_timestamp timestamp")
    log = log.selectExpr("*", "'s' AS schema_name", "'t' AS table_name", "'k' AS row_key")
    got = change_ops.row_history(log).orderBy("version").selectExpr(
        "version", "row_image", "unix_seconds(valid_to) - unix_seconds(valid_from) AS held").collect()
    assert [tuple(r) for r in got] == [(1, '{"n":1}', day), (2, '{"n":2}', day), (3, '{"n":3}', 5),
                                       (4, '{"n":4}', None)]
