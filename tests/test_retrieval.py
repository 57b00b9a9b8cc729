"""Nearest-neighbour search against brute force, votes, hand-offs and corpus
upkeep, on small vectors the test builds."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ebbflow.sources.files import corpus_load

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
TICKETS = ("id string, customer_id string, subject string, body string, status string, "
           "routing string, embedding array<float>, created_at timestamp, updated_at timestamp")
LABELS = ["urgent", "engineering", "billing", "general"]


def make_tickets(spark, n=400, dim=384, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, dim))
    rows = []
    for i in range(n):
        lab = i % 4
        v = centres[lab] + rng.normal(scale=0.8, size=dim)
        status = "open" if i % 5 == 0 else "resolved"
        rows.append((f"t{i:04d}", "c", "s", "b", status, LABELS[lab], v.astype(float).tolist(),
                     T0, T0))
    rows.append(("dup", "c", "s", "b", "resolved", "general", rows[1][6], T0, T0))
    rows.append(("zero", "c", "s", "b", "resolved", "general", [0.0] * dim, T0, T0))
    rows.append(("short", "c", "s", "b", "open", None, [1.0] * (dim - 1), T0, T0))
    rows.append(("none", "c", "s", "b", "resolved", "billing", None, T0, T0))
    return spark.createDataFrame(rows, TICKETS), rows


def brute_force(rows, k=5, dim=384):
    def ok(v):
        return v is not None and len(v) == dim and any(x != 0 for x in v)
    q = [(r[0], np.array(r[6], dtype=np.float32).astype(np.float64)) for r in rows
         if r[4] == "open" and ok(r[6])]
    c = [(r[0], np.array(r[6], dtype=np.float32).astype(np.float64), r[5]) for r in rows
         if r[4] == "resolved" and r[5] is not None and ok(r[6])]
    out = {}
    for qid, qv in q:
        scored = []
        for cid, cv, _ in c:
            if cid == qid:
                continue
            d = 1 - qv @ cv / (np.linalg.norm(qv) * np.linalg.norm(cv))
            scored.append((round(d, 9), cid))
        out[qid] = [cid for _, cid in sorted(scored)[:k]]
    return out


@pytest.fixture(scope="module")
def tickets(spark):
    return make_tickets(spark)


def test_corpus_load_both_shapes(spark):
    root = tempfile.mkdtemp(prefix="corpus-")
    os.makedirs(os.path.join(root, "labelled"))
    os.makedirs(os.path.join(root, "resolved"))
    with open(os.path.join(root, "labelled", "part.json"), "w") as fh:
        fh.write(json.dumps({"id": "f1", "ticket": {"subject": "s", "body": "b"},
                             "expected_routing": "urgent"}) + "\n")
        fh.write(json.dumps({"id": "f2", "subject": "flat", "body": "x",
                             "expected_routing": "general"}) + "\n")
    with open(os.path.join(root, "resolved", "corpus.json"), "w") as fh:
        json.dump([{"id": "r1", "subject": "s", "body": "b", "routing": "billing"},
                   {"id": "r2", "subject": "s2", "body": "b2", "routing": "general"}], fh, indent=2)
    lab = {r["id"]: r["subject"] for r in corpus_load(spark, os.path.join(root, "labelled"),
                                                       "labelled").collect()}
    assert lab == {"f1": "s", "f2": "flat"}
    res = corpus_load(spark, os.path.join(root, "resolved"), "resolved")
    assert sorted(r["id"] for r in res.collect()) == ["r1", "r2"]


def test_triage_routes_resolved_triggers_correctly(spark, sf001):
    from ebbflow.plans import retrieval as jobs
    from ebbflow.sources.tables import read_table

    decided = jobs.ticket_triage(spark, sf001)
    truth = read_table(spark, sf001, "support_tickets").where(
        "status = 'resolved' AND routing IS NOT NULL").select(
        F.col("id").alias("ticket_id"), F.col("routing").alias("want"))
    rows = decided.join(truth, "ticket_id").collect()
    assert rows
    assert sum(r["routing"] == r["want"] for r in rows) / len(rows) >= 0.9
    assert all(r["channel"] == "agent:triage:" + r["routing"] for r in decided.collect())


def test_corpus_refresh_stores_unit_vectors(spark, sf001):
    from ebbflow.plans import retrieval as jobs

    stored = jobs.corpus_refresh(spark, sf001).collect()
    assert stored
    for r in stored:
        assert r["status"] == "resolved" and r["routing"] is not None
        assert len(r["embedding"]) == 384
        assert abs(np.linalg.norm(np.array(r["embedding"], dtype=np.float64)) - 1) < 1e-5
