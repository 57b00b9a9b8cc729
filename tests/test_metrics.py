"""Published values for rates, percentiles, budgets and paired tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbflow.functions import quantiles
from ebbflow.functions.stats import wilson_high, wilson_low
from ebbflow.operators import evaluation as ev

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
TRIALS = ("trial_id long, experiment_id string, arm string, model string, fixture_id string, "
          "observed boolean, latency_ms double, action_taken boolean, response_text string, "
          "expected_routing string, started_at timestamp")


def wilson(spark, k, n):
    row = spark.range(1).select(wilson_low(F.lit(k), F.lit(n)).alias("lo"),
                                wilson_high(F.lit(k), F.lit(n)).alias("hi")).collect()[0]
    return row["lo"], row["hi"]


@pytest.mark.parametrize("k,n,lo,hi", [(0, 100, 0.0, 0.0370), (99, 100, 0.946, 0.998),
                                       (96, 100, 0.902, 0.984), (7, 7, 0.646, 1.0)])
def test_wilson_published_bounds(spark, k, n, lo, hi):
    got_lo, got_hi = wilson(spark, k, n)
    assert round(got_lo, 3) == pytest.approx(lo, abs=1e-3)
    assert round(got_hi, 3 if hi != 0.0370 else 4) == pytest.approx(hi, abs=1e-3)


def test_wilson_empty_is_null(spark):
    assert wilson(spark, 0, 0) == (None, None)


def test_percentiles_one_to_hundred(spark):
    values = spark.createDataFrame([("g", float(i)) for i in range(1, 101)], "g string, v double")
    nr = quantiles.nearest_rank(values, ["g"], {"p95": 95, "p50": 50}).collect()[0]
    assert (nr["p95"], nr["p50"], nr["n"]) == (95.0, 50.0, 100)
    ip = quantiles.interpolated(values, ["g"], {"p95": 0.95}).collect()[0]
    assert ip["p95"] == pytest.approx(95.05)


def test_exact_order_statistics_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot", rng.random() * 1000) for _ in range(5000)]
    rows += [("hot", 1.0)] * 300 + [(f"g{i}", float(rng.randint(0, 9))) for i in range(400)]
    values = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in quantiles.interpolated(
        values, ["g"], {"p50": 0.5, "p99": 0.99}, small_group=100).collect()}
    for g in ["hot", "g1", "g7"]:
        xs = np.array([v for gg, v in rows if gg == g])
        assert got[g]["p50"] == pytest.approx(float(np.quantile(xs, 0.5)))
        assert got[g]["p99"] == pytest.approx(float(np.quantile(xs, 0.99)))
    nr = {r["g"]: r for r in quantiles.nearest_rank(values, ["g"], {"p95": 95},
                                                    small_group=100).collect()}
    xs = sorted(v for gg, v in rows if gg == "hot")
    assert nr["hot"]["p95"] == xs[max(1, min(len(xs), math.ceil(0.95 * len(xs)))) - 1]


def trials(spark, rows):
    return spark.createDataFrame([
        (i, "e", arm, "m", fx, obs, lat, act, text, exp, T0)
        for i, (arm, fx, obs, lat, act, text, exp) in enumerate(rows)], TRIALS)


def test_outcome_metrics_five_trials(spark):
    t = trials(spark, [("a", "f1", False, None, False, None, "urgent"),
                       ("a", "f2", True, 100.0, True, "urgent", "urgent"),
                       ("a", "f3", True, 200.0, True, "  Billing\n", "billing"),
                       ("a", "f4", True, 300.0, True, "general", "general"),
                       ("a", "f5", True, 400.0, True, "Urgent.", "urgent")])
    m = ev.outcome_metrics(t).collect()[0]
    assert (m["missed_rate"], m["spurious_rate"], m["correct_rate"]) == (0.2, 0.0, 0.75)
    assert (m["p50"], m["p95"]) == (200.0, 400.0)


def test_label_parsing(spark):
    t = trials(spark, [("a", "f", True, 1.0, True, text, "general") for text in
                       ["Urgent.", "", "  ENGINEERING\n", "\n\tbilling now", None, "billing/eng"]]
               + [("a", "g", True, 1.0, False, "urgent", "urgent")])
    got = [r["chosen"] for r in ev.score_routings(t).orderBy("trial_id").collect()]
    assert got == ["general", "general", "engineering", "billing", None, "general", None]


def test_gate_equality_passes_and_null_fails(spark):
    metrics = spark.createDataFrame([("e", "a", 2000.0, None)],
                                    "experiment_id string, arm string, p95 double, x double")
    checks = (ev.Check("latency_p95_ms", "p95", "le", 2000.0), ev.Check("x", "x", "ge", 0.5))
    rows = {r["check_name"]: r for r in ev.threshold_gate(metrics, checks).collect()}
    assert rows["latency_p95_ms"]["ok"] and not rows["x"]["ok"]
    assert not rows["x"]["arm_pass"]
    advisory = ev.threshold_gate(metrics, checks, frozenset({"x"})).collect()
    assert all(r["arm_pass"] for r in advisory)


def brute_mcnemar(a, b):
    d, s = a + b, min(a, b)
    if d == 0:
        return 1.0
    return min(1.0, 2 * sum(math.comb(d, i) for i in range(s + 1)) / 2 ** d)


@pytest.mark.parametrize("a,b", [(0, 0), (3, 0), (5, 2), (10, 10), (1, 40), (200, 170)])
def test_mcnemar_matches_binomial(spark, a, b):
    got = spark.range(1).select(ev.mcnemar_exact(F.lit(a), F.lit(b)).alias("p")).collect()[0]["p"]
    assert got == pytest.approx(brute_mcnemar(a, b), rel=1e-9)


def test_timeout_budget_example(spark):
    calls = spark.createDataFrame(
        [(i, "r", i, "t", "delivered_n1", w, [100.0, 5000.0, 10000.0], 1, "max_events", 1, 200,
          None) for i, w in enumerate([5489.7] * 3)] +
        [(9, "none", 1, "t", "timeout", 12000.0, [100.0, None, 10000.0], None, "timeout", 0,
          200, None)],
        "call_id long, run_id string, n int, table_name string, outcome string, wall_ms double, "
        "insert_offsets_ms array<double>, delivered_n int, closed_reason string, "
        "events_returned int, http_status int, error_message string")
    got = {r["run_id"]: r["budget_ms"] for r in ev.timeout_budget(calls).collect()}
    assert got == {"r": 12000, "none": 30000}
    buckets = {r["run_id"]: r for r in ev.delivery_buckets(calls).collect()}
    assert buckets["r"]["delivered_n1"] == 3 and buckets["none"]["timeout"] == 1


def test_order_statistics_refine_through_levels(spark):
    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 10 ** 6))) for _ in range(20000)]
    rows += [("hot", 7.0)] * 3000 + [("same", 3.0)] * 500 + [("tiny", 1.0), ("tiny", 2.0)]
    values = spark.createDataFrame(rows, "g string, v double")
    ranks = spark.createDataFrame(
        [("hot", "a", 1), ("hot", "b", 2500), ("hot", "c", 11000), ("hot", "d", 23000),
         ("same", "a", 250), ("tiny", "a", 2)], "g string, tag string, r long")
    got = {(r["g"], r["tag"]): r["value"]
           for r in quantiles.values_at_ranks(values, ["g"], ranks, small_group=40).collect()}
    for (g, tag), value in got.items():
        xs = sorted(v for gg, v in rows if gg == g)
        r = {("hot", "a"): 1, ("hot", "b"): 2500, ("hot", "c"): 11000, ("hot", "d"): 23000,
             ("same", "a"): 250, ("tiny", "a"): 2}[(g, tag)]
        assert value == xs[r - 1]
    assert len(got) == 6
