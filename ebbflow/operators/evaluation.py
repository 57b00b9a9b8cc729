"""Routing evaluation: score answers, compute metrics, gate them, compare arms,
and analyse warm-up trials of a deployed watch call.

A trial records whether the change event was ``observed``, its
``latency_ms``, whether the router acted (``action_taken``), its raw answer
(``response_text``) and the ``expected_routing``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbflow.functions import quantiles
from ebbflow.functions.stats import chosen_label, rate, wilson_high, wilson_low
from ebbflow.session import work_root


@dataclass(frozen=True)
class Check:
    name: str
    metric: str
    op: str  # "le" or "ge"
    limit: float


#: The default gate: p95 at most 2 s; missed rate and its upper bound at most
#: 0.01; spurious rate at most 0.02 and its upper bound at most 0.03;
#: correctness at least 0.90 and its lower bound at least 0.85.
DEFAULT_CHECKS = (
    Check("latency_p95_ms", "p95", "le", 2000.0),
    Check("missed_events.rate", "missed_rate", "le", 0.01),
    Check("missed_events.ci_high", "missed_high", "le", 0.01),
    Check("spurious_trigger.rate", "spurious_rate", "le", 0.02),
    Check("spurious_trigger.ci_high", "spurious_high", "le", 0.03),
    Check("action_correctness.rate", "correct_rate", "ge", 0.90),
    Check("action_correctness.ci_low", "correct_low", "ge", 0.85),
)


def score_routings(trials: DataFrame) -> DataFrame:
    """Trial outcomes: the chosen label and whether it is correct. Unobserved
    trials are never correct."""
    chosen = chosen_label("response_text", "action_taken")
    correct = F.coalesce(F.col("observed") & F.col("action_taken")
                         & (chosen == F.col("expected_routing")), F.lit(False))
    return trials.select("trial_id", "experiment_id", "arm", "fixture_id", "observed",
                         "latency_ms", "action_taken", chosen.alias("chosen"),
                         "expected_routing", correct.alias("correct"))


def scored_trials(trials: DataFrame) -> DataFrame:
    """Trial outcomes for metrics, where an action without an answer text
    counts as the default routing."""
    return score_routings(trials.withColumn(
        "response_text", F.coalesce("response_text", F.lit(""))))


def _rate_cols(k: Column, n: Column, prefix: str) -> list[Column]:
    return [rate(k, n).alias(f"{prefix}_rate"), wilson_low(k, n).alias(f"{prefix}_low"),
            wilson_high(k, n).alias(f"{prefix}_high")]


def outcome_metrics(trials: DataFrame) -> DataFrame:
    """Per experiment and arm: nearest-rank p50 and p95 of observed
    latencies, and missed, spurious and correct rates with Wilson bounds."""
    scored = scored_trials(trials)
    keys = ["experiment_id", "arm"]
    counts = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("observed")).alias("missed"),
        F.count_if(F.col("action_taken") & ~F.col("observed")).alias("spurious"),
        F.count_if("action_taken").alias("acted"),
        F.count_if("correct").alias("correct"),
        F.count_if(F.col("observed") & F.col("latency_ms").isNotNull()).alias("m"))
    values = scored.where(F.col("observed") & F.col("latency_ms").isNotNull()).select(
        *keys, F.col("latency_ms").alias("v"))
    pct = quantiles.nearest_rank(values, keys, {"p50": 50, "p95": 95},
                                 counts=counts.select(*keys, F.col("m").alias("n")))
    out = counts.join(pct.drop("n"), keys, "left")
    n = F.col("n")
    return out.select(
        *keys, "n", "p50", "p95",
        *_rate_cols(F.col("missed"), n, "missed"),
        *_rate_cols(F.col("spurious"), n, "spurious"),
        *_rate_cols(F.col("correct"), F.col("acted"), "correct"))


def threshold_gate(metrics: DataFrame, checks: tuple[Check, ...] = DEFAULT_CHECKS,
                   advisory: frozenset[str] = frozenset(),
                   keys: tuple[str, ...] = ("experiment_id", "arm")) -> DataFrame:
    """One row per group and check: value, limit, ok (equality passes, null
    fails), advisory; and the group's verdict, which advisory checks never
    fail."""
    entries = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c.name).alias("check_name"),
                                 F.col(c.metric).cast("double").alias("value"),
                                 F.lit(c.limit).alias("limit_value"), F.lit(c.op).alias("op"),
                                 F.lit(c.name in advisory).alias("advisory"))
                        for i, c in enumerate(checks)])
    rows = metrics.select(*keys, F.explode(entries).alias("c")).select(*keys, "c.*")
    ok = F.coalesce(F.when(F.col("op") == "le", F.col("value") <= F.col("limit_value"))
                    .otherwise(F.col("value") >= F.col("limit_value")), F.lit(False))
    rows = rows.withColumn("ok", ok)
    w = Window.partitionBy(*keys)
    return rows.select(*keys, "pos", "check_name", "value", "limit_value", "ok", "advisory",
                       F.bool_and(F.col("ok") | F.col("advisory")).over(w).alias("arm_pass"))


def run_report(trials: DataFrame, checks: tuple[Check, ...] = DEFAULT_CHECKS) -> DataFrame:
    """Per experiment and arm: trials, p95, rates with their gating bounds,
    the gate verdict and the failing checks in check order."""
    work_root(trials.sparkSession)
    # Read twice below (gate and report): computed once.
    metrics = outcome_metrics(trials).checkpoint()
    gate = threshold_gate(metrics, checks)
    failed = gate.groupBy("experiment_id", "arm").agg(
        F.transform(F.array_sort(F.collect_list(F.when(~F.col("ok"), F.struct("pos", "check_name")))),
                    lambda s: s["check_name"]).alias("failed_checks"))
    out = metrics.join(failed, ["experiment_id", "arm"], "left")
    return out.select(
        "experiment_id", "arm", F.col("n").alias("trials"), "p95", "missed_rate", "missed_high",
        "spurious_rate", "spurious_high", "correct_rate", "correct_low",
        (F.size("failed_checks") == 0).alias("pass"), "failed_checks")


def routing_breakdown(trials: DataFrame) -> DataFrame:
    """Per experiment, arm and expected label: where the routings went."""
    scored = scored_trials(trials)
    keys = ["experiment_id", "arm", "expected_routing"]
    counts = scored.groupBy(*keys, "chosen").agg(F.count(F.lit(1)).alias("trials"))
    w = Window.partitionBy(*keys)
    return counts.select(*keys, "chosen", "trials",
                         (F.col("trials") / F.sum("trials").over(w)).alias("share"))


def mcnemar_exact(a_only: Column, b_only: Column) -> Column:
    """Two-sided exact McNemar p-value: ``min(1, 2 * P(X <= s))`` for X ~
    Binomial(d, 1/2), d discordant pairs and s the smaller count; 1 when d
    is 0. Summed in log space so large d does not underflow."""
    d = (a_only + b_only).cast("int")
    s = F.least(a_only, b_only).cast("int")
    ln2 = math.log(2.0)
    start = F.struct((-d.cast("double") * F.lit(ln2)).alias("lt"),
                     F.exp(-d.cast("double") * F.lit(ln2)).alias("acc"))
    folded = F.aggregate(
        F.sequence(F.lit(1), F.greatest(s, F.lit(1))), start,
        lambda st, i: F.struct(
            (st["lt"] + F.log((d - i + 1).cast("double")) - F.log(i.cast("double"))).alias("lt"),
            F.when(i <= s, st["acc"] + F.exp(st["lt"] + F.log((d - i + 1).cast("double"))
                                             - F.log(i.cast("double"))))
            .otherwise(st["acc"]).alias("acc")))
    return F.when(d == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.lit(2.0) * folded["acc"]))


def paired_comparison(trials: DataFrame) -> DataFrame:
    """Per experiment: pairs of the same fixture in arms a and b, their 2x2
    correctness counts, rate difference and exact McNemar p-value."""
    scored = scored_trials(trials).select("experiment_id", "arm", "fixture_id", "correct")
    a = scored.where(F.col("arm") == "a").select("experiment_id", "fixture_id",
                                                  F.col("correct").alias("ca"))
    b = scored.where(F.col("arm") == "b").select("experiment_id", "fixture_id",
                                                  F.col("correct").alias("cb"))
    pairs = a.join(b, ["experiment_id", "fixture_id"], "inner")
    agg = pairs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("ca") & F.col("cb")).alias("both"),
        F.count_if(F.col("ca") & ~F.col("cb")).alias("a_only"),
        F.count_if(~F.col("ca") & F.col("cb")).alias("b_only"),
        F.count_if(~F.col("ca") & ~F.col("cb")).alias("neither"))
    n = F.col("pairs").cast("double")
    rate_a = (F.col("both") + F.col("a_only")) / n
    rate_b = (F.col("both") + F.col("b_only")) / n
    return agg.select("experiment_id", "pairs", "both", "a_only", "b_only", "neither",
                      rate_a.alias("rate_a"), rate_b.alias("rate_b"),
                      (rate_a - rate_b).alias("diff"),
                      mcnemar_exact(F.col("a_only"), F.col("b_only")).alias("p_value"))


#: Midpoints between the scheduled writes at 100, 5,000 and 10,000 ms.
SCHEDULE_MIDPOINTS_MS = (2550.0, 7500.0)
BUCKETS = ("delivered_n0", "delivered_n1", "delivered_n2", "timeout", "error")


def call_bucket(delivered_n: Column | None = None) -> Column:
    """Which scheduled write a warm-up call caught, from its raw fields."""
    dn = F.col("delivered_n") if delivered_n is None else delivered_n
    delivered = (F.col("closed_reason") == "max_events") & (F.col("events_returned") >= 1)
    lo, hi = SCHEDULE_MIDPOINTS_MS
    by_wall = (F.when(F.col("wall_ms") < lo, F.lit("delivered_n0"))
               .when(F.col("wall_ms") < hi, F.lit("delivered_n1"))
               .otherwise(F.lit("delivered_n2")))
    by_index = (F.when(dn == 0, F.lit("delivered_n0")).when(dn == 1, F.lit("delivered_n1"))
                .when(dn == 2, F.lit("delivered_n2")))
    return (F.when(F.coalesce(delivered, F.lit(False)), F.coalesce(by_index, by_wall))
            .when(F.col("closed_reason") == "timeout", F.lit("timeout"))
            .otherwise(F.lit("error")))


def delivery_buckets(calls: DataFrame) -> DataFrame:
    """Per warm-up run: calls by which scheduled write they caught, timeouts
    and errors, summing to the total."""
    tagged = calls.withColumn("bucket", call_bucket())
    return tagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("bucket") == b).alias(b) for b in BUCKETS])


def timeout_budget(calls: DataFrame) -> DataFrame:
    """Per warm-up run: 1.5 times the p99 wall time of delivered calls, in
    whole seconds, kept between 12 and 30 s; 30 s with no delivered call."""
    tagged = calls.withColumn("bucket", call_bucket())
    is_delivered = F.col("bucket").startswith("delivered")
    counts = tagged.groupBy("run_id").agg(F.count_if(is_delivered).alias("delivered"))
    values = tagged.where(is_delivered).select("run_id", F.col("wall_ms").alias("v"))
    q = quantiles.interpolated(values, ["run_id"], {"p99": 0.99},
                               counts=counts.select("run_id", F.col("delivered").alias("n")))
    out = counts.join(q.drop("n"), "run_id", "left")
    budget = F.least(F.lit(30000), F.greatest(
        F.lit(12000), (F.ceil(F.lit(1.5) * F.col("p99") / F.lit(1000.0)) * 1000)))
    return out.select("run_id", "delivered", "p99",
                      F.when(F.col("p99").isNull(), F.lit(30000)).otherwise(budget)
                      .cast("bigint").alias("budget_ms"))


def drain_reconcile(scenarios: DataFrame, outcomes: DataFrame, min_rate: float = 0.95,
                    advisory_low: float = 0.92) -> DataFrame:
    """Judges every drain scenario by the outcomes that were logged for it.

    A drained row counts once, by its latest outcome. A scenario is correct when
    its forwarded, dead-lettered and failed counts are the expected ones and its
    close reason is an allowed one. Each run's share of correct scenarios, the
    lower end of its Wilson interval and the gate stand on all of its rows; the
    check of the lower end is advisory."""
    last = outcomes.groupBy("scenario_id", "source_id").agg(
        F.max_by("outcome", "outcome_id").alias("outcome"))
    kinds = ("forwarded", "dead_lettered", "failed")
    counts = last.groupBy("scenario_id").agg(
        *[F.count_if(F.col("outcome") == kind).alias(kind) for kind in kinds])
    joined = scenarios.join(counts, "scenario_id", "left").fillna(0, list(kinds))
    right = F.array_contains("expected_reasons", F.col("closed_reason"))
    for kind in kinds:
        right = right & (F.col(kind) == F.col(f"expected_{kind}"))
    judged = joined.withColumn("correct", F.coalesce(right, F.lit(False)))
    k, n = F.col("_k"), F.col("_n")
    runs = judged.groupBy("run_id").agg(
        F.count_if("correct").alias("_k"), F.count(F.lit(1)).alias("_n")).select(
        F.col("run_id").alias("_run"), rate(k, n).alias("run_rate"), wilson_low(k, n).alias("run_ci_low"))
    return judged.join(runs, F.col("run_id").eqNullSafe(F.col("_run"))).select(
        "scenario_id", "run_id", *kinds, "correct", "run_rate", "run_ci_low",
        (F.col("run_rate") >= min_rate).alias("run_pass"),
        (F.col("run_ci_low") >= advisory_low).alias("ci_ok"))


# ---------------------------------------------------------------- rates by level


def rates_by_level(rows: DataFrame, measures: dict[str, tuple[Column, Column]], levels: list[str],
                   confidence: float = 0.95) -> DataFrame:
    """Rates with Wilson intervals at every level, from all rows down to the finest
    groups of ``levels``; columns that a level does not group by are null.

    A measure is a pair of conditions: which rows count as trials, and which of
    those as successes. One pass counts all of them at all levels."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    counted = rows.rollup(*levels).agg(*[
        F.struct(F.count_if(trial & success).alias("successes"), F.count_if(trial).alias("trials")).alias(name)
        for name, (trial, success) in measures.items()])
    each = counted.select(*levels, F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name)["successes"].alias("successes"),
                 F.col(name)["trials"].alias("trials")) for name in measures])).alias("m")).select("m.*", *levels)
    k, n = F.col("successes"), F.col("trials")
    return each.select("measure", *levels, k, n, rate(k, n).alias("rate"), wilson_low(k, n, z).alias("ci_low"),
                       wilson_high(k, n, z).alias("ci_high"))


def slice_rates(trials: DataFrame, confidence: float = 0.95, flags: tuple[str, ...] = ()) -> DataFrame:
    """How often routing missed an event, acted without one, or chose the right
    label: over all trials, then by experiment, arm, expected label and seed ticket.
    ``flags`` names further boolean columns to measure over all trials."""
    scored = scored_trials(trials).join(trials.select("trial_id", *flags), "trial_id") if flags else scored_trials(trials)
    every = F.lit(True)
    measures = {"missed": (every, ~F.col("observed")), "spurious": (every, F.col("action_taken") & ~F.col("observed")),
                "correct": (F.col("action_taken"), F.col("correct")), **{name: (every, F.col(name)) for name in flags}}
    seed = F.regexp_replace("fixture_id", "-v[0-9]+$", "")
    return rates_by_level(scored.withColumn("seed", seed), measures,
                          ["experiment_id", "arm", "expected_routing", "seed"], confidence)
