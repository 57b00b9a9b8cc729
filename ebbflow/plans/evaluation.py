"""Named jobs over routing trials and warm-up calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.operators import evaluation as ops
from ebbflow.plans.common import sql_label, sql_wilson
from ebbflow.session import new_work_dir
from ebbflow.sources.tables import read_table


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triage_trials")


def score_routings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trial with its parsed label and correctness."""
    return ops.score_routings(_trials(spark, data_dir))


_SCORED_SQL = f"""
SELECT *, CASE WHEN action_taken AND response_text IS NOT NULL THEN {sql_label()} END AS chosen,
       coalesce(observed AND action_taken AND response_text IS NOT NULL
                AND {sql_label()} = expected_routing, false) AS correct
FROM triage_trials
"""

SCORED_TRIALS_SQL = f"""
SELECT trial_id, experiment_id, arm, fixture_id, observed, latency_ms, action_taken, chosen,
       expected_routing, correct FROM ({_SCORED_SQL})
"""

# For metrics, an action without an answer text counts as the default routing.
_JUDGED_SQL = f"""
SELECT *, CASE WHEN action_taken THEN {sql_label()} END AS chosen,
       coalesce(observed AND action_taken AND {sql_label()} = expected_routing, false) AS correct
FROM triage_trials
"""


def outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: latency percentiles and rates."""
    return ops.outcome_metrics(_trials(spark, data_dir))


_METRICS_SQL = f"""
WITH s AS ({_JUDGED_SQL}),
l AS (SELECT experiment_id, arm, latency_ms,
             row_number() OVER (PARTITION BY experiment_id, arm ORDER BY latency_ms) AS rk,
             count(*) OVER (PARTITION BY experiment_id, arm) AS m
      FROM s WHERE observed AND latency_ms IS NOT NULL),
p AS (SELECT experiment_id, arm,
             max(latency_ms) FILTER (WHERE rk = greatest(1, least(m, ceil(0.5 * m)))) AS p50,
             max(latency_ms) FILTER (WHERE rk = greatest(1, least(m, ceil(0.95 * m)))) AS p95
      FROM l GROUP BY ALL),
c AS (SELECT experiment_id, arm, count(*) AS n,
             count(*) FILTER (WHERE NOT observed) AS missed,
             count(*) FILTER (WHERE action_taken AND NOT observed) AS spurious,
             count(*) FILTER (WHERE action_taken) AS acted,
             count(*) FILTER (WHERE correct) AS correct
      FROM s GROUP BY ALL)
SELECT c.experiment_id, c.arm, n, coalesce(p50, 0) AS p50, coalesce(p95, 0) AS p95,
  missed / n AS missed_rate, {sql_wilson('missed', 'n', '-')} AS missed_low,
  {sql_wilson('missed', 'n', '+')} AS missed_high,
  spurious / n AS spurious_rate, {sql_wilson('spurious', 'n', '-')} AS spurious_low,
  {sql_wilson('spurious', 'n', '+')} AS spurious_high,
  CASE WHEN acted > 0 THEN correct / acted END AS correct_rate,
  {sql_wilson('correct', 'acted', '-')} AS correct_low,
  {sql_wilson('correct', 'acted', '+')} AS correct_high
FROM c LEFT JOIN p USING (experiment_id, arm)
"""

ARM_METRICS_SQL = _METRICS_SQL


def threshold_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arm's metrics against the default gate, one row per check."""
    gate = ops.threshold_gate(ops.outcome_metrics(_trials(spark, data_dir)))
    return gate.drop("pos")


ARM_GATE_SQL = f"""
WITH m AS ({_METRICS_SQL}),
c AS (
  SELECT experiment_id, arm, 'latency_p95_ms' AS check_name, p95 AS value, 2000.0 AS limit_value,
         coalesce(p95 <= 2000, false) AS ok FROM m
  UNION ALL SELECT experiment_id, arm, 'missed_events.rate', missed_rate, 0.01,
         coalesce(missed_rate <= 0.01, false) FROM m
  UNION ALL SELECT experiment_id, arm, 'missed_events.ci_high', missed_high, 0.01,
         coalesce(missed_high <= 0.01, false) FROM m
  UNION ALL SELECT experiment_id, arm, 'spurious_trigger.rate', spurious_rate, 0.02,
         coalesce(spurious_rate <= 0.02, false) FROM m
  UNION ALL SELECT experiment_id, arm, 'spurious_trigger.ci_high', spurious_high, 0.03,
         coalesce(spurious_high <= 0.03, false) FROM m
  UNION ALL SELECT experiment_id, arm, 'action_correctness.rate', correct_rate, 0.90,
         coalesce(correct_rate >= 0.90, false) FROM m
  UNION ALL SELECT experiment_id, arm, 'action_correctness.ci_low', correct_low, 0.85,
         coalesce(correct_low >= 0.85, false) FROM m)
SELECT *, false AS advisory, bool_and(ok) OVER (PARTITION BY experiment_id, arm) AS arm_pass FROM c
"""


def run_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the evaluation, gate every arm, and save the report: the
    summary as JSON and the scored trials as Parquet."""
    out_dir = out_dir or new_work_dir(spark, "run_report")
    trials = _trials(spark, data_dir)
    ops.scored_trials(trials).write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    ops.run_report(trials).write.mode("overwrite").parquet(f"{out_dir}/summary_table")
    summary = spark.read.parquet(f"{out_dir}/summary_table")
    summary.write.mode("overwrite").json(f"{out_dir}/summary")
    return summary


ARM_REPORT_SQL = f"""
WITH m AS ({_METRICS_SQL}),
g AS ({ARM_GATE_SQL}),
o AS (SELECT check_name, row_number() OVER () AS pos FROM (VALUES ('latency_p95_ms'),
        ('missed_events.rate'), ('missed_events.ci_high'), ('spurious_trigger.rate'),
        ('spurious_trigger.ci_high'), ('action_correctness.rate'),
        ('action_correctness.ci_low')) t(check_name)),
f AS (SELECT experiment_id, arm,
             coalesce(list(g.check_name ORDER BY o.pos) FILTER (WHERE NOT g.ok), []) AS failed_checks
      FROM g JOIN o USING (check_name) GROUP BY experiment_id, arm)
SELECT m.experiment_id, m.arm, n AS trials, p95, missed_rate, missed_high, spurious_rate,
       spurious_high, correct_rate, correct_low, len(failed_checks) = 0 AS pass, failed_checks
FROM m JOIN f USING (experiment_id, arm)
"""


def routing_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each expected label's routings went, per arm."""
    return ops.routing_breakdown(_trials(spark, data_dir))


ROUTING_CONFUSION_SQL = f"""
WITH s AS ({_JUDGED_SQL}),
g AS (SELECT experiment_id, arm, expected_routing, chosen, count(*) AS trials FROM s GROUP BY ALL)
SELECT *, trials / sum(trials) OVER (PARTITION BY experiment_id, arm, expected_routing) AS share FROM g
"""


def paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm a against arm b of each experiment on shared fixtures."""
    return ops.paired_comparison(_trials(spark, data_dir))


ARM_PAIRS_SQL = f"""
WITH s AS ({_JUDGED_SQL}),
p AS (SELECT a.experiment_id, a.correct AS ca, b.correct AS cb
      FROM s a JOIN s b ON a.experiment_id = b.experiment_id AND a.fixture_id = b.fixture_id
      WHERE a.arm = 'a' AND b.arm = 'b'),
g AS (SELECT experiment_id, count(*) AS pairs, count(*) FILTER (WHERE ca AND cb) AS "both",
             count(*) FILTER (WHERE ca AND NOT cb) AS a_only,
             count(*) FILTER (WHERE NOT ca AND cb) AS b_only,
             count(*) FILTER (WHERE NOT ca AND NOT cb) AS neither FROM p GROUP BY experiment_id),
t AS (SELECT g.experiment_id,
             sum(exp(lgamma(a_only + b_only + 1) - lgamma(i + 1) - lgamma(a_only + b_only - i + 1)
                     - (a_only + b_only) * ln(2))) AS tail
      FROM g, range(0, least(a_only, b_only) + 1) r(i) GROUP BY g.experiment_id)
SELECT g.*, ("both" + a_only) / pairs AS rate_a, ("both" + b_only) / pairs AS rate_b,
       ("both" + a_only) / pairs - ("both" + b_only) / pairs AS diff,
       CASE WHEN a_only + b_only = 0 THEN 1.0 ELSE least(1.0, 2 * t.tail) END AS p_value
FROM g JOIN t USING (experiment_id)
"""


def delivery_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-up calls per run by the write they caught."""
    return ops.delivery_buckets(read_table(spark, data_dir, "watch_calls"))


_BUCKET_SQL = """
CASE WHEN closed_reason = 'max_events' AND events_returned >= 1 THEN
       CASE WHEN delivered_n = 0 THEN 'delivered_n0' WHEN delivered_n = 1 THEN 'delivered_n1'
            WHEN delivered_n = 2 THEN 'delivered_n2' WHEN wall_ms < 2550 THEN 'delivered_n0'
            WHEN wall_ms < 7500 THEN 'delivered_n1' ELSE 'delivered_n2' END
     WHEN closed_reason = 'timeout' THEN 'timeout' ELSE 'error' END
"""

CALLS_BY_WRITE_CAUGHT_SQL = f"""
WITH b AS (SELECT run_id, {_BUCKET_SQL} AS bucket FROM watch_calls)
SELECT run_id, count(*) AS total,
  count(*) FILTER (WHERE bucket = 'delivered_n0') AS delivered_n0,
  count(*) FILTER (WHERE bucket = 'delivered_n1') AS delivered_n1,
  count(*) FILTER (WHERE bucket = 'delivered_n2') AS delivered_n2,
  count(*) FILTER (WHERE bucket = 'timeout') AS timeout,
  count(*) FILTER (WHERE bucket = 'error') AS error
FROM b GROUP BY run_id
"""


def timeout_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recommended wall budget per warm-up run."""
    return ops.timeout_budget(read_table(spark, data_dir, "watch_calls"))


WALL_BUDGET_SQL = f"""
WITH b AS (SELECT run_id, wall_ms, {_BUCKET_SQL} AS bucket FROM watch_calls),
g AS (SELECT run_id, count(*) FILTER (WHERE bucket LIKE 'delivered%') AS delivered,
             quantile_cont(wall_ms, 0.99) FILTER (WHERE bucket LIKE 'delivered%') AS p99
      FROM b GROUP BY run_id)
SELECT run_id, delivered, p99,
       CASE WHEN p99 IS NULL THEN 30000
            ELSE least(30000, greatest(12000, ceil(1.5 * p99 / 1000) * 1000)) END::BIGINT AS budget_ms
FROM g
"""


def slice_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed, spurious and correct rates from all trials down to single seed tickets."""
    return ops.slice_rates(_trials(spark, data_dir))


RATES_AT_EVERY_LEVEL_SQL = f"""
WITH s AS (SELECT *, regexp_replace(fixture_id, '-v[0-9]+$', '') AS seed FROM ({_JUDGED_SQL})),
m AS (SELECT 'missed' AS measure, NOT observed AS ok, * EXCLUDE (correct) FROM s
      UNION ALL SELECT 'spurious', action_taken AND NOT observed, * EXCLUDE (correct) FROM s
      UNION ALL SELECT 'correct', correct, * EXCLUDE (correct) FROM s),
g AS (SELECT measure, experiment_id, arm, expected_routing, seed,
             count(*) FILTER (WHERE ok) AS successes,
             count(*) FILTER (WHERE measure <> 'correct' OR action_taken) AS trials
      FROM m GROUP BY GROUPING SETS ((measure), (measure, experiment_id), (measure, experiment_id, arm),
        (measure, experiment_id, arm, expected_routing), (measure, experiment_id, arm, expected_routing, seed)))
SELECT *, CASE WHEN trials > 0 THEN successes / trials END AS rate,
       {sql_wilson('successes', 'trials', '-')} AS ci_low, {sql_wilson('successes', 'trials', '+')} AS ci_high
FROM g
"""
