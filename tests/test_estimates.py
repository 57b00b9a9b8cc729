"""Approximate jobs stay inside their stated error bounds on the stored
tables."""

import math

import numpy as np
from pyspark.sql import functions as F

from ebbflow.operators import delivery
from ebbflow.sources.tables import read_table


def test_sketched_quantiles_rank_error(spark, sf001):
    msgs = read_table(spark, sf001, "channel_messages")
    approx = {r["channel"]: r for r in delivery.approx_delivery_quantiles(msgs).collect()}
    exact = delivery.first_deliveries(msgs).groupBy("channel").agg(
        F.sort_array(F.collect_list("latency_ms")).alias("xs")).collect()
    for row in exact:
        xs = np.array(row["xs"])
        n = len(xs)
        got = approx[row["channel"]]
        assert got["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = np.searchsorted(xs, got[col], side="left")
            hi = np.searchsorted(xs, got[col], side="right")
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack
