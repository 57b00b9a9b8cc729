"""Delivery analytics: matching sends to receipts, latency, percentiles, rates.

Latencies are measured in milliseconds as doubles. Exact percentiles use the
bucketed order statistics of ``ebbflow.functions.quantiles``, so a channel
carrying most traffic is never sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.functions import quantiles
from ebbflow.functions.ordered import items_above
from ebbflow.functions.stats import rate, wilson_high, wilson_low
from ebbflow.operators.watch import ts_lit

DEFAULT_DEADLINE_MS = 5000


def millis_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One delivery per distinct message id: its channel and send time, the
    earliest receipt, and the latency between them."""
    per_id = messages.groupBy("message_id").agg(
        F.min_by(F.struct("channel", "sent_at"), F.struct("received_at", "msg_seq")).alias("m"),
        F.min("received_at").alias("received_at"))
    return per_id.select("message_id", F.col("m.channel").alias("channel"),
                         F.col("m.sent_at").alias("sent_at"), "received_at",
                         millis_between(F.col("received_at"), F.col("m.sent_at")).alias("latency_ms"))


def match_deliveries(outbox: DataFrame, messages: DataFrame,
                     timeout_ms: int = DEFAULT_DEADLINE_MS) -> DataFrame:
    """Each outbox row with its first receipt within ``timeout_ms`` after the
    insert, the latency, or a miss. The receipts are reduced to the first one
    per message id inside the bound before anything else."""
    receipts = messages.select(F.col("message_id").alias("id"), "received_at")
    inside = (outbox.select("id", "inserted_at").join(receipts, "id", "inner")
              .where((F.col("received_at") >= F.col("inserted_at"))
                     & (F.unix_micros("received_at")
                        <= F.unix_micros("inserted_at") + F.lit(int(timeout_ms) * 1000)))
              .groupBy("id").agg(F.min("received_at").alias("received_at")))
    joined = outbox.join(inside, "id", "left")
    return joined.select(
        "id", "destination", "inserted_at", "received_at",
        millis_between(F.col("received_at"), F.col("inserted_at")).alias("latency_ms"),
        F.col("received_at").isNotNull().alias("delivered"))


def latency_asof(messages: DataFrame, outbox: DataFrame, start: dt.datetime) -> DataFrame:
    """For each receipt, the latest outbox insert to the same destination at
    or before it, and the time since (since ``start`` when there is none).

    An as-of join: inserts and receipts of one destination are merged in time
    order and scanned by range buckets (see ``items_above``), on negated times,
    so "at or before" becomes "at or above"."""
    items = outbox.select(F.col("destination").alias("channel"),
                          (-F.unix_micros("inserted_at")).alias("v"),
                          (-F.unix_micros("inserted_at")).alias("x"))
    probes = messages.select("channel", F.col("msg_seq").alias("pid"),
                             (-F.unix_micros("received_at")).alias("v"))
    found = items_above(items, probes, ["channel"], strict=False)
    last = F.when(F.col("x_min").isNotNull(), F.timestamp_micros(-F.col("x_min")))
    out = messages.join(found, messages["msg_seq"] == found["pid"], "left")
    since = F.coalesce(last, ts_lit(start))
    return out.select("msg_seq", "channel", "received_at", last.alias("last_commit"),
                      millis_between(F.col("received_at"), since).alias("latency_ms"))


def percentile_nearest_rank(messages: DataFrame, percents: dict[str, float] | None = None) -> DataFrame:
    """Per channel: n deliveries and nearest-rank percentiles of latency."""
    percents = percents or {"p50": 50, "p95": 95}
    values = first_deliveries(messages).select("channel", F.col("latency_ms").alias("v"))
    return quantiles.nearest_rank(values, ["channel"], percents)


def percentile_interpolated(messages: DataFrame, qs: dict[str, float] | None = None) -> DataFrame:
    """Per channel: n deliveries and interpolated quantiles of latency."""
    qs = qs or {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    values = first_deliveries(messages).select("channel", F.col("latency_ms").alias("v"))
    return quantiles.interpolated(values, ["channel"], qs)


def approx_delivery_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel: exact n and approximate latency quantiles from a
    mergeable sketch (rank error about n / accuracy)."""
    d = first_deliveries(messages)
    agg = d.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return agg.select("channel", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p95"),
                      F.get("q", 2).alias("p99"))


def wilson_rate(outbox: DataFrame) -> DataFrame:
    """Per destination: acknowledged share of rows with its Wilson interval."""
    agg = outbox.groupBy("destination").agg(
        F.count_if(F.col("forwarded_at").isNotNull()).alias("successes"),
        F.count(F.lit(1)).alias("trials"))
    k, n = F.col("successes"), F.col("trials")
    return agg.select("destination", "successes", "trials", rate(k, n).alias("rate"),
                      wilson_low(k, n).alias("ci_low"), wilson_high(k, n).alias("ci_high"))


def latency_slo(outbox: DataFrame, messages: DataFrame, p95_max: float = 2000.0,
                timeout_ms: int = DEFAULT_DEADLINE_MS) -> DataFrame:
    """Per destination: trials, deliveries within the deadline, timeouts,
    interpolated p50/p95/p99 of delivered latency, and whether p95 is under
    the limit with at least 95% delivered."""
    matched = match_deliveries(outbox, messages, timeout_ms)
    counts = matched.groupBy("destination").agg(
        F.count(F.lit(1)).alias("trials"), F.count_if("delivered").alias("delivered"))
    values = matched.where("delivered").select("destination", F.col("latency_ms").alias("v"))
    q = quantiles.interpolated(values, ["destination"], {"p50": 0.5, "p95": 0.95, "p99": 0.99},
                               counts=counts.select("destination", F.col("delivered").alias("n")))
    out = counts.join(q.drop("n"), "destination", "left")
    n = F.col("trials")
    passed = (F.col("p95").isNotNull() & (F.col("p95") < F.lit(float(p95_max)))
              & (F.col("delivered") >= F.ceil(F.lit(0.95) * n)))
    return out.select("destination", n.alias("n"), "delivered",
                      (n - F.col("delivered")).alias("timeouts"), "p50", "p95", "p99",
                      F.coalesce(passed, F.lit(False)).alias("pass"))
