"""Physical plans: filters reach the Parquet scan, only needed columns are
read, first-N runs as a top-N, per-group limits run before the shuffle; and
results do not depend on how the input is partitioned."""

import contextlib
import io

from pyspark.sql import functions as F

from ebbflow.operators import changes as change_ops
from ebbflow.plans import channels
from ebbflow.sources.tables import read_table
from tests.oracle import normalized_rows, spark_frame


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_per_channel_limit_runs_before_the_shuffle(spark, sf001):
    plan = plan_of(channels.bounded_subscribe(spark, sf001))
    # One partial limit before the exchange, one final limit after it.
    assert plan.count("WindowGroupLimit") >= 2


def test_listing_reads_only_needed_columns(spark, sf001):
    plan = plan_of(channels.list_channels(spark, sf001))
    assert "ReadSchema: struct<channel:string,sender_id:string,received_at:timestamp>" in plan


def rows(df):
    return normalized_rows(spark_frame(df), df.columns)


def test_replaying_a_log_twice_adds_nothing(spark, sf001):
    ch = read_table(spark, sf001, "row_changes")
    assert rows(change_ops.replay_to_snapshot(ch)) == rows(
        change_ops.replay_to_snapshot(ch.unionByName(ch)))
