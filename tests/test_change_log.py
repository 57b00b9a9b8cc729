"""Landing the raw feed and replaying it, on small feeds the test builds."""

import os
import tempfile

from ebbflow.plans import changes as jobs
from tests.test_streams import CHANGES, change


def feed(spark, rows):
    root = tempfile.mkdtemp(prefix="feed-")
    spark.createDataFrame(rows, CHANGES).write.parquet(os.path.join(root, "row_changes.parquet"))
    return root


def test_a_second_run_lands_and_quarantines_nothing_twice(spark):
    # Made-up broken images: one is cut off, one has trailing text.
    root = feed(spark, [change(1, table="007"), change(2, table="1e3"), change(3, new='{"a":'),
                        change(4, new='{"a":1} x')])
    out = os.path.join(root, "out")
    for _ in range(2):
        landed = jobs.change_feed_ingest(spark, root, out).collect()
        assert sorted((r["change_seq"], r["table_name"]) for r in landed) == [(1, "007"), (2, "1e3")]
        assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 2


def test_replay_keeps_table_names(spark):
    root = feed(spark, [change(1, table="007", key="k"), change(2, "UPDATE", '{"a":2}', table="007", key="k"),
                        change(3, table="08", key="gone"), change(4, "DELETE", None, table="08", key="gone")])
    rows = jobs.replay_to_snapshot(spark, root).collect()
    assert [(r["table_name"], r["row_key"], r["row_image"], r["changes"]) for r in rows] == [
        ("007", "k", '{"a":2}', 2)]
