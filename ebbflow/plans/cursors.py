"""Named jobs that advance the watcher cursor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.operators import cursors as ops
from ebbflow.session import new_work_dir
from ebbflow.sources.tables import read_table


def cursor_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each watcher's latest request; the merged table is written as a
    new version and returned with each row's verdict."""
    merged = ops.cursor_advance(read_table(spark, data_dir, "watch_cursors"),
                                read_table(spark, data_dir, "cursor_commits"))
    out = new_work_dir(spark, "cursor_advance")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


LATEST_REQUEST_MERGE_SQL = """
WITH a AS (SELECT watcher_id, arg_max(last_processed_pk, (requested_at, commit_id)) AS a_pk,
                  arg_max(last_processed_at, (requested_at, commit_id)) AS a_at,
                  arg_max(idempotency_key, (requested_at, commit_id)) AS a_idem
           FROM cursor_commits GROUP BY watcher_id),
j AS (SELECT c.*, a.a_pk, a.a_at, a.a_idem,
             CASE WHEN a.watcher_id IS NULL THEN NULL
                  WHEN c.status = 'dlq' THEN 'dlq_terminal'
                  WHEN c.idempotency_key <> '' AND c.idempotency_key = a.a_idem THEN 'deduped'
                  WHEN c.last_processed_pk <> '' AND a.a_pk <= c.last_processed_pk THEN 'non_monotonic'
                  ELSE 'committed' END AS verdict
      FROM watch_cursors c LEFT JOIN a USING (watcher_id))
SELECT watcher_id,
       CASE WHEN verdict = 'committed' THEN a_pk ELSE last_processed_pk END AS last_processed_pk,
       CASE WHEN verdict = 'committed' THEN a_at ELSE last_processed_at END AS last_processed_at,
       CASE WHEN verdict = 'committed' THEN a_idem ELSE idempotency_key END AS idempotency_key,
       CASE WHEN verdict = 'committed' THEN 'committed' ELSE status END AS status, verdict
FROM j
"""


def cursor_commit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every request in order; write the final cursor table and return
    each request's verdict and the mark after it."""
    per_request, final = ops.cursor_commit_replay(read_table(spark, data_dir, "watch_cursors"),
                                                  read_table(spark, data_dir, "cursor_commits"))
    out = new_work_dir(spark, "cursor_commit_replay")
    per_request.write.mode("overwrite").parquet(f"{out}/verdicts")
    written = spark.read.parquet(f"{out}/verdicts")
    final.write.mode("overwrite").parquet(f"{out}/cursors")
    return written
