"""Named change-log jobs over the ``row_changes`` and ``table_columns`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.operators import changes as ops
from ebbflow.operators import typed_log
from ebbflow.plans.common import (
    WINDOW_START,
    sql_effective,
    sql_has_keys,
    sql_is_object,
    sql_kind,
    sql_strict_eq,
    sql_window,
)
from ebbflow.session import new_work_dir, read_if_exists
from ebbflow.sources.tables import clustered_for_write, read_table

SCAN_TABLE, SCAN_SCHEMA = "job_status", "ops"
EVENT = "UPDATE"
EQ_COLUMN, EQ_VALUE = "state", "running"
RANGE_COLUMN, RANGE_OP, RANGE_VALUE = "progress", "gt", 50
IN_COLUMN, IN_VALUES = "state", ["done", "stalled", None]
TRANSITION_COLUMN = "status"


def change_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored change of ``ops.job_status``, copies included."""
    return ops.change_scan(read_table(spark, data_dir, "row_changes"), SCAN_TABLE, SCAN_SCHEMA)


CHANGES_OF_ONE_TABLE_SQL = f"""
SELECT change_seq, event_type, schema_name, table_name, row_key, new_row, old_row,
       commit_timestamp, received_at
FROM row_changes WHERE table_name = '{SCAN_TABLE}' AND schema_name = '{SCAN_SCHEMA}'
"""


def change_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change as an envelope with absent images as null."""
    return ops.change_normalize(read_table(spark, data_dir, "row_changes"))


NORMALIZED_ENVELOPES_SQL = f"""
SELECT change_seq AS seq, event_type AS event, table_name, schema_name,
       CASE WHEN {sql_has_keys('new_row')} THEN new_row END AS new,
       CASE WHEN {sql_has_keys('old_row')} THEN old_row END AS old, commit_timestamp
FROM row_changes
"""


def effective_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image each change's filter reads, and which side it came from."""
    return ops.effective_row(read_table(spark, data_dir, "row_changes"))


EFFECTIVE_IMAGES_SQL = f"""
SELECT change_seq, event_type, table_name, {sql_effective()} AS image,
       CASE WHEN {sql_has_keys('new_row')} THEN true WHEN {sql_has_keys('old_row')} THEN false END
       AS from_new
FROM row_changes
"""


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """All UPDATE changes."""
    df = ops.filter_event_type(read_table(spark, data_dir, "row_changes"), EVENT)
    return df.select("change_seq", "event_type", "table_name", "row_key", "new_row", "old_row",
                     "commit_timestamp")


CHANGES_OF_ONE_EVENT_TYPE_SQL = f"""
SELECT change_seq, event_type, table_name, row_key, new_row, old_row, commit_timestamp
FROM row_changes WHERE event_type = '{EVENT}'
"""

_FILTER_COLS = ["change_seq", "event_type", "table_name", "row_key", "new_row", "old_row"]


def filter_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose effective image has ``state`` strictly equal to ``running``."""
    df = ops.filter_equality(read_table(spark, data_dir, "row_changes"), EQ_COLUMN, "eq", EQ_VALUE)
    return df.select(*_FILTER_COLS)


CHANGES_WITH_STATE_RUNNING_SQL = f"""
SELECT change_seq, event_type, table_name, row_key, new_row, old_row FROM row_changes
WHERE {sql_strict_eq(sql_effective(), EQ_COLUMN, EQ_VALUE)}
"""


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose effective image has a numeric ``progress`` above 50."""
    df = ops.filter_range(read_table(spark, data_dir, "row_changes"), RANGE_COLUMN, RANGE_OP,
                          RANGE_VALUE)
    return df.select(*_FILTER_COLS)


CHANGES_WITH_PROGRESS_ABOVE_SQL = f"""
SELECT change_seq, event_type, table_name, row_key, new_row, old_row FROM row_changes
WHERE coalesce({sql_kind(sql_effective(), RANGE_COLUMN)} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND json_extract({sql_effective()}, '$."{RANGE_COLUMN}"')::DOUBLE > {RANGE_VALUE}, false)
"""


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose effective image has ``state`` in (done, stalled, null)."""
    df = ops.filter_in(read_table(spark, data_dir, "row_changes"), IN_COLUMN, IN_VALUES)
    return df.select(*_FILTER_COLS)


CHANGES_WITH_STATE_IN_LIST_SQL = f"""
SELECT change_seq, event_type, table_name, row_key, new_row, old_row FROM row_changes
WHERE {' OR '.join(sql_strict_eq(sql_effective(), IN_COLUMN, v) for v in IN_VALUES)}
"""


def filter_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that changed a ticket's ``status``."""
    return ops.filter_transitions(read_table(spark, data_dir, "row_changes"), TRANSITION_COLUMN)


_NUMBER_KINDS = "('UBIGINT', 'BIGINT', 'DOUBLE')"

CHANGED_VALUES_SQL = f"""
WITH u AS (
  SELECT change_seq, table_name, row_key, new_row, old_row,
         {sql_kind('new_row', TRANSITION_COLUMN)} AS nk, {sql_kind('old_row', TRANSITION_COLUMN)} AS ok
  FROM row_changes
  WHERE event_type = 'UPDATE' AND {sql_has_keys('new_row')} AND {sql_has_keys('old_row')})
SELECT change_seq, table_name, row_key,
       CAST(json_extract(old_row, '$."{TRANSITION_COLUMN}"') AS VARCHAR) AS old_value,
       CAST(json_extract(new_row, '$."{TRANSITION_COLUMN}"') AS VARCHAR) AS new_value
FROM u
WHERE nk IS NOT NULL AND ok IS NOT NULL AND NOT (
  CASE WHEN nk IN {_NUMBER_KINDS} AND ok IN {_NUMBER_KINDS}
         THEN json_extract(new_row, '$."{TRANSITION_COLUMN}"')::DOUBLE
              = json_extract(old_row, '$."{TRANSITION_COLUMN}"')::DOUBLE
       WHEN nk <> ok THEN false
       WHEN nk = 'NULL' THEN true
       ELSE CAST(json_extract(new_row, '$."{TRANSITION_COLUMN}"') AS VARCHAR)
            = CAST(json_extract(old_row, '$."{TRANSITION_COLUMN}"') AS VARCHAR) END)
"""


def replica_identity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old images narrowed to the declared primary key (identity ``default``)."""
    return ops.replica_identity_view(read_table(spark, data_dir, "row_changes"),
                                     read_table(spark, data_dir, "table_columns"), "default")


KEY_ONLY_OLD_IMAGES_SQL = f"""
WITH pk AS (SELECT DISTINCT schema_name, table_name, column_name FROM table_columns
            WHERE is_primary_key),
r AS (SELECT row_number() OVER () AS rid, * FROM row_changes),
kv AS (SELECT r.rid, pk.column_name AS k,
              json_extract(r.old_row, '$."' || pk.column_name || '"') AS v
       FROM r JOIN pk USING (schema_name, table_name)
       WHERE {sql_has_keys('r.old_row')}
         AND json_type(r.old_row, '$."' || pk.column_name || '"') IS NOT NULL),
o AS (SELECT rid, CAST(json_group_object(k, v) AS VARCHAR) AS old FROM kv GROUP BY rid)
SELECT r.change_seq, r.event_type, r.table_name, r.new_row, o.old
FROM r LEFT JOIN o USING (rid)
"""


def describe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns of every captured table with image key counts."""
    return ops.describe_changes(read_table(spark, data_dir, "table_columns"),
                                read_table(spark, data_dir, "row_changes"))


DECLARED_COLUMNS_WITH_IMAGE_COUNTS_SQL = f"""
WITH declared AS (SELECT DISTINCT ON (schema_name, table_name, column_name) * FROM table_columns),
tabs AS (SELECT DISTINCT schema_name, table_name FROM declared),
ch AS (SELECT DISTINCT ON (change_seq) c.* FROM row_changes c
       JOIN tabs USING (schema_name, table_name)),
nk AS (SELECT schema_name, table_name, unnest(json_keys(new_row)) AS column_name, new_row
       FROM ch WHERE {sql_is_object('new_row')}),
nc AS (SELECT schema_name, table_name, column_name, count(*) AS new_present,
              count(*) FILTER (WHERE json_type(new_row, '$."' || column_name || '"') <> 'NULL')
              AS new_nonnull FROM nk GROUP BY ALL),
ok AS (SELECT schema_name, table_name, unnest(json_keys(old_row)) AS column_name
       FROM ch WHERE {sql_is_object('old_row')}),
oc AS (SELECT schema_name, table_name, column_name, count(*) AS old_present FROM ok GROUP BY ALL),
seen AS (SELECT * FROM nc FULL JOIN oc USING (schema_name, table_name, column_name))
SELECT schema_name, table_name, column_name, ordinal, data_type, is_nullable, is_generated,
       is_primary_key, rls_enabled, replica_identity,
       coalesce(new_present, 0) AS new_present, coalesce(new_nonnull, 0) AS new_nonnull,
       coalesce(old_present, 0) AS old_present
FROM declared FULL JOIN seen USING (schema_name, table_name, column_name)
"""


def change_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw feed as a typed log partitioned by schema, table and commit
    date, with malformed records in a quarantine table; return the landed log.

    Reruns are idempotent: rows whose ``change_seq`` is already landed, and
    records already in quarantine, are not appended again."""
    out_dir = out_dir or new_work_dir(spark, "change_feed_ingest")
    good, quarantined = ops.change_feed_typed(read_table(spark, data_dir, "row_changes"))
    log_path = f"{out_dir}/log"
    landed = read_if_exists(spark, log_path)
    if landed is not None:
        good = good.join(landed.select("change_seq"), "change_seq", "left_anti")
    parts = ["schema_name", "table_name", "commit_date"]
    (clustered_for_write(good, parts, "change_seq").write.mode("append").partitionBy(*parts)
     .parquet(log_path))
    refused = read_if_exists(spark, f"{out_dir}/quarantine")
    if refused is not None:
        quarantined = quarantined.exceptAll(refused.select(*quarantined.columns))
    quarantined.write.mode("append").parquet(f"{out_dir}/quarantine")
    # A declared schema keeps names such as 007 from being read as numbers.
    return spark.read.schema(good.schema).parquet(log_path).select(
        "change_seq", "event_type", "schema_name", "table_name", "row_key", "new_row", "old_row",
        "commit_timestamp", "received_at", F.col("commit_date").cast("date").alias("commit_date"))


def typed_change_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every captured table's changes with their declared column types, and
    list the values that do not fit."""
    root, columns = out_dir or new_work_dir(spark, "typed_change_log"), read_table(spark, data_dir, "table_columns")
    typed_log.land_typed_log(read_table(spark, data_dir, "row_changes"), columns, root)
    return typed_log.misfits(spark, columns, root)


def typed_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 job updates with progress above 50 within one day, read from the
    typed log: only that day's folder, and only row groups that can match."""
    root = new_work_dir(spark, "typed_watch")
    columns = read_table(spark, data_dir, "table_columns")
    typed_log.land_typed_log(read_table(spark, data_dir, "row_changes"), columns, root)
    return typed_log.watch_typed_log(
        typed_log.typed_log(spark, root, "ops", "job_status"), typed_log.declared_tables(columns)["ops", "job_status"],
        ops.ChangePredicate("UPDATE", "progress", "gt", 50), WINDOW_START, 24 * 3600 * 1000, 50).select(
        "change_seq", "row_key", "new.state", F.col("new.progress").cast("double").alias("progress"), "received_at")


FIRST_JOB_UPDATES_OF_A_DAY_SQL = f"""
SELECT DISTINCT change_seq, row_key, json_extract_string(new_row, '$.state') AS state,
       json_extract(new_row, '$.progress')::DOUBLE AS progress, received_at
FROM row_changes
WHERE schema_name = 'ops' AND table_name = 'job_status' AND event_type = 'UPDATE'
  AND {sql_window('received_at', WINDOW_START, 24 * 3600 * 1000)}
  AND coalesce({sql_kind(sql_effective(), 'progress')} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
               AND json_extract({sql_effective()}, '$.progress')::DOUBLE > 50, false)
ORDER BY change_seq LIMIT 50
"""


LANDED_CHANGE_LOG_SQL = f"""
SELECT DISTINCT ON (change_seq) change_seq, event_type, schema_name, table_name, row_key,
       CASE WHEN {sql_has_keys('new_row')} THEN new_row END AS new_row,
       CASE WHEN {sql_has_keys('old_row')} THEN old_row END AS old_row,
       commit_timestamp, received_at, CAST(timezone('UTC', commit_timestamp) AS DATE) AS commit_date
FROM row_changes
WHERE event_type IN ('INSERT', 'UPDATE', 'DELETE')
  AND (new_row IS NULL OR {sql_is_object('new_row')})
  AND (old_row IS NULL OR {sql_is_object('old_row')})
"""


def replay_to_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the current rows of every captured table from the whole log,
    written partitioned by schema and table, and read back."""
    out_dir = out_dir or new_work_dir(spark, "replay_to_snapshot")
    snap = ops.replay_to_snapshot(read_table(spark, data_dir, "row_changes"))
    parts = ["schema_name", "table_name"]
    (clustered_for_write(snap, parts, "row_key").write.mode("overwrite").partitionBy(*parts)
     .parquet(out_dir))
    return spark.read.schema(snap.schema).parquet(out_dir).select(
        "schema_name", "table_name", "row_key", "row_image", "last_change_seq",
        "last_commit_timestamp", "changes")


CURRENT_ROWS_FROM_LOG_SQL = f"""
WITH rel AS (
  SELECT DISTINCT ON (change_seq) * FROM row_changes
  WHERE event_type = 'DELETE' OR (event_type IN ('INSERT', 'UPDATE') AND {sql_has_keys('new_row')})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY schema_name, table_name, row_key
                               ORDER BY commit_timestamp DESC, change_seq DESC) AS rn,
         count(*) OVER (PARTITION BY schema_name, table_name, row_key) AS changes
  FROM rel)
SELECT schema_name, table_name, row_key, new_row AS row_image, change_seq AS last_change_seq,
       commit_timestamp AS last_commit_timestamp, changes
FROM ranked WHERE rn = 1 AND event_type <> 'DELETE'
"""


def suppress_echoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes as the session with the most writes should see them: without the
    echoes of what it wrote itself in the three seconds before."""
    writes = read_table(spark, data_dir, "session_writes")
    busiest = (writes.where("session_id IS NOT NULL").groupBy("session_id")
               .agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "session_id").limit(1).select("session_id"))
    own = writes.join(F.broadcast(busiest), "session_id", "left_semi")
    return ops.suppress_echoes(read_table(spark, data_dir, "row_changes"), own, 3000)


CHANGES_WITHOUT_ECHOES_SQL = """
WITH x AS (SELECT session_id FROM session_writes WHERE session_id IS NOT NULL
           GROUP BY session_id ORDER BY count(*) DESC, session_id LIMIT 1),
own AS (SELECT w.* FROM session_writes w JOIN x USING (session_id))
SELECT r.* FROM row_changes r
WHERE NOT EXISTS (SELECT 1 FROM own w WHERE r.schema_name = w.schema_name
                  AND r.table_name = w.table_name AND r.row_key = w.row_key
                  AND r.received_at >= w.written_at
                  AND epoch_us(r.received_at) <= epoch_us(w.written_at) + 3000000)
"""


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every captured row, written as a table."""
    out = new_work_dir(spark, "row_history")
    ops.row_history(read_table(spark, data_dir, "row_changes")).write.parquet(out)
    return spark.read.parquet(out)


ROW_VERSIONS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM row_changes
           WHERE event_type = 'DELETE'
              OR (event_type IN ('INSERT', 'UPDATE') AND {sql_has_keys('new_row')})),
o AS (SELECT *, count(*) FILTER (WHERE event_type <> 'DELETE') OVER w AS version,
             lead(commit_timestamp) OVER w AS valid_to
      FROM c WINDOW w AS (PARTITION BY schema_name, table_name, row_key
                          ORDER BY commit_timestamp, change_seq))
SELECT schema_name, table_name, row_key, version, change_seq, new_row AS row_image,
       commit_timestamp AS valid_from, valid_to
FROM o WHERE event_type <> 'DELETE'
"""
