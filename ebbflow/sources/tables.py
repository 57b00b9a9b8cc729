"""Declared schemas of the stored tables, and their batch and stream readers.

Tables are read with a declared schema, never inferred, so a drifting file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "row_changes": (
        "change_seq bigint, event_type string, schema_name string, table_name string, "
        "row_key string, new_row string, old_row string, commit_timestamp timestamp, "
        "received_at timestamp"
    ),
    "channel_messages": (
        "msg_seq bigint, message_id string, channel string, event string, payload string, "
        "private boolean, sender_id string, sent_at timestamp, received_at timestamp"
    ),
    "outbox": (
        "id string, destination string, event_type string, payload string, "
        "inserted_at timestamp, forwarded_at timestamp"
    ),
    "dead_letters": (
        "id string, source_id string, payload string, error string, failed_at timestamp"
    ),
    "watch_cursors": (
        "watcher_id string, schema_name string, table_name string, last_processed_pk string, "
        "last_processed_at timestamp, idempotency_key string, status string, attempts bigint, "
        "updated_at timestamp"
    ),
    "cursor_commits": (
        "commit_id bigint, watcher_id string, last_processed_pk string, "
        "last_processed_at timestamp, idempotency_key string, requested_at timestamp"
    ),
    "memberships": "user_id string, tenant_id string, role string, joined_at timestamp",
    "channel_joins": (
        "join_id bigint, user_id string, channel string, private boolean, requested_at timestamp"
    ),
    "support_tickets": (
        "id string, customer_id string, subject string, body string, status string, "
        "routing string, embedding array<float>, created_at timestamp, updated_at timestamp"
    ),
    "triage_trials": (
        "trial_id bigint, experiment_id string, arm string, model string, fixture_id string, "
        "observed boolean, latency_ms double, action_taken boolean, response_text string, "
        "expected_routing string, started_at timestamp"
    ),
    "watch_calls": (
        "call_id bigint, run_id string, n int, table_name string, outcome string, "
        "wall_ms double, insert_offsets_ms array<double>, delivered_n int, "
        "closed_reason string, events_returned int, http_status int, error_message string"
    ),
    "drain_scenarios": (
        "scenario_id bigint, run_id string, fixture_id string, max_events int, "
        "dead_letter_on boolean, closed_reason string, expected_forwarded int, "
        "expected_dead_lettered int, expected_failed int, expected_reasons array<string>, "
        "started_at timestamp"
    ),
    "drain_outcomes": (
        "outcome_id bigint, scenario_id bigint, source_id string, destination string, "
        "outcome string, attempts int, error string, settled_at timestamp"
    ),
    "session_writes": (
        "write_id bigint, session_id string, schema_name string, table_name string, "
        "row_key string, written_at timestamp"
    ),
    "ticket_files": "path string, content string",
    "table_columns": (
        "schema_name string, table_name string, column_name string, ordinal int, "
        "data_type string, is_nullable boolean, is_generated boolean, "
        "is_primary_key boolean, rls_enabled boolean, replica_identity string"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, the last one counting, as their senders'
    parsers do. Spark refuses such objects otherwise."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table with its declared schema."""
    accept_repeated_keys(spark)
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table, stored as a file or as a folder of part
    files; files added to the folder are picked up as they land."""
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream opens a single file only through a pattern; this one fits one name.
    return reader.parquet(f"{table_path(source_dir, name)[:-1]}[t]")


def clustered_for_write(df: DataFrame, partition_cols: list[str], order_col: str) -> DataFrame:
    """Range-partition rows on the output partition columns and an ordering
    column before a partitioned write: each task covers a contiguous range,
    so each output folder gets few files, and a folder holding a large share
    of the rows is still written by several tasks."""
    return df.repartitionByRange(*partition_cols, order_col)
