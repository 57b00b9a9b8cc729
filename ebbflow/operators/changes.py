"""Change-log jobs: scan, normalize, filter, narrow, profile, land and replay.

A change log has one row per captured row change: ``change_seq``,
``event_type`` (INSERT, UPDATE, DELETE), ``schema_name``, ``table_name``,
``row_key``, the ``new_row`` and ``old_row`` images as JSON text, and the
``commit_timestamp`` and ``received_at`` times. Redelivered copies repeat a
whole row, ``change_seq`` included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbflow.functions.json_values import (
    compact_value_text,
    effective_image,
    has_keys,
    is_object,
    json_kind,
    present_image,
    same_number,
    value_at,
    value_predicate,
)
from ebbflow.functions.times import utc_date

EVENT_TYPES = ("INSERT", "UPDATE", "DELETE")
FILTER_OPS = ("eq", "neq", "gt", "gte", "lt", "lte", "in")


class InvalidTable(ValueError):
    """Raised for a table that is not declared (error name INVALID_TABLE)."""

    code = "INVALID_TABLE"


@dataclass(frozen=True)
class ChangePredicate:
    """An event type (or ``*``) plus at most one ``(column, op, value)`` test on
    the effective image. ``value`` is a decoded JSON value: number, string,
    boolean, None, or a list for ``in``."""

    event: str = "*"
    column: str | None = None
    op: str | None = None
    value: object = None

    def __post_init__(self):
        if self.event != "*" and self.event not in EVENT_TYPES:
            raise ValueError(f"unknown event type: {self.event}")
        if self.column is not None and self.op not in FILTER_OPS:
            raise ValueError(f"unknown filter operator: {self.op}")

    def column_expr(self) -> Column:
        cond = event_matches(self.event)
        if self.column is not None:
            cond = cond & image_matches(self.column, self.op, self.value)
        return cond


def event_matches(event: str) -> Column:
    if event == "*":
        return F.lit(True)
    return F.col("event_type") == F.lit(event)


def image_matches(column: str, op: str, value: object) -> Column:
    """The column test on the effective image (new unless absent, else old)."""
    return value_predicate(value_at(effective_image(), column), op, value)


def change_scan(changes: DataFrame, table: str, schema: str = "public") -> DataFrame:
    """All changes of one table, copies included, columns unchanged. Both names
    compare exactly, so the filter is pushed to the Parquet scan."""
    return changes.where((F.col("table_name") == table) & (F.col("schema_name") == schema))


def change_normalize(changes: DataFrame) -> DataFrame:
    """Raw records to envelopes; an absent or empty image becomes null."""
    return changes.select(
        F.col("change_seq").alias("seq"),
        F.col("event_type").alias("event"),
        "table_name",
        "schema_name",
        present_image("new_row").alias("new"),
        present_image("old_row").alias("old"),
        "commit_timestamp",
    )


def effective_row(changes: DataFrame) -> DataFrame:
    """The image a filter reads: the whole new image if present, else the old."""
    new_present = has_keys("new_row")
    old_present = has_keys("old_row")
    return changes.select(
        "change_seq",
        "event_type",
        "table_name",
        effective_image().alias("image"),
        F.when(new_present, F.lit(True)).when(old_present, F.lit(False)).alias("from_new"),
    )


def filter_event_type(changes: DataFrame, event: str) -> DataFrame:
    """Changes of one event type; ``*`` keeps all."""
    ChangePredicate(event=event)
    return changes.where(event_matches(event))


def filter_changes(changes: DataFrame, column: str, op: str, value: object) -> DataFrame:
    """Changes whose effective image passes one strict column test."""
    return changes.where(ChangePredicate("*", column, op, value).column_expr())


def filter_equality(changes: DataFrame, column: str, op: str, value: object) -> DataFrame:
    if op not in ("eq", "neq"):
        raise ValueError("filter_equality takes eq or neq")
    return filter_changes(changes, column, op, value)


def filter_range(changes: DataFrame, column: str, op: str, value: object) -> DataFrame:
    if op not in ("gt", "gte", "lt", "lte"):
        raise ValueError("filter_range takes gt, gte, lt or lte")
    return filter_changes(changes, column, op, value)


def filter_in(changes: DataFrame, column: str, values: object) -> DataFrame:
    return filter_changes(changes, column, "in", values)


def filter_transitions(changes: DataFrame, column: str) -> DataFrame:
    """Updates whose old and new images both carry ``column`` with values that
    differ in JSON type or value (1 equals 1.0; null differs from non-null)."""
    new_v = value_at("new_row", column)
    old_v = value_at("old_row", column)
    new_k, old_k = json_kind(new_v), json_kind(old_v)
    same = F.when(new_k != old_k, F.lit(False)).when(
        new_k == "number", same_number(new_v, old_v)).when(
        new_k == "null", F.lit(True)).otherwise(F.to_json(new_v) == F.to_json(old_v))
    return (changes
            .where((F.col("event_type") == "UPDATE") & has_keys("new_row") & has_keys("old_row"))
            .where(new_v.isNotNull() & old_v.isNotNull() & ~same)
            .select("change_seq", "table_name", "row_key",
                    compact_value_text(F.col("old_row"), column).alias("old_value"),
                    compact_value_text(F.col("new_row"), column).alias("new_value")))


def _object_restricted(text: Column, keys: Column) -> Column:
    """The JSON object restricted to ``keys`` (an array of names), or null when
    no key is left."""
    as_map = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: F.array_contains(keys, k))
    return F.when(F.size(kept) > 0, F.to_json(kept))


def replica_identity_view(changes: DataFrame, table_columns: DataFrame, mode: str = "default",
                          index_columns: list[str] | None = None) -> DataFrame:
    """Narrow old images to what a replica identity setting would carry:
    ``default`` the declared primary key, ``full`` every key, ``index`` the
    given columns, ``nothing`` none. An image left empty becomes null."""
    if mode not in ("default", "full", "index", "nothing"):
        raise ValueError(f"unknown replica identity mode: {mode}")
    old_present = has_keys("old_row")
    cols = ["change_seq", "event_type", "table_name", "new_row"]
    if mode == "nothing":
        return changes.select(*cols, F.lit(None).cast("string").alias("old"))
    if mode == "full":
        return changes.select(*cols, F.when(old_present, F.col("old_row")).alias("old"))
    if mode == "index":
        keys = F.array(*[F.lit(c) for c in (index_columns or [])]).cast("array<string>")
        return changes.select(*cols, F.when(old_present, _object_restricted(F.col("old_row"), keys))
                              .alias("old"))
    primary = (table_columns.where("is_primary_key")
               .groupBy("schema_name", "table_name")
               .agg(F.sort_array(F.collect_set("column_name")).alias("pk_cols")))
    # One small row per declared table: a bounded broadcast.
    joined = changes.join(F.broadcast(primary), ["schema_name", "table_name"], "left")
    keys = F.coalesce(F.col("pk_cols"), F.array().cast("array<string>"))
    return joined.select(*cols, F.when(old_present, _object_restricted(F.col("old_row"), keys))
                         .alias("old"))


def describe_changes(table_columns: DataFrame, changes: DataFrame,
                     table: str | None = None, schema: str | None = None) -> DataFrame:
    """Declared columns with their flags, plus image keys seen but not
    declared, with how often each image carries each column."""
    declared = table_columns.dropDuplicates(["schema_name", "table_name", "column_name"])
    if table is not None:
        cond = F.col("table_name") == table
        if schema is not None:
            cond = cond & (F.col("schema_name") == schema)
        if declared.where(cond).limit(1).count() == 0:
            raise InvalidTable(f"INVALID_TABLE: {table}")
        declared = declared.where(cond)
        changes = changes.where(cond)
    tables = declared.select("schema_name", "table_name").distinct()
    # One row per distinct change; the small set of declared tables is broadcast.
    distinct_changes = (changes.join(F.broadcast(tables), ["schema_name", "table_name"], "left_semi")
                        .dropDuplicates(["change_seq"])
                        .select("schema_name", "table_name", "new_row", "old_row"))
    # Images as maps of key to JSON value; text that is not an object (or
    # repeats a key) has no map and counts nowhere.
    as_map = F.try_variant_get(F.try_parse_json("new_row"), "$", "map<string,variant>")
    new_keys = distinct_changes.select(
        "schema_name", "table_name", F.explode(F.map_entries(as_map)).alias("kv"))
    new_counts = (new_keys.groupBy("schema_name", "table_name", F.col("kv.key").alias("column_name"))
                  .agg(F.count(F.lit(1)).alias("new_present"),
                       F.count_if(~F.is_variant_null(F.col("kv.value"))).alias("new_nonnull")))
    old_keys = distinct_changes.select(
        "schema_name", "table_name",
        F.explode(F.array_distinct(F.json_object_keys("old_row"))).alias("column_name"))
    old_counts = old_keys.groupBy("schema_name", "table_name", "column_name").agg(
        F.count(F.lit(1)).alias("old_present"))
    seen = new_counts.join(old_counts, ["schema_name", "table_name", "column_name"], "full")
    out = declared.join(seen, ["schema_name", "table_name", "column_name"], "full")
    return out.select(
        "schema_name", "table_name", "column_name", "ordinal", "data_type", "is_nullable",
        "is_generated", "is_primary_key", "rls_enabled", "replica_identity",
        F.coalesce("new_present", F.lit(0)).cast("bigint").alias("new_present"),
        F.coalesce("new_nonnull", F.lit(0)).cast("bigint").alias("new_nonnull"),
        F.coalesce("old_present", F.lit(0)).cast("bigint").alias("old_present"),
    )


def quarantine_reason(changes: DataFrame) -> Column:
    """Why a raw change record cannot be landed, or null when it can."""
    def bad_image(c: str) -> Column:
        return F.col(c).isNotNull() & ~is_object(c)

    return (F.when(~F.col("event_type").isin(*EVENT_TYPES) | F.col("event_type").isNull(),
                   F.lit("bad_event_type"))
            .when(bad_image("new_row"), F.lit("new_row_not_object"))
            .when(bad_image("old_row"), F.lit("old_row_not_object")))


def change_feed_typed(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw records into the typed log (one row per ``change_seq``, empty
    images as null, a ``commit_date``) and the quarantined records with a
    ``reason``."""
    tagged = changes.withColumn("reason", quarantine_reason(changes))
    quarantined = tagged.where(F.col("reason").isNotNull())
    good = (tagged.where(F.col("reason").isNull())
            .dropDuplicates(["change_seq"])
            .select("change_seq", "event_type", "schema_name", "table_name", "row_key",
                    present_image("new_row").alias("new_row"),
                    present_image("old_row").alias("old_row"),
                    "commit_timestamp", "received_at",
                    utc_date("commit_timestamp").alias("commit_date")))
    return good, quarantined


def replay_to_snapshot(changes: DataFrame) -> DataFrame:
    """Current state of every captured row from the full change log. The last
    relevant change by commit time, then ``change_seq``, decides; a DELETE
    removes the row. Late arrivals are placed by their commit time."""
    relevant = (changes.dropDuplicates(["change_seq"])
                .where((F.col("event_type") == "DELETE")
                       | (F.col("event_type").isin("INSERT", "UPDATE") & has_keys("new_row"))))
    decided = (relevant.groupBy("schema_name", "table_name", "row_key")
               .agg(F.max_by(F.struct("event_type", "new_row", "change_seq", "commit_timestamp"),
                             F.struct("commit_timestamp", "change_seq")).alias("last"),
                    F.count(F.lit(1)).alias("changes")))
    return (decided.where(F.col("last.event_type") != "DELETE")
            .select("schema_name", "table_name", "row_key",
                    F.col("last.new_row").alias("row_image"),
                    F.col("last.change_seq").alias("last_change_seq"),
                    F.col("last.commit_timestamp").alias("last_commit_timestamp"),
                    "changes"))


def row_history(changes: DataFrame) -> DataFrame:
    """Every version of every captured row with the time it held: from its
    commit until the row's next change, or still open. A DELETE ends a version
    and starts none; late arrivals take their place by commit time.

    A row's changes are ordered per UTC day, and one small record per row and
    day carries the version count and the next day's first change across, so a
    row that changes all the time is spread over its days."""
    row = ["schema_name", "table_name", "row_key"]
    starts = F.col("event_type") != "DELETE"
    relevant = (changes
                .where((F.col("event_type") == "DELETE")
                       | (F.col("event_type").isin("INSERT", "UPDATE") & has_keys("new_row")))
                .withColumn("_day", utc_date("commit_timestamp"))
                .repartition(*row, "_day").dropDuplicates([*row, "_day", "change_seq"]))
    in_day = Window.partitionBy(*row, "_day").orderBy("commit_timestamp", "change_seq")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = relevant.select(
        *row, "_day", "event_type", "change_seq", "new_row", "commit_timestamp",
        F.count_if(starts).over(so_far).alias("_n"),
        F.lead("commit_timestamp").over(in_day).alias("_next"))
    by_day = Window.partitionBy(*row).orderBy("_day")
    days = (relevant.groupBy(*row, "_day")
            .agg(F.count_if(starts).alias("_started"), F.min("commit_timestamp").alias("_first"))
            .select(*row, "_day",
                    F.sum("_started").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
                    .alias("_before"),
                    F.lead("_first").over(by_day).alias("_later")))
    return ordered.where(starts).join(days, [*row, "_day"]).select(
        *row, (F.col("_n") + F.coalesce("_before", F.lit(0))).alias("version"), "change_seq",
        F.col("new_row").alias("row_image"), F.col("commit_timestamp").alias("valid_from"),
        F.coalesce("_next", "_later").alias("valid_to"))


def suppress_echoes(changes: DataFrame, own_writes: DataFrame, window_ms: int = 3000) -> DataFrame:
    """Drop changes to rows this session wrote in the last ``window_ms``: a
    change whose table and row key match an own write, received from the
    write's time up to ``window_ms`` after it, is the echo of that write.
    ``own_writes`` carries ``schema_name``, ``table_name``, ``row_key`` and
    ``written_at``."""
    w = own_writes.select(F.col("schema_name").alias("_s"), F.col("table_name").alias("_t"),
                          F.col("row_key").alias("_k"), "written_at")
    cond = ((changes["schema_name"] == w["_s"]) & (changes["table_name"] == w["_t"])
            & (changes["row_key"] == w["_k"])
            & (changes["received_at"] >= w["written_at"])
            & (F.unix_micros(changes["received_at"])
               <= F.unix_micros(w["written_at"]) + F.lit(int(window_ms) * 1000)))
    return changes.join(w, cond, "left_anti")
