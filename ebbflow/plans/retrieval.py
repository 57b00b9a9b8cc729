"""Named jobs over support tickets and their change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.functions.vectors import DIM, unit, usable
from ebbflow.operators import retrieval as ops
from ebbflow.operators import ticket_index as index
from ebbflow.operators.changes import replay_to_snapshot
from ebbflow.operators.watch import ts_lit
from ebbflow.plans.changes import CURRENT_ROWS_FROM_LOG_SQL
from ebbflow.plans.common import STAMP_AT, WINDOW_START, sql_ts
from ebbflow.session import new_work_dir
from ebbflow.sources.tables import read_table

TICKETS_SCHEMA, TICKETS_TABLE = "public", "support_tickets"


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "support_tickets")


def cosine_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest resolved tickets of every open ticket, exactly."""
    return ops.cosine_top_k(_tickets(spark, data_dir))


_USABLE_SQL = ("embedding IS NOT NULL AND len(embedding) = 384 "
               "AND list_bool_or(list_transform(embedding, lambda x: x <> 0))")

NEAREST_RESOLVED_TICKETS_SQL = f"""
WITH q AS (SELECT id, embedding::DOUBLE[] AS e FROM support_tickets
           WHERE status = 'open' AND {_USABLE_SQL}),
c AS (SELECT id, routing, embedding::DOUBLE[] AS e FROM support_tickets
      WHERE status = 'resolved' AND routing IS NOT NULL AND {_USABLE_SQL}),
d AS (SELECT q.id AS query_id, c.id AS neighbor_id, c.routing,
             1 - list_dot_product(q.e, c.e) / (sqrt(list_dot_product(q.e, q.e))
                                               * sqrt(list_dot_product(c.e, c.e))) AS distance
      FROM q JOIN c ON q.id <> c.id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(distance, 9), neighbor_id)
                AS rank FROM d)
SELECT query_id, rank::INTEGER AS rank, neighbor_id, distance, routing FROM r WHERE rank <= 5
"""


def cosine_top_k_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest resolved tickets, searching the nearest cells."""
    return ops.cosine_top_k_indexed(_tickets(spark, data_dir))


def ticket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest resolved tickets of every other ticket, from a stored index
    that was built at the window's start and grew by the tickets since."""
    tickets = _tickets(spark, data_dir)
    path = new_work_dir(spark, "ticket_index")
    early = F.coalesce(F.col("updated_at") < ts_lit(WINDOW_START), F.lit(False))
    for batch in (tickets.where(early), tickets.where(~early)):
        index.add_tickets(path, ops.resolved_corpus(batch))
    unresolved = tickets.where(~F.col("status").eqNullSafe("resolved") & usable("embedding"))
    return index.nearest_tickets(path, unresolved.select(F.col("id").alias("query_id"),
                                                         unit("embedding").alias("u")))


def route_by_neighbor_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each open ticket labelled by the vote of its five nearest."""
    return ops.route_by_neighbor_vote(_tickets(spark, data_dir))


NEIGHBOR_VOTE_SQL = f"""
WITH n AS ({NEAREST_RESOLVED_TICKETS_SQL}),
v AS (SELECT query_id, routing, count(*) AS votes, min(rank) AS best FROM n GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, best) AS rn FROM v)
SELECT query_id AS ticket_id, routing, votes::INTEGER AS votes FROM r WHERE rn = 1
"""


def route_by_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each open ticket's label from its five nearest, similarity-weighted."""
    return ops.route_by_neighbors(_tickets(spark, data_dir))


WEIGHTED_NEIGHBOR_VOTE_SQL = f"""
WITH n AS ({NEAREST_RESOLVED_TICKETS_SQL}),
v AS (SELECT query_id, routing, sum(1 - distance) AS weight, min(rank) AS best FROM n GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY weight DESC, best) AS rn FROM v)
SELECT query_id AS ticket_id, routing FROM r WHERE rn = 1
"""


def routing_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route open, unrouted tickets to ``general`` and write a new snapshot."""
    tickets = _tickets(spark, data_dir)
    decisions = tickets.where((F.col("status") == "open") & F.col("routing").isNull()).select(
        F.col("id").alias("ticket_id"), F.lit("general").alias("routing"))
    out = new_work_dir(spark, "routing_write_back")
    ops.routing_write_back(tickets, decisions, STAMP_AT).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


TICKETS_AFTER_WRITE_BACK_SQL = f"""
SELECT id, customer_id, subject, body, status,
       CASE WHEN status = 'open' AND routing IS NULL THEN 'general' ELSE routing END AS routing,
       embedding, created_at,
       CASE WHEN status = 'open' AND routing IS NULL THEN {sql_ts(STAMP_AT)} ELSE updated_at END
       AS updated_at
FROM support_tickets
"""


def handoff_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hand-off message per in-progress, routed ticket."""
    routed = _tickets(spark, data_dir).where(
        (F.col("status") == "in_progress") & F.col("routing").isNotNull()).select(
        F.col("id").alias("ticket_id"), "routing", "customer_id")
    return ops.handoff_messages(routed)


HANDOFF_MESSAGES_SQL = """
SELECT id AS ticket_id, 'agent:triage:' || routing AS channel, 'ticket-routed' AS event,
       '{"ticket_id":' || to_json(id) || ',"routing":' || to_json(routing) || ',"customer_id":'
       || to_json(customer_id) || '}' AS payload, false AS private
FROM support_tickets WHERE status = 'in_progress' AND routing IS NOT NULL
"""


def filter_embedding_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triage trigger: ticket updates carrying an embedding but no routing."""
    return ops.embedding_ready(read_table(spark, data_dir, "row_changes")).select(
        "change_seq", "row_key", "commit_timestamp")


TRIAGE_TRIGGERS_SQL = """
SELECT change_seq, row_key, commit_timestamp FROM row_changes
WHERE schema_name = 'public' AND table_name = 'support_tickets' AND event_type = 'UPDATE'
  AND coalesce(json_type(new_row, '$.embedding') NOT IN ('NULL')
               AND coalesce(json_type(new_row, '$.routing'), 'NULL') = 'NULL', false)
"""


def attach_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each changed ticket's stored vector, or a missing_embedding error."""
    changes = read_table(spark, data_dir, "row_changes")
    items = (changes.where((F.col("schema_name") == TICKETS_SCHEMA)
                           & (F.col("table_name") == TICKETS_TABLE))
             .select(F.col("row_key").alias("ticket_id")).distinct())
    vecs = _tickets(spark, data_dir).select(F.col("id").alias("ticket_id"), "embedding")
    joined = items.join(vecs, "ticket_id", "left")
    return joined.select("ticket_id", "embedding",
                         F.when(F.col("embedding").isNull(), F.lit("missing_embedding"))
                         .alias("error"))


ATTACHED_VECTORS_SQL = """
WITH i AS (SELECT DISTINCT row_key AS ticket_id FROM row_changes
           WHERE schema_name = 'public' AND table_name = 'support_tickets')
SELECT i.ticket_id, t.embedding,
       CASE WHEN t.embedding IS NULL THEN 'missing_embedding' END AS error
FROM i LEFT JOIN support_tickets t ON t.id = i.ticket_id
"""


def validate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets whose vector is missing or not 384 long."""
    return ops.validate_embeddings(_tickets(spark, data_dir), DIM)


BAD_VECTORS_SQL = """
SELECT id, len(embedding)::INTEGER AS length,
       CASE WHEN embedding IS NULL THEN 'missing' ELSE 'wrong_length' END AS problem
FROM support_tickets WHERE embedding IS NULL OR len(embedding) <> 384
"""


def embed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticket embedded offline from its subject and body."""
    tickets = _tickets(spark, data_dir)
    return ops.embed_text(tickets.select("id", ops.ticket_text().alias("text")), "id",
                          F.col("text"))


def _replayed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets as the change log last wrote them."""
    snap = replay_to_snapshot(read_table(spark, data_dir, "row_changes")).where(
        (F.col("schema_name") == TICKETS_SCHEMA) & (F.col("table_name") == TICKETS_TABLE))
    schema = ("id string, customer_id string, subject string, body string, status string, "
              "routing string")
    parsed = F.from_json("row_image", schema)
    return snap.select(parsed.alias("t")).select("t.*")


def corpus_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ticket table merged with the tickets replayed from the
    change log; the replayed version of a ticket wins."""
    stored = _tickets(spark, data_dir).select("id", "customer_id", "subject", "body", "status",
                                              "routing")
    return ops.corpus_union(stored, _replayed_tickets(spark, data_dir))


MERGED_CORPUS_SQL = f"""
WITH snap AS ({CURRENT_ROWS_FROM_LOG_SQL}),
replayed AS (
  SELECT json_extract_string(row_image, '$.id') AS id,
         json_extract_string(row_image, '$.customer_id') AS customer_id,
         json_extract_string(row_image, '$.subject') AS subject,
         json_extract_string(row_image, '$.body') AS body,
         json_extract_string(row_image, '$.status') AS status,
         json_extract_string(row_image, '$.routing') AS routing
  FROM snap WHERE schema_name = '{TICKETS_SCHEMA}' AND table_name = '{TICKETS_TABLE}'),
stored AS (SELECT id, customer_id, subject, body, status, routing FROM support_tickets
           WHERE id NOT IN (SELECT id FROM replayed WHERE id IS NOT NULL))
SELECT * FROM replayed UNION ALL SELECT * FROM stored
"""


def corpus_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the routing corpus: merge stored and replayed tickets, keep the
    resolved, labelled ones, embed them, check vector lengths and store."""
    merged = corpus_union(spark, data_dir).where(
        (F.col("status") == "resolved") & F.col("routing").isNotNull())
    vecs = ops.embed_text(merged.select("id", ops.ticket_text().alias("text")), "id",
                          F.col("text"))
    corpus = merged.join(vecs, "id", "left")
    bad = ops.validate_embeddings(corpus, DIM)
    good = corpus.join(bad.select("id"), "id", "left_anti")
    out = new_work_dir(spark, "corpus_refresh")
    good.write.mode("overwrite").parquet(f"{out}/corpus")
    bad.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/corpus")


def ticket_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every ticket whose embedding was just filled: its five nearest
    resolved tickets choose the label; the ticket table is written back and
    one hand-off message per ticket is emitted."""
    changes = read_table(spark, data_dir, "row_changes")
    tickets = _tickets(spark, data_dir)
    chosen = ops.triage_decisions(changes, tickets)
    out = new_work_dir(spark, "ticket_triage")
    chosen.write.mode("overwrite").parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    (ops.routing_write_back(tickets, decisions, STAMP_AT)
     .write.mode("overwrite").parquet(f"{out}/tickets"))
    routed = decisions.join(tickets.select(F.col("id").alias("ticket_id"), "customer_id"),
                            "ticket_id", "left")
    ops.handoff_messages(routed).write.mode("overwrite").parquet(f"{out}/messages")
    return decisions.select("ticket_id", "routing",
                            F.concat(F.lit(ops.TRIAGE_PREFIX), F.col("routing")).alias("channel"))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved tickets whose nearest tickets agree on another label."""
    return ops.label_audit(read_table(spark, data_dir, "support_tickets"))
