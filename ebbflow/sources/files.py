"""File sources: ticket corpora stored as JSON with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LABELLED_SCHEMA = ("id string, ticket struct<subject:string,body:string>, "
                   "expected_routing string, subject string, body string")
RESOLVED_SCHEMA = "id string, subject string, body string, routing string"


def corpus_load(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Load a ticket corpus from a folder of JSON files and its subfolders.

    ``labelled``: files of one or more objects after one another, each laid out
    over any number of lines, with an ``id``, the ticket text (nested under ``ticket`` or flat) and
    its ``expected_routing``; returns ``id, subject, body, expected_routing``
    with the nested text preferred. ``resolved``: files each holding an array of
    ``id, subject, body, routing`` objects. Files that are cut off or not JSON
    are left out, as are objects without an id."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if kind == "labelled":
        # A line break between two braces parts objects; as a list they are read at once.
        listed = F.concat(F.lit("["), F.regexp_replace("value", r"\}\s*\n\s*\{", "},{"), F.lit("]"))
        objects = F.from_json(listed, f"array<{StructType.fromDDL(LABELLED_SCHEMA).simpleString()}>")
        return reader.text(path, wholetext=True).select(F.inline(objects)).where("id IS NOT NULL").select(
            "id", F.coalesce(F.col("ticket.subject"), F.col("subject")).alias("subject"),
            F.coalesce(F.col("ticket.body"), F.col("body")).alias("body"), "expected_routing")
    if kind == "resolved":
        return reader.schema(RESOLVED_SCHEMA).option("multiLine", "true").option(
            "mode", "DROPMALFORMED").json(path).where("id IS NOT NULL")
    raise ValueError(f"unknown corpus kind: {kind}")
