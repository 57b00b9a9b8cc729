"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before
kept, and returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.common import read_table, stored
from ebbflow.llm.line_dedup import drop_repeated_lines
from ebbflow.llm.mixing import mix_sources, repeat_documents
from ebbflow.llm.near_dedup import group_near_duplicates
from ebbflow.llm.packing import cut_documents, default_ranks, pack_pieces
from ebbflow.llm.toxicity import lexicon_from_labels, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity; the terms are learnt from
    the stored labels."""
    lexicon = lexicon_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, lexicon).where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one. A document
    of which no word is left goes; one that never had a word stays."""
    cut = drop_repeated_lines(docs)
    left = cut.where("n_removed = 0 OR text RLIKE '[^ \\t-\\r]'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows repeated whole,
    one row."""
    kept = group_near_duplicates(docs).where("kept").withColumn("_same", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_same"]).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return repeat_documents(mix_sources(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens, with
    a checksum of its token ids."""
    pieces = cut_documents(docs, default_ranks())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
