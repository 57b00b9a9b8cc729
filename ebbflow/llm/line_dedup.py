"""Removing passages that stand in the corpus before: three lines in a row, or
fifty words in a row wherever they start and end, that an earlier place already
holds."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.common import BLANKS, read_table, stored
from ebbflow.llm.word_runs import RUN, runs_in_spans, spans_of_runs
from ebbflow.session import ship_with_tasks

BLANK_CHARS = " \t\n\x0b\x0c\r"
WINDOW = 3


def line_windows(keyed: DataFrame, window: int = WINDOW) -> DataFrame:
    """``_id``, ``_key``, ``_at`` (first line, from 0) and two hashes of each run
    of ``window`` lines, with blanks around a line left out. A shorter text is
    one run. Runs without a word are left out."""
    trimmed = F.transform(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(BLANK_CHARS)))
    lines = keyed.select("_id", "_key", trimmed.alias("_lines"))
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_lines") - window, F.lit(0))),
        lambda i: F.slice("_lines", i + 1, F.lit(window)))
    return (lines.select("_id", "_key", F.posexplode(runs).alias("_at", "_run"))
            .where(F.array_join("_run", "") != "")
            .select("_id", "_key", "_at", F.xxhash64("_run").alias("_h1"),
                    F.xxhash64(F.lit(1), "_run").alias("_h2")))


def repeated_lines(keyed: DataFrame, window: int = WINDOW) -> DataFrame:
    """``_id``, ``_key`` and ``_lines``, the first line and the end of each run of
    ``window`` lines that an earlier place holds."""
    runs = stored(line_windows(keyed, window), "runs")
    place = F.struct("_id", "_key", "_at")
    # Most runs occur once; counting them first leaves few places to compare.
    again = stored(runs.groupBy("_h1", "_h2").count().where("count > 1").select("_h1", "_h2"), "repeated-runs")
    found = stored(runs.join(again, ["_h1", "_h2"]), "found-runs")
    firsts = stored(found.groupBy("_h1", "_h2").agg(F.min(place).alias("_first")), "first-runs")
    later = found.join(firsts, ["_h1", "_h2"]).where(~place.eqNullSafe(F.col("_first")))
    return later.select("_id", "_key", F.array("_at", F.col("_at") + window).alias("_lines"))


def repeated_words(keyed: DataFrame) -> DataFrame:
    """``_id``, ``_key`` and ``_words``, first word and end of passages made up of
    runs of ``RUN`` words that an earlier place holds.

    Whole spans are compared first. Single runs are compared only in spans that
    are no repeats but share their lead with a different span. Within a text, a
    run that overlaps its first occurrence is no repeat.
    """
    ship_with_tasks()
    keys = f"_id {keyed.schema['_id'].dataType.simpleString()}, _key long"
    place = F.struct("_id", "_key", "_at")
    apart = (~F.col("_id").eqNullSafe(F.col("_first._id")) | (F.col("_key") != F.col("_first._key"))
             | (F.col("_at") >= F.col("_first._at") + RUN))
    spans = stored(keyed.mapInArrow(
        spans_of_runs, f"{keys}, _lead long, _span long, _at long, _n long"), "spans")
    leads = stored(spans.groupBy("_lead").count().where("count > 1").select("_lead"), "leads")
    shared = stored(spans.join(leads, "_lead"), "shared-spans")
    firsts = stored(shared.groupBy("_lead", "_span").agg(F.min(place).alias("_first")), "first-spans")
    # Stored, so that Spark can split the join where one lead is very common.
    kinds = stored(firsts.groupBy("_lead").agg(F.count(F.lit(1)).alias("_kinds")), "kinds")
    judged = stored(shared.join(firsts.join(kinds, "_lead"), ["_lead", "_span"]).select(
        "_id", "_key", "_at", "_n", "_kinds", apart.alias("_repeat")), "judged-spans")
    wanted = stored(judged.where("NOT _repeat AND _kinds > 1").groupBy(
        F.col("_id").alias("_cid"), F.col("_key").alias("_ckey")).agg(
            F.collect_set("_at").alias("_spans")), "edge-spans")
    edges = keyed.join(wanted, F.col("_id").eqNullSafe(F.col("_cid")) & (F.col("_key") == F.col("_ckey")))
    runs = stored(edges.select("_id", "_key", "_text", "_spans").mapInArrow(
        runs_in_spans, f"{keys}, _lead long, _run long, _at long"), "edge-runs")
    first_runs = runs.groupBy("_lead", "_run").agg(
        F.min(place).alias("_first"), F.count(F.lit(1)).alias("_times")).where("_times > 1")
    single = runs.join(first_runs, ["_lead", "_run"]).where(apart).select(
        "_id", "_key", F.array("_at", F.col("_at") + RUN).alias("_words"))
    return single.unionByName(judged.where("_repeat").select(
        "_id", "_key", F.array("_at", F.col("_at") + F.col("_n") + (RUN - 1)).alias("_words")))


def covered(passages: list[list[int]] | None) -> set[int]:
    """All numbers from a start up to its end."""
    found, last = set(), 0
    for start, end in sorted(map(tuple, passages)) if passages is not None else ():
        found.update(range(max(start, last), end))
        last = max(last, end)
    return found


def cut_text(text: str, lines: list[list[int]] | None,
             words: list[list[int]] | None) -> tuple[str, int]:
    """What is left of ``text`` without the given passages of lines and of words,
    and how many lines are gone. A line that loses all its words is gone too."""
    gone_lines, gone_words = covered(lines), covered(words)
    left, at = [], 0
    all_lines = text.split("\n")
    for number, line in enumerate(all_lines):
        # Each piece is a word with the blanks after it.
        blanks, *pieces = re.split(f"(?<![^{BLANKS}])(?=[^{BLANKS}])", line)
        kept = [p for i, p in enumerate(pieces, at) if i not in gone_words]
        at += len(pieces)
        if number in gone_lines or (pieces and not kept):
            continue
        left.append(line if len(kept) == len(pieces) else (blanks + "".join(kept)).rstrip(BLANK_CHARS))
    return "\n".join(left), len(all_lines) - len(left)


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the later occurrences of runs of ``window`` lines and of
    runs of ``RUN`` words.

    The earliest occurrence, by ``doc_id`` (null first) and place, stays whole.
    Runs overlap, so what is removed is the union of what they cover; runs of
    words may start and end inside a line. Adds ``n_lines`` and ``n_removed``,
    the lines of which nothing is left, replacing columns of those names; all
    other columns stay. A null text stays null. A text with fewer lines is one
    run, so an exact copy of an earlier short text ends up empty. Rows repeated
    whole count as one document and are all changed alike.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.drop("n_lines", "n_removed").withColumns({
        "_id": F.col("doc_id"), "_key": F.xxhash64("doc_id", text), "_text": text})
    texts = keyed.select("_id", "_key", "_text")
    repeats = repeated_lines(texts, window).unionByName(repeated_words(texts), allowMissingColumns=True)
    starts = stored(repeats.groupBy(F.col("_id").alias("_cid"), F.col("_key").alias("_ckey")).agg(
        F.collect_set("_lines").alias("_lines"), F.collect_set("_words").alias("_words")), "repeats")

    @F.pandas_udf("text string, n_removed int")
    def cut(text: pd.Series, lines: pd.Series, words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else cut_text(t, a, b)
                             for t, a, b in zip(text, lines, words)], columns=["text", "n_removed"])

    found = F.col("_ckey").isNotNull()
    joined = (keyed.drop("_text").join(starts, F.col("_id").eqNullSafe(F.col("_cid"))
                         & (F.col("_key") == F.col("_ckey")), "left")
              .withColumn("n_lines", F.size(F.split(text, "\n")))
              .withColumn("_cut", cut(F.when(found, text), "_lines", "_words")))
    return (joined.withColumn("text", F.when(found, F.col("_cut.text")).otherwise(F.col("text")))
            .withColumn("n_removed", F.col("_cut.n_removed"))
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")],
                    "n_lines", "n_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with the text that is left of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
