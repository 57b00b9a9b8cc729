"""Ranked lexical search: the documents that score highest for each query.

Documents are indexed in segments of bounded size, each a list of documents per
term. Every segment is searched by best positions: the lists are read in order of
impact, each document met is looked up in all lists at once, and a list's best
position is the place up to which every entry has been met, by reading or by
look-up. No document further down can score more than the entries at the best
positions together, so a search ends once the k-th best score lies above that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.common import read_table, stored

#: A term: letters, digits and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same on bytes: A-Z are lowered, and what is in no term turns into a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
#: Terms, with repeats, that one segment holds at least, if its task has as many.
SEGMENT_TERMS = 4_000_000
#: Queries that are searched together.
BLOCK_QUERIES = 1_000
#: Entries read from every list before the first look at the threshold.
FIRST_READ = 64
#: Stands for the documents of a segment; no term is empty.
EVERY_DOCUMENT = ""

#: Per segment and term: the documents with it, as places in the segment, and how
#: often each has it. For ``EVERY_DOCUMENT``: their ids and lengths in terms.
POSTINGS = "segment long, term string, n_docs long, n_terms long, docs binary, counts binary"


def index_segments(batches: Iterator[pd.DataFrame], segment_terms: int) -> Iterator[pd.DataFrame]:
    """The postings of one task's documents, a segment at a time."""
    segment = TaskContext.get().partitionId() << 32
    numbers: dict[bytes, int] = {}
    ids, lengths, found = [], [], []

    def postings() -> pd.DataFrame:
        names = np.array([term.decode("utf-8", "replace") for term in numbers], dtype=object)
        sizes = np.array(lengths, dtype=np.int64)
        whole = np.repeat(np.arange(len(ids)), sizes) + (np.concatenate(found).astype(np.int64) << 32)
        pairs, counts = np.unique(whole, return_counts=True)
        terms, starts = np.unique(pairs >> 32, return_index=True)
        docs, counts = (pairs & 0xFFFFFFFF).astype("<i4"), counts.astype("<i4")
        ends = [*starts[1:], len(pairs)]
        rows = [(segment, EVERY_DOCUMENT, len(ids), int(sizes.sum()), np.array(ids, dtype="<i8").tobytes(),
                 sizes.astype("<i4").tobytes())]
        rows += [(segment, names[term], b - a, int(counts[a:b].sum()), docs[a:b].tobytes(), counts[a:b].tobytes())
                 for term, a, b in zip(terms.tolist(), starts.tolist(), ends)]
        return pd.DataFrame(rows, columns=["segment", "term", "n_docs", "n_terms", "docs", "counts"])

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = bytes(text).translate(TERM_BYTES).split()
            if not words:
                continue
            found.append(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words),
                                     dtype=np.int32, count=len(words)))
            ids.append(doc_id)
            lengths.append(len(words))
            held += len(words)
            if held >= segment_terms:
                yield postings()
                segment, held, numbers, ids, lengths, found = segment + 1, 0, {}, [], [], []
    if ids:
        yield postings()


class ImpactList:
    """A term's documents in a segment, by falling impact and by document."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray) -> None:
        order = np.argsort(-impacts, kind="stable")
        self.docs, self.impacts = docs, impacts
        self.order = order  # place by impact -> place by document
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))

    def look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the sorted ``docs`` are listed, and where by document."""
        at = np.searchsorted(self.docs, docs)
        at[at == len(self.docs)] = 0
        hit = self.docs[at] == docs
        return hit, at[hit]


def best_positions(lists: list[ImpactList], weights: np.ndarray, k: int,
                   ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest weighted sums of impacts, as places in
    the segment, and their sums; equal sums by least id.

    The search goes on while the k-th best sum is no more than the threshold, so
    no document that ties with it is missed.
    """
    seen = [np.zeros(len(x.docs) + 1, dtype=bool) for x in lists]
    best = np.zeros(len(lists), dtype=np.int64)
    met = np.zeros(len(ids), dtype=bool)
    top, sums = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    start, step = 0, FIRST_READ
    while True:
        read = [x.docs[x.order[start:start + step]] for x in lists]
        docs = np.unique(np.concatenate(read))
        docs = docs[~met[docs]]
        met[docs] = True
        total = np.zeros(len(docs), dtype=np.int64)
        threshold = 0
        for n, (x, weight) in enumerate(zip(lists, weights)):
            hit, at = x.look_up(docs)
            total[hit] += weight * x.impacts[at]
            seen[n][x.place[at]] = True
            best[n] += np.argmin(seen[n][best[n]:])  # the end of each list is never seen
            if best[n] < len(x.docs):
                threshold += int(weight * x.impacts[x.order[best[n] - 1]])
        top, sums = np.concatenate([top, docs]), np.concatenate([sums, total])
        keep = np.lexsort((ids[top], -sums))[:k]
        top, sums = top[keep], sums[keep]
        start, step = start + step, 2 * step
        if threshold == 0 or (len(top) == k and sums[-1] > threshold):
            return top, sums


def search_segment(rows: pd.DataFrame, k: int, n_docs: int, n_terms: int) -> pd.DataFrame:
    """The best documents of one segment for each query that shares a term with it."""
    whole = rows["term"] == EVERY_DOCUMENT
    ids = np.frombuffer(rows.loc[whole, "docs"].iloc[0], dtype="<i8")
    lengths = np.frombuffer(rows.loc[whole, "counts"].iloc[0], dtype="<i4").astype(np.int64)
    room = 100 - 75 + (75 * lengths * n_docs) // n_terms
    asked: dict[int, list[tuple[int, int]]] = {}
    lists = []
    for docs, counts, weight, queries, times in rows.loc[
            ~whole, ["docs", "counts", "weight", "queries", "times"]].itertuples(index=False):
        docs = np.frombuffer(docs, dtype="<i4")
        counts = np.frombuffer(counts, dtype="<i4").astype(np.int64)
        for query, n in zip(queries, times):
            asked.setdefault(int(query), []).append((len(lists), int(weight) * int(n)))
        lists.append(ImpactList(docs, (1_000_000_000 * counts) // (1000 * counts + 8 * room[docs])))
    found = []
    for query, terms in asked.items():
        top, sums = best_positions([lists[at] for at, _ in terms], np.array([w for _, w in terms]), k, ids)
        found.append(pd.DataFrame({"query": query, "doc_id": ids[top], "score": sums}))
    return pd.concat(found) if found else pd.DataFrame({"query": [], "doc_id": [], "score": []})


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, segment_terms: int = SEGMENT_TERMS,
                   block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: per query the ``k``
    documents that score highest, if above 0; equal scores by ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    A document scores for each of the query's terms, repeats included, the term's
    weight (rarer terms weigh more) times an impact that grows with the term's
    share of the document. Documents without ``doc_id`` take no part, and those
    without a term, null texts included, are not counted. A document stored twice
    is two documents, and may be listed twice. A query stored twice is one query;
    a null ``item_id`` stays null. Empty tables give an empty table; other columns
    are ignored.
    """
    numbered = stored(queries.select("item_id", "text").distinct().withColumn(
        "query", F.monotonically_increasing_id()), "queries")
    n_blocks = max(1, -(-numbered.count() // block_queries))
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = stored(numbered.select("query", F.explode(F.regexp_extract_all(
        lowered, F.lit(f"({TERM})"), F.lit(1))).alias("term")).groupBy("query", "term").agg(
        F.count(F.lit(1)).alias("times")).withColumn("block", F.pmod(F.xxhash64("query"), F.lit(n_blocks))), "terms")
    # A small vocabulary is broadcast by its size, so the postings stay where they are.
    known = asked.select(F.explode(F.array("term", F.lit(EVERY_DOCUMENT))).alias("term")).distinct()
    index = stored(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInPandas(
        lambda batches: index_segments(batches, segment_terms), POSTINGS).join(
        known, "term", "left_semi"), "postings")

    n_docs, n_terms = index.where(F.col("term") == EVERY_DOCUMENT).agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = n_docs or 0, n_terms or 0
    weights = index.where(F.col("term") != EVERY_DOCUMENT).groupBy("term").agg(F.floor(1000 * F.log(
        F.lit(2.0 * n_docs + 2) / (2 * F.sum("n_docs") + 1))).alias("weight")).where("weight > 0")
    wanted = asked.join(weights, "term").groupBy("block", "term").agg(
        F.first("weight").alias("weight"), F.collect_list(F.struct("query", "times")).alias("asked")).select(
        "block", "term", "weight", F.col("asked.query").alias("queries"), F.col("asked.times").alias("times"))
    wanted = wanted.unionByName(asked.select("block").distinct().withColumn("term", F.lit(EVERY_DOCUMENT)),
                                allowMissingColumns=True)
    best = index.join(wanted, "term").groupBy("block", "segment").applyInPandas(
        lambda rows: search_segment(rows, k, n_docs, n_terms), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(
        numbered, "query").select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item: where a test's text may
    have leaked into the corpus."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
