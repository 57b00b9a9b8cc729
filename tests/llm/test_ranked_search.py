"""Ranked search against scoring every document, on texts made up for the test."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from ebbflow.llm import ranked_search

SCHEMA = "doc_id long, text string, score string"
ITEMS = "item_id long, text string, rank string"


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]


def plain_ranking(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text, _ in docs if doc_id is not None]
    counted = [(doc_id, found) for doc_id, found in counted if found]
    n_docs, n_terms = len(counted), sum(sum(found.values()) for _, found in counted)
    df = Counter(term for _, found in counted for term in found)
    rows = set()
    for item_id, text, _ in items:
        scores = []
        for doc_id, found in counted:
            m = 100 - 75 + (75 * sum(found.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                        * ((1000000000 * found[term]) // (1000 * found[term] + 8 * m))
                        for term in terms(text) if found[term])
            if score > 0:
                scores.append((-score, doc_id))
        rows |= {(item_id, n + 1, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scores)[:k])}
    return rows


def made_up_texts(seed, n, longest):
    pick = np.random.default_rng(seed)
    words = [*"abcdefghij", "Été", "été", "Straße", "x1", "The", "the", "中文", "don't"]
    weights = 1 / np.arange(1, len(words) + 1)
    return [" ".join(pick.choice(words, int(pick.integers(1, longest)), p=weights / weights.sum())) for _ in range(n)]


@pytest.mark.parametrize("segment_terms, block_queries", [(4_000_000, 1000), (300, 4)])
def test_equals_scoring_every_document(spark, segment_terms, block_queries):
    docs = [(i, text, "x") for i, text in enumerate(made_up_texts(1, 400, 12))]
    docs += [(900 + i, "the same rare words", "x") for i in range(30)]  # ties
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, " -- ", "x"), (None, "a b c", "x"),
             (1003, "long " * 50_000 + "a", "x")]
    items = [(i, text, "x") for i, text in enumerate(made_up_texts(2, 20, 8))]
    items += [(30, "rare words", "x"), (31, None, "x"), (32, "unknown", "x"), (None, "a a j", "x"), (33, "long", "x")]
    found = ranked_search.rank_documents(
        spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame([*items, items[0]], ITEMS),
        segment_terms=segment_terms, block_queries=block_queries).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_ranking(docs, items, 10)


def test_search_stops_early():
    docs = np.arange(100_000, dtype="<i4")
    impacts = np.arange(100_000, dtype=np.int64) + 1
    looked = []

    class Watched(ranked_search.ImpactList):
        def look_up(self, docs):
            looked.append(len(docs))
            return super().look_up(docs)

    lists = [Watched(docs, impacts), Watched(docs, impacts[::-1].copy() // 1000)]
    top, _ = ranked_search.best_positions(lists, np.array([5, 1]), 10, docs.astype("<i8"))
    assert top.tolist() == list(range(99_999, 99_989, -1)) and sum(looked) < 2000


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    no_items, items = spark.createDataFrame([], ITEMS), spark.createDataFrame([(1, "a", "x")], ITEMS)
    assert ranked_search.rank_documents(none, items).count() == 0
    assert ranked_search.rank_documents(some, no_items).count() == 0
    assert [tuple(r)[:3] for r in ranked_search.rank_documents(some, items).collect()] == [(1, 1, 1)]
