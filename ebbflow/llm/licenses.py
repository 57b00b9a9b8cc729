"""Finding licence texts and mentions with a positional index of rare words.

A licence template is looked for only where its rarest words stand at the right
distance from each other; there its key phrases are checked word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.common import read_table
from ebbflow.session import ship_with_tasks


class Template(NamedTuple):
    """Words of a licence; ``keys`` are the phrases in them that must be there.
    Without ``keys`` all words must stand as they are."""
    label: str
    text: str
    keys: tuple[str, ...] = ()


#: Phrases by which documents name their licence.
MENTIONS = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
#: Further mentions, and the openings of common licence texts.
TEXTS = (
    Template("cc-by-sa", "cc by sa"),
    Template("gpl", "gnu general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl-2", "mozilla public license version 2 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files",
             ("permission is hereby granted free of charge",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
             "permitted provided that the following conditions are met",
             ("redistribution and use in source and binary forms",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or "
             "without fee is hereby granted", ("permission to use copy modify", "is hereby granted")),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
)
#: Rarest words of a template that are indexed.
INDEXED = 3
#: Words are letters, digits and all characters beyond ASCII; A-Z are lowered.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def document_frequencies(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each licence word stands. At most one row per
    licence word leaves a task or reaches the driver."""
    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counted = docs.select(F.col("text").cast("binary")).mapInPandas(count, "word binary, n long")
    return {bytes(r[0]): r[1] for r in counted.groupBy("word").agg(F.sum("n")).collect()}


class RareWordIndex:
    """Postings of every template's rarest words: word -> (template, place)."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int]):
        self.templates = [(t, t.text.encode().split(), []) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.rarest: list[frozenset[bytes]] = []
        for n, (template, words, keys) in enumerate(self.templates):
            for key in template.keys:
                phrase = key.encode().split()
                start = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
                keys.append((start, phrase))
            rare = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))[:INDEXED]
            self.rarest.append(frozenset(rare))
            for word in rare:
                self.postings[word].append((n, words.index(word)))

    def places(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template, first word, share of its words that stand in place)."""
        present = self.postings.keys() & set(words)
        wanted = {n for n, rare in enumerate(self.rarest) if rare <= present}
        if not wanted:
            return []
        votes: Counter[tuple[int, int]] = Counter()
        for at, word in enumerate(words):
            if word in present:
                votes.update((n, at - place) for n, place in self.postings[word] if n in wanted)
        found = []
        for (n, start), agreeing in votes.items():
            _, text, keys = self.templates[n]
            if agreeing == len(self.rarest[n]) and start >= 0:
                if all(words[start + i:start + i + len(p)] == p for i, p in keys or [(0, text)]):
                    same = sum(a == b for a, b in zip(text, words[start:start + len(text)]))
                    found.append((n, start, same / len(text)))
        return sorted(found, key=lambda x: (x[1], x[0]))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = MENTIONS + TEXTS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places``: every template found in the text.

    A place has the ``template`` number, its ``label``, ``start`` (words from 0)
    and ``score``, the share of the template's words in place. A word that a
    template holds twice is indexed at its first place. A null or empty text has
    no words and no places; repeated rows give repeated results.
    """
    ship_with_tasks()
    vocabulary = frozenset(w for t in templates for w in t.text.encode().split())
    index = RareWordIndex(templates, document_frequencies(docs, vocabulary))

    def scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [words_of(text) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].astype("Int64"), "n_words": [len(w) for w in texts],
                "places": [[{"template": n, "label": templates[n].label, "start": start, "score": score}
                            for n, start, score in index.places(w)] for w in texts]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(
        scan, "doc_id long, n_words long, places array<struct<template int, label string, start long, "
              "score double>>")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each stored document names or contains."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    named = F.filter("places", lambda p: p["template"] < len(MENTIONS))
    starts = F.transform(named, lambda p: p["start"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))
