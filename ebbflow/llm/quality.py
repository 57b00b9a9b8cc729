"""Quality grades of texts by ordinal regression.

Rated documents teach one weight per hashed text feature and ordered thresholds
between the grades. A text's score against the thresholds gives the chance of
each grade or better.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.common import read_table
from ebbflow.session import ship_with_tasks

#: Rated documents that the model is fitted on, at most.
SAMPLE = 6000
BUCKETS = 2 ** 16
#: Bucket of words equal to the word before.
SAME = 0
#: Words remembered per task before the memory is cleared.
REMEMBERED = 1_000_000
RUNS = re.compile(r"(.)\1+")
SHAPES = str.maketrans({**{c: "a" for c in "abcdefghijklmnopqrstuvwxyz"},
                        **{c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}, **{c: "0" for c in "123456789"}})


def buckets(word: str) -> tuple[int, int]:
    """Where a word's weights lie: one for the word, one for its shape, such as
    ``Aa.`` for ``House.``"""
    shape = RUNS.sub(r"\1", word.translate(SHAPES))
    return (1 + zlib.crc32(word.lower().encode("utf-8", "replace")) % (BUCKETS - 1),
            1 + zlib.crc32(b"\0" + shape.encode("utf-8", "replace")) % (BUCKETS - 1))


class GradeModel(NamedTuple):
    """``thresholds[k]`` parts grade k from k + 1; a text scores the mean of the
    weights of its words."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Chance of grade 1 or better, of 2 or better, and so on."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def fit_grades(texts: list[str | None], grades: list[int], steps: int = 300, rate: float = 0.3,
               ridge: float = 1e-4) -> GradeModel:
    """Fits weights and thresholds by gradient steps on the likelihood of the
    grades, which count from 0. With one grade only, all texts get it."""
    rows, columns, values = [], [], []
    for n, text in enumerate(texts):
        words = (text or "").split()
        counts: Counter[int] = Counter({SAME: sum(map(eq, words, words[1:]))})
        for word, times in Counter(words).items():
            for bucket in buckets(word):
                counts[bucket] += times
        rows += [n] * len(counts)
        columns += counts.keys()
        values += [c / max(len(words), 1) for c in counts.values()]
    row, column, value = np.array(rows, dtype=np.int64), np.array(columns, dtype=np.int64), np.array(values)
    grade = np.array(grades, dtype=np.int64)
    levels = int(grade.max(initial=0))
    share = np.array([(grade > k).mean() if len(grade) else 1.0 for k in range(levels)]).clip(0.01, 0.99)
    weights, thresholds = np.zeros(BUCKETS), np.log(1 / share - 1)
    # Chance of grade > k, with the certain ends before and after.
    speed_w, speed_t = np.full(BUCKETS, 1e-8), np.full(levels, 1e-8)
    each = np.arange(len(grade))
    for _ in range(steps if levels else 0):
        score = np.bincount(row, value * weights[column], len(grade))
        tail = GradeModel(weights, thresholds).tails(score)
        full = np.column_stack([np.ones(len(grade)), tail, np.zeros(len(grade))])
        bend = full * (1 - full)
        chance = np.maximum(full[each, grade] - full[each, grade + 1], 1e-9)
        above, below = bend[each, grade] / chance, bend[each, grade + 1] / chance
        slope_w = np.bincount(column, value * (above - below)[row], BUCKETS) / len(grade) - ridge * weights
        slope_t = np.array([(below[grade == k].sum() - above[grade == k + 1].sum())
                            for k in range(levels)]) / len(grade)
        speed_w, speed_t = speed_w + slope_w ** 2, speed_t + slope_t ** 2
        weights = weights + rate * slope_w / np.sqrt(speed_w)
        thresholds = np.sort(thresholds + rate * slope_t / np.sqrt(speed_t))
    return GradeModel(weights, thresholds)


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Adds ``expected_grade`` and ``tails`` to ``docs``, replacing columns of
    those names.

    ``tails[k]`` is the chance of grade k + 1 or better; the expected grade is
    their sum. Whole texts are read; a null or empty text has no words and gets
    the grades that the thresholds alone give.
    """
    ship_with_tasks()

    @F.pandas_udf("array<double>")
    def tails(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        class Weights(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= REMEMBERED:
                    self.clear()
                found = self[word] = float(sum(model.weights[b] for b in buckets(word)))
                return found

        weight = Weights()

        def score(text: str | None) -> float:
            words = (text or "").split()
            same = sum(map(eq, words, words[1:])) * float(model.weights[SAME])
            return (sum(map(weight.__getitem__, words)) + same) / max(len(words), 1)

        for texts in batches:
            yield pd.Series(list(model.tails(np.array([score(t) for t in texts], dtype=float))))

    return docs.withColumn("tails", tails(F.col("text"))).withColumn(
        "expected_grade", F.aggregate("tails", F.lit(0.0), lambda total, tail: total + tail))


def model_from_labels(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> GradeModel:
    """Fits on labelled documents: 0 poor text, 1 good text with abuse, 2 good
    and clean. A fifth of the documents is left out for testing, by a hash of
    ``doc_id``; of the rest at most ``size`` are used."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    chosen = (labels.where(fold != 0).dropna(subset=["quality", "toxic"]).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    grade = F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic"))
    rows = docs.select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id", grade.alias("grade"))), "doc_id").select("text", "grade").collect()
    return fit_grades([r["text"] for r in rows], [r["grade"] for r in rows])


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every stored document; ``kept`` are those more likely
    good than poor."""
    docs = read_table(spark, data_dir, "documents")
    model = model_from_labels(docs, read_table(spark, data_dir, "labels"))
    good = F.coalesce(F.get("tails", F.lit(0)), F.lit(1.0))
    return grade_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", good.alias("good_probability"),
        F.coalesce(F.get("tails", F.lit(1)), good).alias("clean_probability"),
        (good >= 0.5).alias("kept"))
