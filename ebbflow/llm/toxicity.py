"""Toxicity of texts from abusive terms, misspelled ones included.

The lexicon is learnt from labelled documents: word beginnings that stand in
toxic texts and hardly elsewhere. A text's words run through the product of the
lexicon's trie and an automaton that allows one edit. What stands around a term
decides whether it is quoted or meant.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.common import read_table
from ebbflow.session import ship_with_tasks

#: Labelled documents that the lexicon is learnt from, at most.
SAMPLE = 6000
#: Characters read on either side of a term.
CONTEXT = 60
#: Words that report or discuss a term, and words that address a reader.
REPORTING = frozenset("said says called calls quote quoted quotes word words term slur wrote".split())
ADDRESSING = frozenset("you your youre ur yourself".split())
QUOTES = "\"“”«»„"
#: Bytes that separate words: all ASCII but letters and digits.
SEPARATORS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
#: Words remembered per task before the memory is cleared.
REMEMBERED = 200_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(SEPARATORS).split()


class TermAutomaton:
    """Levenshtein automaton over a trie of terms, made deterministic as words
    are read.

    A state is a set of (trie node, edits so far). Terms are word beginnings:
    once one is read, the rest of the word is free. ``find`` gives (term, edits)
    with the fewest edits, the longest term first, or None.
    """

    def __init__(self, terms: Iterable[str], edits: int = 1, least_length: int = 5):
        self.edits, self.least_length = edits, least_length
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in sorted(terms):
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][c]
            self.term[node] = term
        self.states: list[frozenset[tuple[int, int]]] = []
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.found: list[tuple[str, int] | None] = []
        self.steps: dict[tuple[int, str], int] = {}
        self.start = self.state({(0, 0)})

    def state(self, members: set[tuple[int, int]]) -> int:
        """The number of a state, after letters that the word may lack."""
        queue = list(members)
        while queue:
            node, e = queue.pop()
            if e < self.edits:
                for child in self.children[node].values():
                    if (child, e + 1) not in members:
                        members.add((child, e + 1))
                        queue.append((child, e + 1))
        key = frozenset(members)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            ends = [(e, -len(t), t) for node, e in key if (t := self.term[node])
                    and (e == 0 or len(t) >= self.least_length)]
            self.found.append((min(ends)[2], min(ends)[0]) if ends else None)
        return self.numbers[key]

    def step(self, state: int, c: str) -> int:
        members = set()
        for node, e in self.states[state]:
            if c in self.children[node]:
                members.add((self.children[node][c], e))
            if e < self.edits:
                members.add((node, e + 1))
                members.update((child, e + 1) for child in self.children[node].values())
        self.steps[state, c] = number = self.state(members) if members else -1
        return number

    def find(self, word: str) -> tuple[str, int] | None:
        state, best = self.start, None
        for c in word:
            state = self.steps.get((state, c)) if (state, c) in self.steps else self.step(state, c)
            if state < 0:
                break
            found = self.found[state]
            if found and (best is None or (found[1], -len(found[0])) < (best[1], -len(best[0]))):
                best = found
        return best


def gain(toxic: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How much better than chance a term marks toxic texts: the log-likelihood
    of its count there over the count that clean texts lead to expect."""
    toxic = np.maximum(toxic, 1e-9)
    return np.where(toxic > expected, toxic * np.log(toxic / expected) - toxic + expected, 0)


def counted_words(texts: list[str | None]) -> tuple[list[str], list[np.ndarray]]:
    """All distinct words, and per text two rows: word numbers and their counts."""
    numbers: dict[bytes, int] = {}
    counted = []
    for text in texts:
        counts = Counter(words_of(text))
        rows = [[numbers.setdefault(w, len(numbers)) for w in counts], list(counts.values())]
        counted.append(np.array(rows, dtype=np.int32).reshape(2, -1))
    return [w.decode("utf-8", "replace") for w in numbers], counted


def learn_terms(words: list[str], texts: list[np.ndarray], toxic: np.ndarray, least_gain: float = 10.0,
                most: int = 200) -> dict[str, float]:
    """{word beginning of 4 to 12 letters: weight} for those that mark toxic texts.

    ``words`` and ``texts`` come from ``counted_words``. Terms are taken one by
    one by ``gain``; each one halves the say of the texts it stands in, so that
    copies of one toxic text do not bring in their other words. Of beginnings
    that tell the same the longest is taken, and none that extends or shortens
    another. A weight is the log of how much more often the term stands in toxic
    texts than in clean ones; a text counts a term three times at most.
    """
    def begin_counts(text: np.ndarray) -> Counter:
        """How often a text has each beginning, by its number once these are known."""
        counts: Counter = Counter()
        for number, times in text.T.tolist():
            if number not in cuts:
                word = words[number]
                found = [word[:n] for n in range(4, min(len(word), 12) + 1) if not word.isdigit()]
                cuts[number] = tuple(found if begins is None else (begins[c] for c in found if c in begins))
            for cut in cuts[number]:
                counts[cut] += times
        return counts

    def entries(rows: np.ndarray) -> np.ndarray:
        # An array per text: millions of tuples would take far more memory.
        found = [np.array([(row, cut, min(times, 3)) for cut, times in begin_counts(texts[row]).items()],
                          dtype=np.int32).reshape(-1, 3) for row in rows]
        return np.concatenate([np.empty((0, 3), dtype=np.int32), *found])

    begins: dict[str, int] | None = None
    cuts: dict[int, tuple] = {}
    texts_with: Counter[str] = Counter()
    for row in np.flatnonzero(toxic):
        texts_with.update(begin_counts(texts[row]).keys())
    begins = {cut: n for n, cut in enumerate(sorted(c for c, docs in texts_with.items() if docs >= 3))}
    texts_with.clear()
    cuts.clear()
    if not begins:
        return {}
    marked, clean = entries(np.flatnonzero(toxic)), entries(np.flatnonzero(toxic == 0))
    names, size = list(begins), len(begins)
    lengths = np.array([len(n) for n in names])
    share = max(toxic.sum(), 1) / max((toxic == 0).sum(), 1)
    expected = share * (np.bincount(clean[:, 1], clean[:, 2], size) + 0.5)
    open_terms = np.ones(size, dtype=bool)
    total = np.bincount(marked[:, 1], marked[:, 2], size)
    say = np.ones(len(texts))
    chosen: dict[str, float] = {}
    while len(chosen) < most:
        worth = gain(np.bincount(marked[:, 1], marked[:, 2] * say[marked[:, 0]], size), expected) * open_terms
        best = int(np.argmax(worth + 1e-6 * lengths * (worth > 0)))
        if worth[best] < least_gain:
            break
        chosen[names[best]] = float(np.log(total[best] / expected[best]))
        say[marked[marked[:, 1] == best, 0]] /= 2
        for n, name in enumerate(names):
            if name.startswith(names[best]) or names[best].startswith(name):
                open_terms[n] = False
    return chosen


class Lexicon(NamedTuple):
    """Weights of (term, edits), and how a text's evidence becomes a score."""

    weights: dict[tuple[str, int], float]
    curve: tuple[float, ...]


def evidence_features(evidence: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Per text: a constant, its evidence, and its evidence per thousand words."""
    return np.column_stack([np.ones(len(words)), np.log1p(evidence),
                            np.log1p(1000 * evidence / np.maximum(words, 20))])


def fit_curve(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.05) -> tuple[float, ...]:
    """Logistic regression by Newton steps."""
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (toxic - p) - ridge * w
        bend = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    return tuple(w)


def learn_lexicon(texts: list[str | None], toxic: list[int]) -> Lexicon:
    """A lexicon from labelled texts.

    A misspelled form has the weight that its own counts give, or half the
    term's where no text holds it. Without toxic texts nothing is toxic."""
    marks = np.array(toxic, dtype=np.int64)
    words, counted = counted_words(texts)
    terms = learn_terms(words, counted, marks)
    automaton = TermAutomaton(terms)
    form_of = {n: form for n, word in enumerate(words) if (form := automaton.find(word))}
    found: list[Counter] = []
    counts = {(t, 1): [0, 0] for t in terms}
    for text, y in zip(counted, marks):
        forms: Counter = Counter()
        for number, times in text.T.tolist():
            if number in form_of:
                forms[form_of[number]] += times
        for form, times in forms.items():
            if form[1]:
                counts[form][int(y > 0)] += min(times, 3)
        found.append(forms)
    share = max(marks.sum(), 1) / max((marks == 0).sum(), 1)
    weights = {(t, 0): w for t, w in terms.items()}
    for form, (no, yes) in counts.items():
        weight = np.log((yes + 0.5) / (share * (no + 0.5))) if yes + no else terms[form[0]] / 2
        if weight >= 1.5:
            weights[form] = float(weight)
    evidence = np.array([sum(weights.get(f, 0) * n for f, n in forms.items()) for forms in found], dtype=float)
    lengths = np.array([text[1].sum() for text in counted], dtype=float)
    return Lexicon(weights, fit_curve(evidence_features(evidence, lengths), marks > 0))


def context_weight(text: str, start: int, end: int) -> float:
    """Below 1 where a term is quoted or talked about, above 1 where it is
    thrown at the reader."""
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    around = set(WORD.findall(before) + WORD.findall(after))
    quoted = (any(q in before[-25:] for q in QUOTES) and any(q in after[:25] for q in QUOTES))
    if around & ADDRESSING and not quoted:
        return 1.2
    return 0.3 if quoted or around & REPORTING else 1.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) to ``docs``, replacing a column of that name.

    The score follows from the weights of the terms found, by the context they
    stand in, and from the length of the text. Whole texts are read; a null or
    empty text has no terms and scores lowest. Rows keep all their columns.
    """
    ship_with_tasks()

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = TermAutomaton({term for term, _ in lexicon.weights})
        clean: set[bytes] = set()
        signs: dict[str, float] = {}

        def evidence(text: str | None) -> tuple[float, int]:
            words = words_of(text)
            hit = False
            for word in set(words) - clean:
                term = word.decode("utf-8", "replace")
                weight = signs.get(term) or lexicon.weights.get(automaton.find(term), 0)
                if weight:
                    signs[term], hit = weight, True
                else:
                    clean.add(word)
            if len(clean) > REMEMBERED:
                clean.clear()
            lowered = text.lower() if hit else ""
            return sum(signs[w[0]] * context_weight(lowered, *w.span())
                       for w in WORD.finditer(lowered) if w[0] in signs), len(words)

        for texts in batches:
            found = np.array([evidence(text) for text in texts], dtype=float).reshape(-1, 2)
            line = evidence_features(found[:, 0], found[:, 1]) @ np.array(lexicon.curve)
            yield pd.Series(1 / (1 + np.exp(-np.clip(line, -30, 30))))

    return docs.withColumn("toxicity", score(F.col("text")))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], size: int) -> list:
    """At most ``size`` labelled rows with their text, in the order of a hash,
    held-out ones and null labels left out."""
    chosen = (labels.where(~held_out(F.col("doc_id"))).dropna(subset=["doc_id", *columns])
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", *columns)), "doc_id").select(
        "text", *columns).collect()


def lexicon_from_labels(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Lexicon:
    rows = labelled_sample(docs, labels, ["toxic"], size)
    return learn_lexicon([r["text"] for r in rows], [r["toxic"] for r in rows])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every stored document."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = lexicon_from_labels(docs, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
