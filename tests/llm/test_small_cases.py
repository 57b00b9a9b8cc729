"""Each corpus operator on a few rows made up for the test, odd ones included:
null ids, texts and sources, empty texts, copies, repeated rows, empty tables."""

import itertools
import os
import re
import tracemalloc

import numpy as np
import pytest

from ebbflow.llm import (line_dedup, licenses, mixing, near_dedup, neighbors, packing, quality,
                         quality_rules, sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


LONG = prose(1, 4000)
ROWS = [
    (1, prose(2, 120), "en", "a", "x"), (2, prose(2, 120), "en", "a", "x"),
    (3, prose(2, 118) + " new end", "en", "b", "x"), (4, None, None, None, None), (5, "", "en", "a", "x"),
    (6, " \n\t ", "en", "b", "x"), (7, LONG, "de", "b", "x"), (7, LONG, "de", "b", "x"), (None, "no id", "en", None, "x"),
    (8, "Licensed under the MIT License.", "en", "a", "x"), (9, "one two", "en", "a", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_pieces(packing.cut_documents(docs, ranks())).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.token_ids) == 4 * r.length and r.length <= 1024
    for parts in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    for doc_id, text, *_ in ROWS:
        pieces = sorted((r.piece, r.start, bytes(r.token_ids)) for r in rows if r.doc_id == doc_id)
        times = sum(row[0] == doc_id for row in ROWS)
        ids = np.frombuffer(b"".join(p[2] for p in pieces[::times]), dtype="<u4").tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [2]
    assert packing.pack_pieces(packing.cut_documents(none, ranks())).count() == 0


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "<|endoftext|>", "a  <|endoftext|>\n b", "x<|endoftext|>y z "])
def test_markers_are_single_tokens(text):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = np.frombuffer(packing.chunk_encoder(ranks())(text), "<u4").tolist()
    assert got == reference.encode(text, add_special_tokens=False).ids and 50256 in got


@pytest.mark.parametrize("text", ["a  b", " a \n b", "a  b  \t c ", "x\n\n  y", "", " ", "don't 12 3!"])
def test_chunked_encoding_equals_whole(text):
    import base64

    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks(), "rb"))}
    whole = tiktoken.Encoding("t", pat_str=packing.UNIT_PATTERN, mergeable_ranks=table, special_tokens={})
    assert np.frombuffer(packing.chunk_encoder(ranks())(text), "<u4").tolist() == whole.encode_ordinary(text)


def test_fill_sequences_uses_every_piece():
    counts = {7: 3, 5: 4, 3: 5, 10: 2}
    filled = packing.fill_sequences(counts, 10)
    used = {n: sum(times * content.get(n, 0) for times, content in filled) for n in counts}
    assert used == counts
    assert sum(times for times, _ in filled) == 8  # 76 tokens need 8 sequences of 10


def test_mixing_targets_and_copies(spark, docs, none):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 100), (None, 100)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 600 words by weights 5, 2, 1, 5: a and the null source stop at 200, the rest is split 2 to 1.
    assert got == {"a": 200, "b": pytest.approx(400 / 3), "c": pytest.approx(200 / 3), None: 200}
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(ROWS) and all(0 <= r.copies <= 2 for r in rows)
    assert {r.doc_id: r["size"] for r in rows}[9] == 2
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.repeat_documents(mixing.mix_sources(docs), docs.columns).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(none).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(n), "en", f"s{i % 6}", None) for i, n in enumerate(rng.lognormal(5, 1, 300))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)


def test_repeated_vectors_count_once(spark):
    vectors = [(n, [float(n), 1.0]) for n in range(1, 6)]
    table = spark.createDataFrame(vectors * 2, "vec_id long, embedding array<double>")
    got = [(r.query_id, r["rank"], r.vec_id) for r in neighbors.nearest_vectors(table.where("vec_id = 1"), table, k=3).collect()]
    assert sorted(got) == [(1, 1, 2), (1, 2, 3), (1, 3, 4)]


def test_quality_counts_match_plain_python(docs, none):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(covered))

    texts = ["a b c a b c a b", "x y z x y z", "a a a a", "l1 #\nl1 #\n\n \nl2", "é|ü <b>", None, "", "a b c d", "a b c"]
    frame = docs.sparkSession.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)],
                                              "doc_id long, text string, lang string, source string")
    rows = quality_rules.judge_quality(frame).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == list(map(counts, texts))
    assert quality_rules.judge_quality(docs).count() == len(ROWS)
    assert quality_rules.judge_quality(none).count() == 0


def test_a_source_half_full_of_poor_text_does_not_find_it_usual(spark):
    # Made-up junk: every second word of it is a row of symbols.
    junk = [(i, prose(i, 60).replace(" ", " #### "), "en", "a") for i in range(220)]
    good = [(i, prose(i, 60), "en", "a" if i < 440 else "b") for i in range(220, 1400)]
    rows = quality_rules.judge_quality(
        spark.createDataFrame(junk + good, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(220))


def test_repeated_lines_go_from_later_documents(spark, none):
    rows = [(1, "a\nb\nc\nd", 1), (2, "x\na\nb\nc\ny", 2), (3, "a\nb\nz", 3), (4, None, 4), (5, "q", 5), (6, "q", 6),
            (7, "k\nl\nm\nk\nl\nm", 7), (8, "b\nc\nd\nx\na\nb\nc", 8)]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string, n_lines int")).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 3), 3: ("a\nb\nz", 0), 4: (None, 0), 5: ("q", 0), 6: ("", 1),
                   7: ("k\nl\nm", 3), 8: ("", 7)}
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_repeated_passages_go_wherever_they_start_and_end(spark):
    passage = prose(50, 60).split()
    one, same = " ".join(passage), "\n".join([" ".join(passage[:7]), "  ".join(passage[7:])])
    rows = [(1, f"{prose(51, 9)} {one} {prose(52, 9)}"), (2, f"{prose(53, 70)} {same} {prose(54, 70)}\nend"),
            (3, f"{prose(55, 9)} {' '.join(passage[:49])} {prose(56, 9)}"), (4, "é " + "ha " * 120 + "ho"),
            (5, f"{prose(57, 5)}\n{' '.join(passage[5:55])}\n{prose(58, 5)}")]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{prose(53, 70)}\n{prose(54, 70)}\nend", 0), 3: (rows[2][1], 0),
                   4: ("é " + "ha " * 50 + "ho", 0), 5: (f"{prose(57, 5)}\n{prose(58, 5)}", 1)}


def test_near_duplicates_match_brute_force(docs, none):
    rows = near_dedup.group_near_duplicates(docs, width=4).collect()
    groups = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows)
    assert groups == [(0, 0, True), (1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True),
                      (6, 6, True), (7, 7, True), (7, 7, True), (8, 8, True), (9, 9, True)]
    assert near_dedup.group_near_duplicates(none).count() == 0


def test_shards_are_even_and_whole(spark, docs, none):
    rows = [(i, prose(i, 30 + i % 7), "en", f"s{i % 3}", None) for i in range(400)]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), shards=5).collect()
    size = [sum(r["size"] for r in got if r.shard == s) for s in range(5)]
    assert len(got) == 400 and max(size) - min(size) < 0.02 * sum(size)
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got))) for s in range(5))
    assert sharding.shard_documents(docs).count() == len(ROWS)
    assert sharding.shard_documents(none).count() == 0


def test_equal_texts_share_a_shard_and_sizes_stay_even(spark):
    # Copies: one group of nearly a whole shard, some smaller ones, and many empty texts.
    copies = [(prose(1, 40), 38), (prose(2, 40), 12), (prose(3, 40), 12), (prose(4, 40), 2), ("", 90)]
    texts = [text for text, n in copies for _ in range(n)] + [prose(i, 40) for i in range(10, 146)]
    got = sharding.shard_documents(spark.createDataFrame(
        [(i, text, "en", f"s{i % 3}", None) for i, text in enumerate(texts)], SCHEMA).repartition(4), shards=5).collect()
    homes = {text: {r.shard for r in got if texts[r.doc_id] == text} for text in texts}
    assert len(got) == len(texts) and all(len(h) == 1 for h in homes.values())
    size = [sum(r["size"] for r in got if r.shard == s) for s in range(5)]
    assert max(size) - min(size) < 0.05 * sum(size) / 5

    half = sharding.shard_documents(spark.createDataFrame(
        [(i, "the same words" if i % 2 else prose(i, 3), "en", "a", None) for i in range(2000)], SCHEMA), shards=5).collect()
    size = [sum(r["size"] for r in half if r.shard == s) for s in range(5)]
    assert len(half) == 2000 and max(size) - min(size) < 0.05 * sum(size) / 5


def test_room_left_levels_the_shards():
    held = np.array([50, 0, 10, 0])
    assert sharding.room_left(held, 50).tolist() == [0, 20, 10, 20]
    assert sharding.room_left(held, 0).tolist() == [0, 0, 0, 0]
    assert sharding.room_left(held, 140).tolist() == [0, 50, 40, 50]


def test_licences(docs, none, spark):
    texts = [(1, "Under the MIT license, under the mit-license"), (2, "under the old MIT license"), (3, None),
             (4, "Apache License, Version 2.0 and CC BY-NC"),
             (5, "Permission is hereby granted, free of charge, to any person obtaining a copy of the program")]
    got = {r.doc_id: (r.n_words, sorted({p.label for p in r.places}), [p.start for p in r.places])
           for r in licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: (8, ["mit"], [0, 4]), 2: (5, [], []), 3: (0, [], []), 4: (9, ["apache-2", "cc-by-nc"], [0, 6]),
                   5: (16, [], [])}
    assert licenses.find_licenses(docs).count() == len(ROWS)
    assert licenses.find_licenses(none).count() == 0


def test_automaton_finds_one_edit():
    automaton = toxicity.TermAutomaton(["idiot", "scum"])
    words = ["idiot", "idiots", "1diot", "idot", "idioot", "scum", "scam", "ideal", "", "i"]
    assert [automaton.find(w) for w in words] == [
        ("idiot", 0), ("idiot", 0), ("idiot", 1), ("idiot", 1), ("idiot", 1), ("scum", 0), None, None, None, None]


def test_quoted_terms_weigh_less():
    text = 'they said "idiot" is a rude word'
    at = text.index("idiot")
    assert toxicity.context_weight(text, at, at + 5) < 1 < toxicity.context_weight("you idiot", 4, 9)


def test_toxicity_and_grades_learn(docs, none):
    # Made-up ratings: texts with an invented abusive word, and shouted junk.
    texts = [prose(i, 60) + (" zounds" if i % 4 == 0 else "") for i in range(120)]
    lexicon = toxicity.learn_lexicon(texts, [int(i % 4 == 0) for i in range(120)])
    assert ("zounds", 0) in lexicon.weights
    assert toxicity.score_toxicity(docs, lexicon).where("toxicity < 0.5").count() == len(ROWS)
    assert toxicity.score_toxicity(none, lexicon).count() == 0
    model = quality.fit_grades(texts + [t.upper() + "!!" for t in texts], [2] * 120 + [0] * 120)
    graded = {r.doc_id: r.expected_grade for r in quality.grade_texts(docs, model).collect()}
    assert graded[1] > 1.5 and quality.grade_texts(none, model).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.standard_normal((300, 8)))]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 8), (303, [float("nan")] * 8), (304, [1.0]), (None, rows[1][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbors.nearest_vectors(table.where("vec_id % 100 = 0"), table, k=5).collect()
    vectors = {i: np.array(v) for i, v in rows[:301]}
    right = 0
    for q in (0, 100, 200, 300):
        want = sorted((float(np.linalg.norm(v - vectors[q])), i) for i, v in vectors.items() if i != q)[:5]
        mine = sorted((r["rank"], r.vec_id) for r in got if r.query_id == q)
        right += len({i for _, i in want} & {i for _, i in mine})
    assert right >= 18
    assert neighbors.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_no_run_of_fifty_words_stands_twice(spark):
    """Brute force over texts made up of shared passages, some of which repeat themselves."""
    pick = np.random.default_rng(9)
    passages = [prose(100 + n, int(pick.integers(20, 120))) for n in range(12)] + ["so it goes " * 40, "la " * 90]
    texts = [" ".join(passages[n] if n < len(passages) else prose(int(n) * 1000 + i, 30) for n in pick.integers(0, 18, 5))
             for i in range(60)]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    seen, gone = {}, {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - 49):
            first = seen.setdefault(tuple(words[at:at + 50]), (i, at))
            if first[0] != i or at >= first[1] + 50:
                gone[i].update(range(at, at + 50))
    left = {i: [w for n, w in enumerate(text.split()) if n not in gone[i]] for i, text in enumerate(texts)}
    assert {r.doc_id: r.text.split() for r in rows} == left


def test_learning_terms_takes_little_memory():
    """Beginnings found in many texts are held as numbers, not as objects."""
    rng = np.random.default_rng(2)
    # Made up for the test.
    words = ["".join(chr(97 + c) for c in rng.integers(0, 26, 9)) for _ in range(800)]
    texts = [" ".join(words[i] for i in rng.integers(0, 800, 500)) for _ in range(400)]
    known, counted = toxicity.counted_words(texts)
    tracemalloc.start()
    try:
        toxicity.learn_terms(known, counted, np.arange(400) % 4 == 0)
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
