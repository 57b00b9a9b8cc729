"""The conversation trie against one that plain Python builds, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ebbflow.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def made_up_turns(seed, n):
    """Chats with few different turns, so that many begin alike."""
    pick = random.Random(seed)
    rows = [(c, t, pick.choice(["user", "bot", None]), pick.choice(["hi", "hi there", "", None]), "x")
            for c in range(n) for t in range(pick.choice([1, 2, 3, 5]))]
    same = [(1000 + c, t, "user", f"again {t}", "x") for c in range(n // 2) for t in range(3)]
    long_one = [(5000, t, "user", f"turn {t % 7}", "x") for t in range(300)]
    rows += same + long_one + [(7, None, "user", "no turn number", "x"), (None, 1, "user", "no id", "x")]
    pick.shuffle(rows)
    return rows


def plain_trie(rows):
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in talks.items()}
    members = defaultdict(set)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(conv)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        below = [found[c] for c in children[node]]
        words = len(node[-1][1].split()) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        found[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None,
                       len(members[node]), len(below), sum(b[5] for b in below) or 1,
                       sum(b[6] for b in below) + (len(members[node]) - 1) * words,
                       hashlib.sha256(ends.encode()).hexdigest())
    return sorted(map(str, found.values()))


@pytest.mark.parametrize("shard_turns, fan", [(500_000, 512), (7, 2), (40, 3)])
def test_equals_plain_trie(spark, shard_turns, fan):
    rows = made_up_turns(shard_turns, 60)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = prefix_trie.prefix_trie(turns, shard_turns=shard_turns, fan=fan).collect()
    assert sorted(str(tuple(r)) for r in found) == plain_trie(rows)


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(turns).count() == 0
    named = spark.createDataFrame([(4,), (11,), (4,), (None,)], "conv_id long")
    root, = prefix_trie.prefix_trie(turns, named).collect()
    assert tuple(root) == (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,11").hexdigest())


def test_closing_parentheses():
    pick = np.random.default_rng(3)
    depths = [0]
    for _ in range(5000):
        depths.append(int(pick.integers(1, depths[-1] + 2)))
    text = ""
    for before, depth in zip([-1, *depths], depths):
        text += ")" * (before - depth + 1) + "("
    text += ")" * (depths[-1] + 1)
    opened, partner = [], {}
    for at, sign in enumerate(text):
        if sign == "(":
            opened.append(at)
        else:
            partner[opened.pop()] = at
    opening = np.array([sign == "(" for sign in text])
    opens = np.flatnonzero(opening)
    assert prefix_trie.find_closes(opening, opens).tolist() == [partner[at] for at in opens]
