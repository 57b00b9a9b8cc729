"""A saved watch against a plain loop over calls, on changes made up for the test."""

import datetime as dt
import random

import pytest

from ebbflow.operators.changes import ChangePredicate
from ebbflow.operators.watch import saved_watch
from ebbflow.sources.tables import schema_of

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def made_up(seqs, seed):
    """Keys rise on the whole, repeat, fall back or are missing."""
    pick = random.Random(seed)
    rows = []
    for seq in seqs:
        key = pick.choice([f'"{seq // 3 + pick.randint(-4, 4):05d}"', "null", "7"]) if pick.random() < 0.2 else f'"{seq // 3:05d}"'
        image = f'{{"at":{key},"id":"r{seq}","n":{seq % 4}}}'
        rows += [(seq, "UPDATE", "public", "t", f"k{seq}", image, None, T0, T0)] * pick.choice([1, 1, 2])
    pick.shuffle(rows)
    return rows


def plain_calls(rows, max_events, state):
    """The calls that are left to do after ``state`` (mark, call, last change)."""
    import json

    images = {r[0]: json.loads(r[5]) for r in rows}
    mark, call, last = state
    found = []
    while True:
        taken = []
        for seq in sorted(images):
            key = images[seq]["at"] if isinstance(images[seq]["at"], str) else ""
            if seq > last and images[seq]["n"] != 0 and (not mark or key > mark) and len(taken) < max_events:
                taken.append((seq, key))
        if not taken:
            return found, (mark, call, last)
        mark, last = max(key for _, key in taken), taken[-1][0]
        found += [(seq, call, key, mark, "max_events" if len(taken) == max_events else "timeout") for seq, key in taken]
        call += 1


@pytest.mark.parametrize("step", [7, 10_000])
def test_calls_and_later_runs(spark, tmp_path, step):
    first, second = made_up(range(1, 200), 1), made_up(range(200, 260), 2)
    want, state = plain_calls(first, 7, ("", 0, 0))
    later, _ = plain_calls(first + second, 7, state)
    for rows, expected in ((first, want), (first, want), (first + second, want + later)):
        found = saved_watch(spark.createDataFrame(rows, schema_of("row_changes")), "public", "t", "at", str(tmp_path),
                            ChangePredicate("UPDATE", "n", "neq", 0), "id", max_events=7, step=step)
        assert sorted(tuple(r) for r in found.select(
            "change_seq", "call", "key", "mark_after", "closed_reason").collect()) == sorted(expected)
    marks = {r["call"]: r for r in spark.read.parquet(f"{tmp_path}/cursor").collect()}
    final = marks[max(marks)]
    first_with_mark = min(seq for seq, call, key, mark, _ in want + later if call == final["call"] and key == mark)
    assert final["idempotency_key"] == f"r{first_with_mark}"
