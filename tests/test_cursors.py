"""Cursor marks: replay filtering, high-water marks, advance verdicts, and
the ordered replay of requests against its one-at-a-time definition."""

import datetime as dt
import random

from ebbflow.operators import cursors as ops
from ebbflow.operators import watch

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
CURSOR = ("watcher_id string, schema_name string, table_name string, last_processed_pk string, "
          "last_processed_at timestamp, idempotency_key string, status string, attempts long, "
          "updated_at timestamp")
COMMITS = ("commit_id long, watcher_id string, last_processed_pk string, "
           "last_processed_at timestamp, idempotency_key string, requested_at timestamp")
CHANGES = ("change_seq long, event_type string, schema_name string, table_name string, "
           "row_key string, new_row string, old_row string, commit_timestamp timestamp, "
           "received_at timestamp")


def key(n):
    return str(n).zfill(20)


def cursors(spark, rows):
    return spark.createDataFrame(
        [(w, "public", "t", mark, T0, idem, status, 0, T0) for w, mark, idem, status in rows],
        CURSOR)


def changes(spark, seqs):
    return spark.createDataFrame(
        [(s, "INSERT", "public", "t", f"r{s}", '{"a":1}', None, T0 + dt.timedelta(seconds=s),
          T0 + dt.timedelta(seconds=i)) for i, s in enumerate(seqs)], CHANGES)


def test_skip_replayed_drops_at_or_below_mark(spark):
    c = cursors(spark, [("w", key(5), key(5), "idle")])
    got = watch.skip_replayed(changes(spark, [3, 4, 6, 7]), c, "w").collect()
    assert sorted(r["change_seq"] for r in got) == [6, 7]
    assert watch.skip_replayed(changes(spark, [3]), c, "nobody").count() == 0


def test_empty_mark_drops_nothing(spark):
    c = cursors(spark, [("w", "", "", "idle")])
    assert watch.skip_replayed(changes(spark, [1, 2]), c, "w").count() == 2


def test_high_water_takes_greatest_key(spark):
    c = cursors(spark, [("w", "", "", "idle"), ("d", "", "", "dlq")])
    got = watch.cursor_high_water(changes(spark, [2, 3, 1]), c, T0, 60_000).collect()
    assert [(r["watcher_id"], r["last_processed_pk"], r["idempotency_key"]) for r in got] == [
        ("w", key(3), key(3))]


def test_cursor_lag_counts_distinct_pending(spark):
    c = cursors(spark, [("w", key(2), "", "idle"), ("x", "", "", "dlq"), ("y", key(9), "", "idle")])
    got = {r["watcher_id"]: (r["lag"], r["head_pk"])
           for r in watch.cursor_lag(c, changes(spark, [1, 2, 3, 3, 4])).collect()}
    assert got == {"w": (2, key(4)), "x": (4, key(4)), "y": (0, None)}


def commit_rows(spark, rows):
    return spark.createDataFrame(
        [(i, w, k, T0, idem, T0 + dt.timedelta(minutes=17 * i))
         for i, (w, k, idem) in enumerate(rows)],
        COMMITS)


def test_advance_verdicts(spark):
    c = cursors(spark, [("a", key(5), "i5", "idle"), ("b", key(5), "i5", "idle"),
                        ("c", key(5), "i5", "dlq"), ("d", key(5), "i5", "idle"),
                        ("e", key(1), "i1", "idle")])
    reqs = commit_rows(spark, [("a", key(6), "i5"), ("b", key(4), "i4"), ("c", key(9), "i9"),
                               ("d", key(7), "i7"), ("zz", key(1), "i1")])
    got = {r["watcher_id"]: (r["verdict"], r["last_processed_pk"], r["status"])
           for r in ops.cursor_advance(c, reqs).collect()}
    assert got == {"a": ("deduped", key(5), "idle"), "b": ("non_monotonic", key(5), "idle"),
                   "c": ("dlq_terminal", key(5), "dlq"), "d": ("committed", key(7), "committed"),
                   "e": (None, key(1), "idle")}


def sequential(cur_rows, req_rows):
    """The definition: apply requests one at a time in order."""
    state = {w: dict(mark=m, idem=i, status=s) for w, m, i, s in cur_rows}
    out = {}
    for cid, (w, k, idem) in enumerate(req_rows):
        if w not in state:
            out[cid] = ("no_cursor", None)
            continue
        st = state[w]
        if st["status"] == "dlq":
            v = "dlq_terminal"
        elif st["idem"] != "" and st["idem"] == idem:
            v = "deduped"
        elif st["mark"] != "" and k <= st["mark"]:
            v = "non_monotonic"
        else:
            v = "committed"
            st.update(mark=k, idem=idem, status="committed")
        out[cid] = (v, st["mark"])
    return out


def test_replay_matches_definition_including_blocked_raises(spark):
    rng = random.Random(3)
    cur_rows = [("w0", "", "", "idle"), ("w1", key(50), "x", "idle"), ("w2", key(10), "k", "dlq"),
                ("w3", key(5), "dup", "idle")]
    req_rows = []
    for _ in range(300):
        w = rng.choice(["w0", "w1", "w2", "w3", "nobody"])
        k = key(rng.randint(0, 120))
        idem = rng.choice(["dup", "x", "k", k])
        req_rows.append((w, k, idem))
    # A raise blocked as a duplicate: w3 repeats its idempotency key with a higher key.
    req_rows.append(("w3", key(999), "dup"))
    per_request, final = ops.cursor_commit_replay(cursors(spark, cur_rows),
                                                  commit_rows(spark, req_rows), per_bucket=7)
    got = {r["commit_id"]: (r["verdict"], r["mark_after"]) for r in per_request.collect()}
    assert got == sequential(cur_rows, req_rows)
    marks = {r["watcher_id"]: r["last_processed_pk"] for r in final.collect()}
    want = sequential(cur_rows, req_rows)
    for w in ["w0", "w1", "w3"]:
        last = max(cid for cid, (ww, _, _) in enumerate(req_rows) if ww == w)
        assert marks[w] == want[last][1]
    assert marks["w2"] == key(10)


def test_replay_unordered_input_uses_request_time(spark):
    c = cursors(spark, [("w", "", "", "idle")])
    reqs = spark.createDataFrame([(2, "w", key(3), T0, "c", T0 + dt.timedelta(seconds=1)),
                                  (1, "w", key(5), T0, "b", T0)], COMMITS)
    per_request, _ = ops.cursor_commit_replay(c, reqs)
    got = {r["commit_id"]: r["verdict"] for r in per_request.collect()}
    assert got == {1: "committed", 2: "non_monotonic"}


def brute_pages(seqs, mark, size):
    """The call-and-resume loop, one call at a time."""
    pages, cursor, page = [], mark, 0
    while True:
        above = sorted(s for s in seqs if key(s) > cursor or cursor == "")
        if cursor != "":
            above = [s for s in above if key(s) > cursor]
        batch = above[:size]
        if not batch:
            return pages
        pages += [(page, s) for s in batch]
        cursor, page = key(max(batch)), page + 1
        if len(batch) < size:
            return pages


def test_watch_pages_drop_copies_split_by_a_page_end(spark):
    seqs = [1, 2, 2, 3, 4, 4, 4, 5, 6, 7, 7, 8, 9, 10, 11, 11, 12]
    c = cursors(spark, [("w", "", "", "idle"), ("m", key(4), "", "idle"), ("d", "", "", "dlq")])
    for width, per_chunk, heavy in ((3, 200_000, None), (1000, 200_000, None), (1000, 2, 3)):
        got = watch.watch_pages(changes(spark, seqs), c, "*", 3, chunk_width=width,
                                keys_per_chunk=per_chunk, heavy_keys=heavy).collect()
        for w, mark in (("w", ""), ("m", key(4))):
            mine = sorted((r["page"], r["change_seq"]) for r in got if r["watcher_id"] == w)
            assert mine == sorted(brute_pages(seqs, mark, 3))
        assert not [r for r in got if r["watcher_id"] == "d"]
        reasons = {(r["watcher_id"], r["page"]): (r["closed_reason"], r["page_cursor"])
                   for r in got}
        assert reasons[("w", 0)] == ("max_events", key(2))


def test_pages_meet_their_watchers_last(spark, capsys):
    seqs = [s for s in range(1, 60) for _ in range(1 + (s % 7 == 0))]
    marks = ["", key(3), key(30), key(58), key(59), "x", "0" * 19 + "4"]
    c = cursors(spark, [(f"w{i}", m, "", "idle") for i, m in enumerate(marks)])
    pages = watch.watch_pages(changes(spark, seqs), c, "*", 4, keys_per_chunk=5)
    got = pages.collect()
    for i, mark in enumerate(marks):
        mine = sorted((r["page"], r["change_seq"]) for r in got if r["watcher_id"] == f"w{i}")
        assert mine == sorted(brute_pages(seqs, mark, 4))
        for r in got:
            if r["watcher_id"] == f"w{i}":
                page = [s for p, s in mine if p == r["page"]]
                assert (r["page_cursor"], r["closed_reason"]) == (
                    key(max(page)), "max_events" if len(page) == 4 else "timeout")
    # Changes are unpacked for each watcher after the last exchange.
    pages.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate explode(seqs") < plan.index("Exchange")


def test_arithmetic_paging_matches_stepwise():
    rng = random.Random(21)

    def stepwise(copies, fill, page, size):
        pages, taken = [], []
        for c in copies:
            take = min(c, size - fill)
            pages.append(page)
            taken.append(take)
            fill += take
            if fill == size:
                page, fill = page + 1, 0
        return pages, taken, fill, page

    for _ in range(300):
        size = rng.randint(1, 9)
        copies = [1 if rng.random() < 0.8 else rng.randint(2, 12) for _ in range(rng.randint(0, 60))]
        fill, page = rng.randint(0, size - 1), rng.randint(0, 3)
        got = watch._simulate(list(range(len(copies))), copies, fill, page, size)
        assert got == stepwise(copies, fill, page, size)
