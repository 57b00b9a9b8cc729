"""Drain passes against the published end states, validation limits, retry
behaviour and settlement ledgers, with a stand-in sender that never sleeps."""

import datetime as dt
import tempfile
import time

import pytest

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
OUTBOX = ("id string, destination string, event_type string, payload string, "
          "inserted_at timestamp, forwarded_at timestamp")
DEAD = "id string, source_id string, payload string, error string, failed_at timestamp"


def no_sleep(_):
    return None


def outbox(spark, rows):
    return spark.createDataFrame(
        [(i, d, e, p, T0 + dt.timedelta(seconds=n), None) for n, (i, d, e, p) in enumerate(rows)],
        OUTBOX)


GOOD = '{"n":1}'


class Row:
    event_type, payload = "e", GOOD

    def __init__(self, row_id, destination):
        self.id, self.destination = row_id, destination


def test_drain_reconcile_counts_latest_outcomes(spark):
    from ebbflow.operators.evaluation import drain_reconcile

    scenarios = spark.createDataFrame(
        [(1, "r", "timeout", 1, 1, 0, ["timeout"]), (2, "r", None, 0, 0, 0, ["timeout"]),
         (3, "s", "max_events", 0, 0, 0, ["max_events", "timeout"])],
        "scenario_id long, run_id string, closed_reason string, expected_forwarded int, "
        "expected_dead_lettered int, expected_failed int, expected_reasons array<string>")
    outcomes = spark.createDataFrame(
        [(1, 1, "a", "failed"), (2, 1, "a", "forwarded"), (3, 1, "b", "dead_lettered"), (4, 9, "a", "failed")],
        "outcome_id long, scenario_id long, source_id string, outcome string")
    rows = {r["scenario_id"]: r for r in drain_reconcile(scenarios, outcomes).collect()}
    assert [(rows[i]["forwarded"], rows[i]["dead_lettered"], rows[i]["failed"], rows[i]["correct"])
            for i in (1, 2, 3)] == [(1, 1, 0, True), (0, 0, 0, False), (0, 0, 0, True)]
    assert (rows[1]["run_rate"], rows[1]["run_pass"], rows[3]["run_pass"]) == (0.5, False, True)


class NotingSender:
    """A stand-in that appends every row it is asked to send to a file."""

    def __init__(self, path, dies_at=None):
        self.path, self.dies_at = path, dies_at

    def open(self):
        def send(message_id, channel, event, payload, attempt):
            if message_id == self.dies_at:
                raise SystemExit("the task is lost")
            with open(self.path, "a") as out:
                out.write(message_id + "\n")
            return True
        return send


def sent_ids(path):
    with open(path) as lines:
        return lines.read().split()
