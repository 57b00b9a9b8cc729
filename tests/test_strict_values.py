"""JSON texts read strictly and their numbers kept; late and unanswered rows.
All rows are made up for the tests, broken texts included."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ebbflow.functions.json_values import compact_value_text
from ebbflow.operators import changes
from ebbflow.operators.evaluation import outcome_metrics, score_routings
from ebbflow.plans import evaluation
from ebbflow.sources.files import corpus_load
from ebbflow.sources.tables import schema_of


def test_large_ids_differ_in_their_last_digit(spark):
    near, exact = 9007199254740992, 9007199254740993
    images = spark.createDataFrame(
        [(1, "UPDATE", "t", "k", f'{{"n":{exact}}}', f'{{"n":{near}}}'), (2, "UPDATE", "t", "k", '{"n":1.0}', '{"n":1}'),
         (3, "UPDATE", "t", "k", f'{{"n":{10 ** 30 + 1}}}', f'{{"n":{10 ** 30}}}')],
        "change_seq long, event_type string, table_name string, row_key string, new_row string, old_row string")

    def found(rows):
        return sorted(r["change_seq"] for r in rows.collect())

    assert found(changes.filter_equality(images, "n", "eq", near)) == []
    assert found(changes.filter_equality(images, "n", "eq", exact)) == [1]
    assert found(changes.filter_range(images, "n", "gt", near)) == [1, 3]
    assert found(changes.filter_in(images, "n", [near, 1, 10 ** 30 + 1])) == [2, 3]
    assert found(changes.filter_transitions(images, "n")) == [1, 3]


def test_saved_outcomes_add_up_to_the_report(spark):
    root = tempfile.mkdtemp(prefix="report-")
    spark.createDataFrame([(n, "x", "a", "m", f"s-v{n}", True, 5.0, True, None, "general", None) for n in range(4)],
                          schema_of("triage_trials")).write.parquet(f"{root}/triage_trials.parquet")
    row = evaluation.run_report(spark, root, f"{root}/report").first()
    saved = spark.read.parquet(f"{root}/report/outcomes")
    assert row["correct_rate"] == saved.where("correct").count() / saved.count() == 1.0


def test_numbers_keep_their_characters(spark):
    images = {'{"k": 1.50}': "1.50", '{"k": 1e3}': "1e3", '{"k": 12345678901234567890.125}': "12345678901234567890.125",
              '{"k": {"a": [1.0, "1.0", 2]}}': '{"a":[1.0,"1.0",2]}', '{"k": 7}': "7", '{"k": "2.50"}': '"2.50"',
              '{"j": 1.5}': None}
    rows = spark.createDataFrame([(t,) for t in images], "t string").select(
        "t", compact_value_text(F.col("t"), "k").alias("v")).collect()
    assert {r["t"]: r["v"] for r in rows} == images


def test_action_without_text_is_general_in_metrics(spark):
    trials = spark.createDataFrame(
        [(1, "x", "a", "f", True, 5.0, True, None, "general"), (2, "x", "a", "g", True, 5.0, True, "urgent", "billing")],
        "trial_id long, experiment_id string, arm string, fixture_id string, observed boolean, latency_ms double, "
        "action_taken boolean, response_text string, expected_routing string")
    assert {r["trial_id"]: r["chosen"] for r in score_routings(trials).collect()} == {1: None, 2: "urgent"}
    assert outcome_metrics(trials).first()["correct_rate"] == 0.5


def test_corpus_files_over_many_lines(spark):
    root = tempfile.mkdtemp(prefix="corpus-")
    files = {"one.json": '{\n "id": "a",\n "ticket": {"subject": "s", "body": null},\n "body": "b",\n "expected_routing": "x"\n}',
             "flat.json": '{"id": "c", "subject": "t", "body": "u"}', "cut.json": '{"id": "d", "ticket": {"subj'}
    for name, text in files.items():
        with open(os.path.join(root, name), "w") as out:
            out.write(text)
    rows = sorted(tuple(r) for r in corpus_load(spark, root, "labelled").collect())
    assert rows == [("a", "s", "b", "x"), ("c", "t", "u", None)]
