"""Physical plans: scans read only what a job uses, aggregation combines before shuffles,
and Python runs only in the jobs that handle raw bytes."""

import contextlib
import io
import os

import pytest

from tessera.plans import landing, qa, routing, users

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_answer_counts_scan_only_keys_and_combine_early(spark, folder):
    text = plan_text(qa.answer_counts(spark, folder))
    assert "ReadSchema: struct<Id:bigint>" in text
    assert "ReadSchema: struct<ParentId:bigint>" in text
    assert text.count("partial_count") == 2
    assert "PushedFilters: [IsNotNull(ParentId)]" in text


def test_outer_join_is_inner_plus_anti(spark, folder):
    text = plan_text(qa.question_answer_join(spark, folder))
    assert "Inner" in text and "LeftAnti" in text and "LeftOuter" not in text


@pytest.mark.parametrize(
    "job",
    [qa.answer_counts, qa.question_answer_join, qa.orphan_answers, qa.date_parse_failures,
     users.flatten_user_payloads, users.user_key_check, routing.route_runs_by_weekday, landing.pending_inputs],
)
def test_no_python_in_relational_jobs(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


def test_routing_needs_no_shuffle(spark, folder):
    assert "Exchange" not in plan_text(routing.route_runs_by_weekday(spark, folder))


def test_date_failures_scan_each_table_once(spark, folder):
    text = plan_text(qa.date_parse_failures(spark, folder))
    assert text.count("questions.parquet") == 1 and text.count("answers.parquet") == 1


def test_payload_records_parsed_once_and_filtered_after(spark, folder):
    job = users.flatten_user_payloads(spark, folder)
    assert job._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    text = plan_text(job)
    assert text.index("Filter") < text.index("Generate")
