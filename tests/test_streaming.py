"""Incremental runs: land files between runs, rerun, and check every row is counted once.

Payload bodies and emails are made up for the test.
"""

import datetime as dt
import json
import os

from tessera.streaming.answers import count_new_answers, current_answer_counts
from tessera.streaming.common import state_on_disk
from tessera.streaming.ingest import ingest_new_responses, loaded_users
from tessera.streaming.routing import route_new_runs

PAYLOADS = "response_id bigint, endpoint string, status int, requested_at timestamp_ntz, landed_at timestamp_ntz, body string"


def _body(email):
    return json.dumps({"results": [{"name": {"first": "A", "last": "B"}, "location": {"country": "C"},
                                    "login": {"username": "u", "password": "p"}, "email": email}]})


def _payload(i, day, body):
    t = dt.datetime(2024, 1, day, 12)
    return (i, "/api/", 200, t, t, body)


def test_user_ingest_each_response_once_across_runs(spark, scratch):
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/users", f"{scratch}/ckpt"
    first = [_payload(1, 1, _body("a@example.com")), _payload(1, 1, _body("a@example.com")), _payload(2, 1, "{trunc")]
    spark.createDataFrame(first, PAYLOADS).coalesce(1).write.mode("append").parquet(src)
    ingest_new_responses(spark, src, sink, ckpt)
    assert sorted(r.response_id for r in loaded_users(spark, sink).collect()) == [1]
    later = [_payload(3, 5, _body("b@example.com")), _payload(4, 5, json.dumps({"results": []}))]
    spark.createDataFrame(later, PAYLOADS).coalesce(1).write.mode("append").parquet(src)
    ingest_new_responses(spark, src, sink, ckpt)
    ingest_new_responses(spark, src, sink, ckpt)
    rows = {r.response_id: r.email for r in loaded_users(spark, sink).collect()}
    assert rows == {1: "a@example.com", 3: "b@example.com", 4: None}
    assert loaded_users(spark, sink).count() == 3
    assert loaded_users(spark, sink).columns == ["response_id", "firstname", "lastname", "country", "username", "password", "email"]


def test_user_ingest_keeps_out_of_order_and_skips_late_copies(spark, scratch):
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/users", f"{scratch}/ckpt"
    spark.createDataFrame([_payload(1, 20, _body("a@example.com"))], PAYLOADS).coalesce(1).write.mode("append").parquet(src)
    ingest_new_responses(spark, src, sink, ckpt)
    older = [_payload(2, 1, _body("old@example.com")), _payload(1, 20, _body("a@example.com"))]
    spark.createDataFrame(older, PAYLOADS).coalesce(1).write.mode("append").parquet(src)
    ingest_new_responses(spark, src, sink, ckpt)
    rows = sorted((r.response_id, r.email) for r in loaded_users(spark, sink).collect())
    assert rows == [(1, "a@example.com"), (2, "old@example.com")]


def test_response_that_was_cut_off_is_loaded_when_it_lands_whole(spark, scratch):
    """Also when a batch is replayed after it was written but not yet recorded as done."""
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/users", f"{scratch}/ckpt"
    for rows in ([_payload(1, 1, "{cut"), _payload(2, 1, _body("b@example.com"))], [_payload(1, 2, _body("a@example.com")), _payload(2, 2, _body("b@example.com"))]):
        spark.createDataFrame(rows, PAYLOADS).coalesce(1).write.mode("append").parquet(src)
        ingest_new_responses(spark, src, sink, ckpt)
    expected = [(1, "a@example.com"), (2, "b@example.com")]
    assert sorted((r.response_id, r.email) for r in loaded_users(spark, sink).collect()) == expected
    for name in ("1", ".1.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    ingest_new_responses(spark, src, sink, ckpt)
    assert sorted((r.response_id, r.email) for r in loaded_users(spark, sink).collect()) == expected


def test_session_settings_are_left_as_they_were(spark, scratch):
    name = "spark.sql.streaming.stateStore.providerClass"
    with state_on_disk(spark):
        assert spark.conf.get(name).endswith("RocksDBStateStoreProvider")
    assert spark.conf.get(name, None) is None


def test_answer_counts_survive_restarts(spark, scratch):
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/ckpt"
    schema = "Id bigint, ParentId bigint"
    questions = spark.createDataFrame([(1,), (2,), (2,), (3,)], "Id bigint")
    spark.createDataFrame([(10, 1), (11, 1), (12, None), (13, 99)], schema).coalesce(1).write.mode("append").parquet(src)
    count_new_answers(spark, src, sink, ckpt)
    spark.createDataFrame([(14, 1), (15, 2), (15, 2)], schema).coalesce(1).write.mode("append").parquet(src)
    count_new_answers(spark, src, sink, ckpt)
    count_new_answers(spark, src, sink, ckpt)
    got = {r.Id: r.number_of_answers for r in current_answer_counts(spark, sink, questions).collect()}
    assert got == {1: 3, 2: 4, 3: 0}


def test_run_routing_writes_each_run_once_by_route(spark, scratch):
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/routes", f"{scratch}/ckpt"
    schema = "run_id bigint, logical_date timestamp_ntz"
    spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, None)], schema).coalesce(1).write.mode("append").parquet(src)
    route_new_runs(spark, src, sink, ckpt)
    spark.createDataFrame([(3, dt.datetime(2021, 1, 3, 23, 0))], schema).coalesce(1).write.mode("append").parquet(src)
    route_new_runs(spark, src, sink, ckpt)
    route_new_runs(spark, src, sink, ckpt)
    got = {r.run_id: r.route for r in spark.read.parquet(sink).collect()}
    assert got == {1: "task_for_monday", 2: None, 3: "task_for_sunday"}


def test_continuous_mode_runs_until_stopped(spark, scratch):
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/routes", f"{scratch}/ckpt"
    schema = "run_id bigint, logical_date timestamp_ntz"
    spark.createDataFrame([(1, dt.datetime(2024, 1, 2))], schema).coalesce(1).write.mode("append").parquet(src)
    query = route_new_runs(spark, src, sink, ckpt, every="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame([(2, dt.datetime(2024, 1, 6))], schema).coalesce(1).write.mode("append").parquet(src)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.run_id: r.route for r in spark.read.parquet(sink).collect()}
    assert got == {1: "task_for_tuesday", 2: "task_for_saturday"}



def test_first_run_before_anything_landed(spark, scratch):
    from tessera.schemas import DAG_RUNS

    src, sink, ckpt = f"{scratch}/src", f"{scratch}/routes", f"{scratch}/ckpt"
    import os

    os.makedirs(src)
    route_new_runs(spark, src, sink, ckpt, schema=DAG_RUNS)
    spark.createDataFrame([(1, "branch_dag", "manual", dt.datetime(2024, 1, 3), "success", 42)], DAG_RUNS).write.mode("append").parquet(src)
    route_new_runs(spark, src, sink, ckpt, schema=DAG_RUNS)
    assert {r.run_id: r.route for r in spark.read.parquet(sink).collect()} == {1: "task_for_wednesday"}


def test_consolidated_counts_match_and_later_batches_still_count(spark, scratch):
    from tessera.streaming.answers import consolidate_counts

    src, sink, ckpt = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/ckpt"
    schema = "Id bigint, ParentId bigint"
    questions = spark.createDataFrame([(1,), (2,), (3,)], "Id bigint")
    for rows in ([(10, 1), (11, 2)], [(12, 1)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        count_new_answers(spark, src, sink, ckpt)
    before = {r.Id: r.number_of_answers for r in current_answer_counts(spark, sink, questions).collect()}
    assert consolidate_counts(spark, sink) == 1
    assert consolidate_counts(spark, sink) == 1
    assert {r.Id: r.number_of_answers for r in current_answer_counts(spark, sink, questions).collect()} == before
    spark.createDataFrame([(13, 3), (14, 1)], schema).coalesce(1).write.mode("append").parquet(src)
    count_new_answers(spark, src, sink, ckpt)
    after = {r.Id: r.number_of_answers for r in current_answer_counts(spark, sink, questions).collect()}
    assert after == {1: 3, 2: 1, 3: 1}


def test_incremental_jobs_read_tables_stored_as_folders(spark, sf, scratch):
    from tessera.plans import incremental

    for name in ("dag_runs", "user_payloads", "answers", "questions"):
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (incremental.streaming_weekday_routing, incremental.incremental_user_ingest, incremental.streaming_answers_per_question):
        assert sorted(job(spark, scratch).collect(), key=str) == sorted(job(spark, sf).collect(), key=str)
