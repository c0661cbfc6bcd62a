"""Incremental jobs over a folder of tables, each table read as a stream of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.schemas import ANSWERS_RAW, DAG_RUNS, USER_PAYLOADS
from tessera.session import read_table, run_dir, table_path
from tessera.streaming.answers import count_new_answers, current_answer_counts
from tessera.streaming.ingest import ingest_new_responses, loaded_users
from tessera.streaming.routing import route_new_runs


def _landing(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where the files of a table land, and the file name to wait for when the table is one file.

    A table that Spark wrote is a folder of part files and is streamed itself;
    a single file can only be streamed by name from the folder it lies in.
    """
    path = table_path(folder, name)
    file_name = path.rsplit("/", 1)[1]
    single = any(f.rsplit("/", 1)[1] == file_name for f in spark.read.parquet(path).inputFiles()[:1])
    return (folder, file_name) if single else (path, None)


def streaming_weekday_routing(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Route the runs of ``dag_runs`` incrementally into one folder per weekday route."""
    work = work or run_dir(spark, "run-routing")
    source, pattern = _landing(spark, folder, "dag_runs")
    route_new_runs(
        spark, source, f"{work}/routes", f"{work}/checkpoint", pattern=pattern, schema=DAG_RUNS
    )
    return spark.read.parquet(f"{work}/routes").select("run_id", "route")


def incremental_user_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Flatten the landed responses of ``user_payloads`` incrementally, each response once."""
    work = work or run_dir(spark, "user-increments")
    source, pattern = _landing(spark, folder, "user_payloads")
    ingest_new_responses(
        spark, source, f"{work}/users", f"{work}/checkpoint",
        pattern=pattern, schema=USER_PAYLOADS,
    )
    return loaded_users(spark, f"{work}/users")


def streaming_answers_per_question(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Fold ``answers`` into running counts incrementally and read them against the questions."""
    work = work or run_dir(spark, "answer-increments")
    source, pattern = _landing(spark, folder, "answers")
    count_new_answers(
        spark, source, f"{work}/counts", f"{work}/checkpoint", pattern=pattern, schema=ANSWERS_RAW
    )
    return current_answer_counts(spark, f"{work}/counts", read_table(spark, folder, "questions"))


# Reference SQL (DuckDB): after every landed row is consumed, the incremental
# results equal the batch ones.
STREAMING_WEEKDAY_ROUTING_SQL = "SELECT run_id, 'task_for_' || lower(dayname(logical_date)) AS route FROM dag_runs"

STREAMING_ANSWERS_PER_QUESTION_SQL = """
SELECT q.Id, CAST(count(a.ParentId) AS BIGINT) AS number_of_answers
FROM questions q LEFT JOIN answers a ON q.Id = a.ParentId
GROUP BY q.Id
"""

INCREMENTAL_USER_INGEST_SQL = """
WITH dist AS (SELECT DISTINCT response_id, body FROM user_payloads)
SELECT response_id,
  json_extract_string(body, '$.results[0].name.first') AS firstname,
  json_extract_string(body, '$.results[0].name.last') AS lastname,
  json_extract_string(body, '$.results[0].location.country') AS country,
  json_extract_string(body, '$.results[0].login.username') AS username,
  json_extract_string(body, '$.results[0].login.password') AS password,
  json_extract_string(body, '$.results[0].email') AS email
FROM dist WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
"""
