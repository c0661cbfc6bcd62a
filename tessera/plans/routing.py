"""Routing jobs over scheduled runs: pick a branch per run by weekday or by a passed value.

Each run is one row of ``dag_runs``. The route depends only on the row, never
on the wall clock, so a rerun gives the same routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.routing import merge_branches as merge_all
from tessera.operators.routing import require_rows, route, split_routes, weekday_route, with_scalar
from tessera.session import read_table, run_dir

WEEKDAY_DAG = "branch_dag"
VALUE_DAG = "xcom_dag"
MATCH_VALUE = 42
MATCH_ROUTE, OTHER_ROUTE = "t2", "t3"


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dag_runs")


def value_route(value: str = "pushed_value"):
    """``t2`` when the value equals 42, otherwise ``t3`` (a missing value included)."""
    return route([(F.col(value) == F.lit(MATCH_VALUE), MATCH_ROUTE)], OTHER_ROUTE)


def route_runs_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's weekday route ``task_for_<weekday>`` from its logical date."""
    return _runs(spark, folder).select("run_id", weekday_route("logical_date").alias("route"))


def route_runs_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's route by the value its first task passed on."""
    return _runs(spark, folder).select("run_id", "pushed_value", value_route().alias("route"))


def write_by_route(df: DataFrame, path: str, route_col: str = "route", max_records_per_file: int = 5_000_000) -> None:
    """Write rows partitioned by route, so each route reads only its own folder.

    Rows are not shuffled by route first: there are only eight routes, and one
    of them may hold most runs, so every task writes its own file per route
    instead, capped at ``max_records_per_file`` rows.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(route_col).parquet(path)


def weekday_branch_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Runs of the weekday-branch job, routed by weekday and written grouped by route."""
    out = out or run_dir(spark, "weekday-routes")
    runs = _runs(spark, folder).where(F.col("dag_id") == WEEKDAY_DAG)
    routed = runs.select("run_id", "logical_date", weekday_route("logical_date").alias("route"))
    write_by_route(routed, out)
    return spark.read.parquet(out).select("run_id", "logical_date", "route")


def xcom_branch_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of the value-passing job, split into branches by value and joined again."""
    runs = _runs(spark, folder).where(F.col("dag_id") == VALUE_DAG).select("run_id", "pushed_value")
    routed = runs.withColumn("route", value_route())
    branches = split_routes(routed, "route", [MATCH_ROUTE, OTHER_ROUTE])
    return require_rows(merge_all(list(branches.values())), "the value branches")


def published_value(runs: DataFrame) -> DataFrame:
    """The value the latest value-passing run published: one row, null when there is none."""
    latest = runs.where(F.col("dag_id") == VALUE_DAG)
    return latest.agg(F.max_by("pushed_value", "run_id").alias("published"))


def scalar_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """Every value-passing run with the single value the latest such run published."""
    runs = _runs(spark, folder)
    consumers = runs.where(F.col("dag_id") == VALUE_DAG).select("run_id")
    return with_scalar(consumers, "handed_value", published_value(runs))


def merge_branches(spark: SparkSession, folder: str) -> DataFrame:
    """All runs, split by value into two branches and merged back by column name."""
    runs = _runs(spark, folder)
    branches = split_routes(runs.withColumn("_route", value_route()), "_route", [MATCH_ROUTE, OTHER_ROUTE])
    return merge_all([b.drop("_route") for b in branches.values()])


def uncovered_days(runs: DataFrame) -> DataFrame:
    """(dag_id, start_date, end_date, days): each stretch of days of a DAG without a successful run.

    ``runs`` are those that count (dag_id, logical_date, state), one due every
    day from the DAG's first to its last; runs without a date are ignored.
    Runs are reduced to days first, so a DAG's window holds one row per calendar day.
    """
    dated = runs.where("logical_date IS NOT NULL").withColumn("day", F.to_date("logical_date"))
    days = dated.groupBy("dag_id", "day").agg(F.coalesce(F.bool_or(F.col("state") == "success"), F.lit(False)).alias("covered"))
    dag = Window.partitionBy("dag_id")
    bounded = days.withColumns({"first": F.min("day").over(dag), "last": F.max("day").over(dag)})
    # A stretch lies between two covered days, or beside the first or the last one.
    covered = F.when(F.col("covered"), F.col("day"))
    marks = F.array_compact(
        F.array(covered, F.when(F.col("day") == F.col("first"), F.date_sub("day", 1)), F.when(F.col("day") == F.col("last"), F.date_add("day", 1)))
    )
    edges = bounded.select("dag_id", F.explode(marks).alias("day"))
    gaps = edges.withColumn("next", F.lead("day").over(dag.orderBy("day"))).where(F.datediff("next", "day") > 1)
    return gaps.select(
        "dag_id", F.date_add("day", 1).alias("start_date"), F.date_sub("next", 1).alias("end_date"), (F.datediff("next", "day") - 1).cast("long").alias("days")
    )


def backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The days each DAG still has to be run for, as ranges for a backfill; manual runs cover no due day."""
    return uncovered_days(_runs(spark, folder).where(F.col("run_type").isin("scheduled", "backfill")))


# Reference SQL (DuckDB) for the routing jobs.

_WEEKDAY_ROUTE_SQL = "'task_for_' || lower(dayname(logical_date))"
_VALUE_ROUTE_SQL = "CASE WHEN pushed_value = 42 THEN 't2' ELSE 't3' END"

ROUTE_RUNS_BY_WEEKDAY_SQL = f"SELECT run_id, {_WEEKDAY_ROUTE_SQL} AS route FROM dag_runs"

ROUTE_RUNS_BY_VALUE_SQL = f"SELECT run_id, pushed_value, {_VALUE_ROUTE_SQL} AS route FROM dag_runs"

WEEKDAY_BRANCH_RUNS_SQL = (
    f"SELECT run_id, logical_date, {_WEEKDAY_ROUTE_SQL} AS route FROM dag_runs WHERE dag_id = 'branch_dag'"
)

XCOM_BRANCH_RUNS_SQL = (
    f"SELECT run_id, pushed_value, {_VALUE_ROUTE_SQL} AS route FROM dag_runs WHERE dag_id = 'xcom_dag'"
)

SCALAR_HANDOFF_SQL = """
SELECT run_id, (SELECT arg_max(pushed_value, run_id) FROM dag_runs WHERE dag_id = 'xcom_dag') AS handed_value
FROM dag_runs WHERE dag_id = 'xcom_dag'
"""

MERGE_BRANCHES_SQL = "SELECT run_id, dag_id, run_type, logical_date, state, pushed_value FROM dag_runs"

BACKFILL_RANGES_SQL = """
WITH r AS (SELECT dag_id, CAST(logical_date AS DATE) AS day, state FROM dag_runs
           WHERE run_type IN ('scheduled', 'backfill') AND logical_date IS NOT NULL),
d AS (SELECT dag_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY dag_id),
u AS (SELECT dag_id, day, day - CAST(row_number() OVER (PARTITION BY dag_id ORDER BY day) AS INTEGER) AS stretch
      FROM d WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.dag_id = d.dag_id AND r.day = d.day AND state = 'success'))
SELECT dag_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS BIGINT) AS days FROM u GROUP BY dag_id, stretch
"""
