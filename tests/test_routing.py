"""Routing rows by weekday and value, handing on one value, and merging branches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.routing import merge_branches, route, split_routes, weekday_route, with_scalar
from tessera.plans.routing import value_route


def test_weekday_routes(spark):
    days = [dt.datetime(2024, 1, d, 23, 59) for d in range(1, 8)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    got = [r[0] for r in df.select(weekday_route("ts")).collect()]
    assert got == [f"task_for_{d}" for d in ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]] + [None]


def test_value_routes(spark):
    df = spark.createDataFrame([(42,), (41,), (None,)], "pushed_value int")
    assert [r[0] for r in df.select(value_route()).collect()] == ["t2", "t3", "t3"]


def test_route_without_conditions_is_default(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert df.select(route([], "only")).first()[0] == "only"


def test_scalar_handoff_one_zero_two(spark):
    runs = spark.createDataFrame([(1,), (2,)], "run_id bigint")
    one = spark.createDataFrame([(7,)], "v int")
    zero = spark.createDataFrame([], "v int")
    two = spark.createDataFrame([(7,), (8,)], "v int")
    assert [r.h for r in with_scalar(runs, "h", one).collect()] == [7, 7]
    assert [r.h for r in with_scalar(runs, "h", zero).collect()] == [None, None]
    with pytest.raises(Exception):
        with_scalar(runs, "h", two).collect()


def test_merge_branches(spark):
    df = spark.createDataFrame([(1, 42), (2, 5), (3, None), (3, None)], "id int, v int")
    parts = split_routes(df.withColumn("r", value_route("v")), "r", ["t2", "t3"])
    merged = merge_branches(list(parts.values()))
    assert sorted(merged.drop("r").collect(), key=str) == sorted(df.collect(), key=str)
    empty = df.where(F.lit(False))
    assert merge_branches([empty, parts["t2"]]).count() == 1
    with pytest.raises(ValueError):
        merge_branches([])


def test_routed_runs_read_per_route_with_partition_pruning(spark, scratch):
    import contextlib
    import io

    from tessera.plans.routing import write_by_route

    runs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 2)), (3, None)], "run_id bigint, logical_date timestamp_ntz"
    ).withColumn("route", weekday_route("logical_date"))
    write_by_route(runs, scratch)
    monday = spark.read.parquet(scratch).where(F.col("route") == "task_for_monday")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        monday.explain()
    assert "PartitionFilters: [isnotnull(route" in buf.getvalue()
    assert [r.run_id for r in monday.collect()] == [1]
    assert [r.run_id for r in spark.read.parquet(scratch).where(F.col("route").isNull()).collect()] == [3]
