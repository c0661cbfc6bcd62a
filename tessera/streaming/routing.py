"""Route run records to weekday routes as they arrive, one folder per route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.routing import weekday_route
from tessera.streaming.common import ingest_new


def route_runs(runs: DataFrame) -> DataFrame:
    """``run_id`` and its weekday route from ``logical_date``; stateless, so old runs route like new ones."""
    return runs.select("run_id", weekday_route("logical_date").alias("route"))


def route_new_runs(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    schema: T.StructType | None = None,
) -> StreamingQuery | None:
    """Route the run records that landed since the last run and append them under ``sink/route=...``.

    The file sink commits each micro-batch in its own log, so readers of
    ``sink`` see every run exactly once, also after a restart.
    """
    return ingest_new(
        spark, source, route_runs, sink, checkpoint, pattern,
        schema=schema, partition_by=["route"], max_files_per_trigger=max_files_per_trigger, every=every,
    )
