"""Shared pieces of the incremental jobs: file sources and one-shot runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def file_stream(
    spark: SparkSession,
    source: str,
    pattern: str | None = None,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing in folder ``source`` (optionally only names matching ``pattern``).

    Without ``schema`` it is read once from the files already there. Files
    are taken oldest first, so rows arrive in landing order.
    """
    options = {"pathGlobFilter": pattern} if pattern else {}
    if schema is None:
        schema = spark.read.options(**options).parquet(source).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # The state partitions of an executor share this memory; otherwise each has its own, however many there are.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Reserving log space for each state partition would take megabytes of disk for a few keys.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their keys in RocksDB, so state may outgrow the executors' memory.

    Settings that the session already has win. A stream with a checkpoint goes
    on with the kind of state it began with.
    """
    missing = [name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, _STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def run_available(
    writer: DataStreamWriter, checkpoint: str, path: str | None = None, every: str | None = None
) -> StreamingQuery | None:
    """Process what landed since the checkpointed position.

    Without ``every`` the run takes everything available now and stops (the
    scheduled mode). With ``every`` (for example ``"1 minute"``) the query
    keeps running, starting a micro-batch at that interval, and its handle is
    returned so the caller can stop it.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every is not None:
        return writer.trigger(processingTime=every).start(path)
    query = writer.trigger(availableNow=True).start(path)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError("incremental run failed") from error
    return None


def ingest_new(
    spark: SparkSession,
    source: str,
    transform: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    pattern: str | None = None,
    schema: T.StructType | None = None,
    partition_by: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Load what landed in ``source`` since the last run: ``transform`` it and append to the Parquet table ``sink``.

    The file sink records each micro-batch in its own log, so readers of
    ``sink`` see every row exactly once, also after a failed run is resumed
    from ``checkpoint``. ``transform`` may be any streaming-safe DataFrame
    function (projections, filters, watermarked de-duplication, ...).
    """
    rows = transform(file_stream(spark, source, pattern, schema, max_files_per_trigger))
    writer = rows.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer, checkpoint, sink, every)
