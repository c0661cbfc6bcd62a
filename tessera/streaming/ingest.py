"""Load newly landed user-API responses: parse, flatten and stage each response once.

The stream remembers the id of every response it has loaded, without expiry, so
one that lands again is never loaded twice, however late, and nothing is dropped
for arriving out of order. The ids lie in keyed state on disk: a micro-batch looks
up its own ids only, and its cost does not grow with the table. Batches are written
to their own ``batch_id=<n>`` folder, replaced if the batch is replayed after a
failure; the replay starts from the ids known before it and writes the same
responses again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.payloads import first_record, flatten_record, parse_payloads
from tessera.streaming.common import file_stream, run_available, state_on_disk

BATCH_COLUMN = "batch_id"


def flatten_responses(payloads: DataFrame) -> DataFrame:
    """``response_id`` and the six user columns of the first record, once per response with a JSON object.

    A response that could not be read is not remembered, so it is loaded if it lands again whole.
    """
    parsed = parse_payloads(payloads.select("response_id", "body"), "body").where("is_json")
    return parsed.select("response_id", *flatten_record(first_record("records"))).dropDuplicates(["response_id"])


def ingest_new_responses(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    schema: T.StructType | None = None,
) -> StreamingQuery | None:
    """Flatten the responses that landed since the last run and add them to the Parquet table ``sink``."""
    payloads = file_stream(spark, source, pattern, schema, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")

    writer = flatten_responses(payloads).writeStream.foreachBatch(load)
    with state_on_disk(spark):
        return run_available(writer, checkpoint, every=every)


def loaded_users(spark: SparkSession, sink: str) -> DataFrame:
    """Everything loaded so far: one row per response, without the batch folder column."""
    return spark.read.parquet(sink).drop(BATCH_COLUMN)
