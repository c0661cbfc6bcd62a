"""Keep answer counts per question current as answers arrive.

The stream keeps one running count per ``ParentId`` in the state store and
emits, per micro-batch, the counts that changed. Each batch is written to its
own ``batch_id=<n>`` folder, replaced if the batch is replayed after a
failure, so the sink is exact without transactions. The current count of a
key is the one from its latest batch; ``consolidate_counts`` snapshots them
so that reads do not grow with the number of batches. Questions are the static side: they are
joined when counts are read, so a growing question table is never
re-shuffled for every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from tessera.sinks.tables import table_exists
from tessera.streaming.common import file_stream, run_available, state_on_disk


def count_new_answers(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    schema: T.StructType | None = None,
) -> StreamingQuery | None:
    """Fold the answers that landed since the last run into the running counts at ``sink``."""
    answers = file_stream(spark, source, pattern, schema, max_files_per_trigger)
    counts = answers.where(F.col("ParentId").isNotNull()).groupBy("ParentId").agg(F.count(F.lit(1)).alias("answers"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    with state_on_disk(spark):
        return run_available(writer, checkpoint, every=every)


def _snapshots(sink: str) -> str:
    return f"{sink}_snapshots"


def _latest_snapshot(spark: SparkSession, sink: str) -> int | None:
    """Batch id up to which the newest consolidated snapshot holds every count, if any."""
    if not table_exists(spark, _snapshots(sink)):
        return None
    return spark.read.parquet(_snapshots(sink)).agg(F.max("upto")).first()[0]


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``ParentId, answers``: the newest running count of every key seen so far.

    Reads the newest snapshot (if any) and only the batches after it.
    """
    empty = spark.createDataFrame([], "ParentId BIGINT, answers BIGINT, batch_id BIGINT")
    upto = _latest_snapshot(spark, sink)
    parts = []
    if upto is not None:
        snap = spark.read.parquet(_snapshots(sink)).where(F.col("upto") == upto)
        parts.append(snap.select("ParentId", "answers", F.col("upto").cast("bigint").alias("batch_id")))
    if table_exists(spark, sink):
        deltas = spark.read.parquet(sink)
        if upto is not None:
            deltas = deltas.where(F.col("batch_id") > upto)
        parts.append(deltas.select("ParentId", "answers", F.col("batch_id").cast("bigint")))
    batches = empty
    for part in parts:
        batches = batches.unionByName(part)
    return batches.groupBy("ParentId").agg(F.max_by("answers", "batch_id").alias("answers"))


def consolidate_counts(spark: SparkSession, sink: str) -> int | None:
    """Write the newest count of every key into a new snapshot folder; returns its batch id.

    Run it between incremental runs. Later reads start from this snapshot
    and skip the batch folders before it, so reading stops growing with the
    number of micro-batches. Nothing is overwritten or removed.
    """
    if not table_exists(spark, sink):
        return None
    upto = spark.read.parquet(sink).agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _latest_snapshot(spark, sink):
        return upto
    latest_counts(spark, sink).write.mode("overwrite").parquet(f"{_snapshots(sink)}/upto={upto}")
    return upto


def current_answer_counts(spark: SparkSession, sink: str, questions: DataFrame, name: str = "number_of_answers") -> DataFrame:
    """Answers per distinct question id times its question rows; 0 for unanswered questions."""
    k = questions.groupBy("Id").agg(F.count(F.lit(1)).alias("_k"))
    m = latest_counts(spark, sink)
    joined = k.join(m, k["Id"] == m["ParentId"], "left")
    return joined.select("Id", F.coalesce(F.col("_k") * F.col("answers"), F.lit(0).cast("bigint")).alias(name))
