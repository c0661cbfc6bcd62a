"""Exact duplicate removal with keyed streaming state that never expires.

Documents are landed in a log. A stream reads each landed file once and keeps,
per digest of the normalised text, the smallest document id, the place of that
document in the log and the number of copies. The state lives in RocksDB on the
executors' disks and is saved with the stream's checkpoint, so it may outgrow
memory, survives lost executors, and a copy is found however late it arrives.
A digest that is hit more than once is only believed after a comparison of the
full texts.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import WORD_GAP
from tessera.session import materialize, read_table, run_dir

_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each state partition would otherwise reserve several megabytes of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # All state partitions of an executor share this memory; without a limit, each would have its own.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WORD_GAP, " ")


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


@contextmanager
def _rocksdb(spark: SparkSession):
    before = {name: spark.conf.get(name, None) for name in _STATE_CONF}
    for name, value in _STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class DocumentLog:
    """A folder of landed documents and the state of the stream that looks for copies among them.

    Reopening the same folder continues where the last ``update`` ended. ``digest``
    turns a normalised text into the state's key.
    """

    def __init__(self, spark: SparkSession, folder: str, digest=sha256):
        self.spark, self.folder, self.digest = spark, folder, digest

    def land(self, docs: DataFrame) -> None:
        """Append documents (doc_id, text and any other columns, kept as they are)."""
        text = normalised(F.col("text"))
        docs.select(self.digest(text).alias("digest"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).write.mode(
            "append"
        ).parquet(f"{self.folder}/log")

    def update(self) -> None:
        """Take the files landed since the last call into the state."""
        log = f"{self.folder}/log"
        landed = self.spark.readStream.schema(self.spark.read.parquet(log).schema).parquet(log)
        seen = landed.select("digest", F.struct(F.col("doc.doc_id").alias("doc_id"), *_place()).alias("kept"))
        state = seen.groupBy("digest").agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("copies"))
        with _rocksdb(self.spark):
            # The state itself is the result: nothing needs to be written beside it.
            query = state.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{self.folder}/state")
            query.trigger(availableNow=True).start().awaitTermination()

    def state(self) -> DataFrame:
        """Per digest: the kept document's id and place in the log, and the number of copies."""
        stored = self.spark.read.format("statestore").load(f"{self.folder}/state")
        return stored.select(
            F.col("key.digest").alias("digest"), F.col("value.min").alias("kept"), F.col("value.count").alias("copies")
        )

    def documents(self) -> DataFrame:
        """The landed rows with their place in the log."""
        return self.spark.read.parquet(f"{self.folder}/log").select("digest", "doc", F.struct(*_place()).alias("place"))

    def verdicts(self) -> DataFrame:
        """Per landed row: doc_id, place, digest, keep_id, group_size and kept.

        Copies of a text differ from it in no byte after normalisation. The
        kept one has the smallest doc_id (a null id sorts first); between equal
        ids it is the row that comes first in the log.
        """
        state = materialize(self.state(), run_dir(self.spark, "state"))
        rows = self.documents()
        repeated = state.where("copies > 1").select(F.col("digest").alias("hit"))
        # Full texts are compared on hits only. They are grouped by a key that the join was not dealt out by, so that
        # Spark can split a digest with very many copies and combines them on each task before they move again.
        hits = rows.join(repeated, F.col("digest") == F.col("hit")).select(
            F.concat(F.lit("="), "digest").alias("key"), normalised(F.col("doc.text")).alias("text")
        )
        differing = materialize(
            hits.groupBy("key").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b").select(
                F.substring("key", 2, 1 << 30).alias("mixed")
            ),
            run_dir(self.spark, "collisions"),
        )
        placed = rows.select("digest", F.col("doc.doc_id").alias("doc_id"), "place")
        state = state.withColumnRenamed("digest", "_digest")
        told = placed.join(state, F.col("digest") == F.col("_digest")).join(differing, F.col("digest") == F.col("mixed"), "left_anti")
        alone = rows.join(differing, F.col("digest") == F.col("mixed"), "left_semi").select(
            "digest", F.col("doc.doc_id").alias("doc_id"), "place", normalised(F.col("doc.text")).alias("text")
        )
        by_text = alone.groupBy(F.col("text").alias("_text")).agg(
            F.min(F.struct("doc_id", "place.file_name", "place.row_index")).alias("kept"), F.count(F.lit(1)).alias("copies")
        )
        columns = [
            "doc_id", "place", "digest", F.col("kept.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
            ((F.col("place.file_name") == F.col("kept.file_name")) & (F.col("place.row_index") == F.col("kept.row_index"))).alias("kept"),
        ]
        return told.select(*columns).unionByName(alone.join(by_text, F.col("text") == F.col("_text")).select(*columns))


def _place() -> list[Column]:
    return [F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.row_index").alias("row_index")]


def log_documents(docs: DataFrame, folder: str | None = None) -> DocumentLog:
    """Land ``docs`` in a new log below the session's shared folder (or in ``folder``) and update its state."""
    log = DocumentLog(docs.sparkSession, folder or run_dir(docs.sparkSession, "documents"))
    log.land(docs)
    log.update()
    return log


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row of every text, in the same columns."""
    log = log_documents(docs)
    dropped = materialize(log.verdicts().where("NOT kept").select(F.col("place").alias("_place")), run_dir(docs.sparkSession, "copies"))
    return log.documents().join(dropped, F.col("place") == F.col("_place"), "left_anti").select("doc.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of ``folder``: which row stays of all rows with its text, and how many there are."""
    verdicts = log_documents(read_table(spark, folder, "documents").select("doc_id", "text")).verdicts()
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
