"""Bounded samples of labelled documents to train small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, label: str, rows_per_label: int, longest: int = 200_000) -> list[Row]:
    """Up to ``rows_per_label`` different texts of every label, as rows (text, ``label``), picked by a hash of the text.

    Rows without a label or text, and texts of more than ``longest``
    characters, are left out, so the sample fits the driver. The same table
    always gives the same sample, whatever its partitions.
    """
    usable = docs.where(F.col(label).isNotNull() & (F.length("text") <= longest)).select("text", label)
    # Copies share a hash, so they are picked together; they count once, or one text could fill a label's sample.
    counts = usable.groupBy(F.col(label).alias("_label")).agg(F.count_distinct(F.xxhash64("text")).alias("_n"))
    pick = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    # Thinning to a little more than is needed leaves few rows to sort, also for a label with a third of all rows.
    # The counts have one row per label, so they are broadcast and no text moves for them.
    thinned = usable.withColumn("_pick", pick).join(F.broadcast(counts), F.col(label) == F.col("_label"))
    thinned = thinned.where(F.col("_pick") * F.col("_n") <= 1.5 * rows_per_label + 20).distinct()
    turn = F.row_number().over(Window.partitionBy(label).orderBy("_pick", "text"))
    return thinned.withColumn("_turn", turn).where(F.col("_turn") <= rows_per_label).orderBy("_pick", label).select("text", label).collect()


def sampled_ids(labels: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """Up to ``rows_per_label`` rows (doc_id, ``label``) of every label, picked by a hash of the id.

    Labels kept apart from their documents are sampled first, so that only
    this small table has to meet the texts.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    counts = known.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_n"))
    pick = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    thinned = known.withColumn("_pick", pick).join(F.broadcast(counts), F.col(label) == F.col("_label"))
    thinned = thinned.where(F.col("_pick") * F.col("_n") <= 1.5 * rows_per_label + 20)
    turn = F.row_number().over(Window.partitionBy(label).orderBy("_pick", "doc_id"))
    return thinned.withColumn("_turn", turn).where(F.col("_turn") <= rows_per_label).select("doc_id", label)
