"""Running numbers and sums over sorted rows, however many rows share a key.

A plain window puts every row of a key (or, without a key, every row of the
table) into one task, and adaptive execution cannot split it. Here the rows
are range partitioned on their order and stored once with the number of
their partition. Each partition then works on its own rows, and a small
table with one row per partition (and key) carries the sums of the earlier
partitions. Storing the rows first matters: range bounds are sampled, so a
second shuffle of the same rows could put them into other partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize, run_dir


def _stored_in_ranges(df: DataFrame, order_by: Sequence[str | Column], partitions: int | None) -> DataFrame:
    """``df`` range partitioned on ``order_by`` and stored, with the partition number in ``_part``."""
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    return materialize(ranged.withColumn("_part", F.spark_partition_id()), run_dir(df.sparkSession, "ranges"))


def running_totals(
    df: DataFrame, order_by: Sequence[str], totals: Mapping[str, Column], partitions: int | None = None
) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its whole-number column over all earlier rows.

    The first row gets 0, and null measures count as 0. ``order_by`` must
    order the table's rows completely, or rows that tie share their numbers
    out in any order.
    """
    measures = {f"_of_{name}": F.coalesce(measure, F.lit(0)).cast("long") for name, measure in totals.items()}
    stored = _stored_in_ranges(df.withColumns(measures), order_by, partitions)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored.groupBy("_part").agg(*(F.sum(m).alias(m) for m in measures))
    offsets = sums.select("_part", *(F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"{m}_before") for m in measures))
    local = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    # The offsets hold one row per shuffle partition, whatever the size of the table.
    joined = stored.withColumns({m: F.coalesce(F.sum(m).over(local), F.lit(0)) for m in measures}).join(
        F.broadcast(offsets), "_part"
    )
    out = joined.withColumns({name: F.col(f"_of_{name}") + F.col(f"_of_{name}_before") for name in totals})
    return out.drop("_part", *measures, *(f"{m}_before" for m in measures))


def running_position(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    flag: Column | None = None,
    position: str = "position",
    seen: str = "seen",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based order of the row within its key) and, with ``flag``, ``seen``
    (whether ``flag`` held for this row or any earlier row of its key).

    ``order_by`` must order the rows of a key completely (add a unique column
    to break ties), so the result does not depend on partitioning.
    """
    flag = F.lit(False) if flag is None else flag
    flagged = df.withColumn("_flag", F.coalesce(flag, F.lit(False)).cast("int"))
    spread = _stored_in_ranges(flagged, [key, *order_by], partitions)
    pieces = spread.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_rows"), F.max("_flag").alias("_any"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col("_part").alias("_opart"),
        F.col(key).alias("_okey"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.coalesce(F.max("_any").over(before), F.lit(0)).alias("_earlier"),
    )
    local = Window.partitionBy("_part", key).orderBy(*order_by)
    numbered = spread.withColumns(
        {
            "_local": F.row_number().over(local),
            "_local_seen": F.max("_flag").over(local.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    # Null-safe on the key, so rows without a key are numbered as one group too.
    on = (F.col("_part") == F.col("_opart")) & F.col(key).eqNullSafe(F.col("_okey"))
    out = numbered.join(offsets, on).withColumns(
        {
            position: (F.col("_offset") + F.col("_local")).cast("int"),
            seen: F.greatest("_earlier", "_local_seen") == 1,
        }
    )
    return out.drop("_opart", "_okey", "_flag", "_part", "_local", "_local_seen", "_offset", "_earlier")
