"""Data-quality checks: required columns, keys, repeated rows and unreadable dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import MISSING_MARKER, date_from_text
from tessera.session import materialize, run_dir


def null_columns(cols: Sequence[str]):
    """Array of the names of ``cols`` that are null in the row, in the given order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))


def check_not_null(df: DataFrame, cols: Sequence[str], name: str = "null_columns") -> DataFrame:
    """Add ``name``: the required columns that are null in each row (empty when none)."""
    return df.withColumn(name, null_columns(cols))


def check_key(
    df: DataFrame,
    key: str,
    existing: DataFrame | None = None,
    dup_name: str = "duplicate_in_batch",
    exists_name: str = "exists_in_target",
) -> DataFrame:
    """Flag rows whose non-null ``key`` repeats in ``df`` or is already in ``existing``.

    Comparison is exact (case-sensitive). Rows with a null key get false for
    both and are kept out of the shuffles, so many null keys cannot pile up
    in one task. Keys are counted and looked up once each, and those with a
    flag are stored. The rows then meet one table of known size, which is
    broadcast when small; otherwise a very common key can be split. ``df`` is
    read twice, so pass a stored table if it is costly to compute.
    """
    keyed = df.where(F.col(key).isNotNull())
    unkeyed = df.where(F.col(key).isNull()).withColumns({dup_name: F.lit(False), exists_name: F.lit(False)})
    counts = keyed.groupBy(F.col(key).alias("_key")).agg((F.count(F.lit(1)) > 1).alias(dup_name))
    if existing is not None:
        stored = existing.where(F.col(key).isNotNull()).select(F.col(key).alias("_old")).distinct()
        counts = counts.join(stored, counts["_key"] == stored["_old"], "left")
        counts = counts.withColumn(exists_name, F.col("_old").isNotNull()).drop("_old")
    else:
        counts = counts.withColumn(exists_name, F.lit(False))
    known = materialize(counts.where(F.col(dup_name) | F.col(exists_name)), run_dir(df.sparkSession, "flagged-keys"))
    flagged = keyed.join(known, keyed[key] == known["_key"], "left").drop("_key")
    flagged = flagged.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in (dup_name, exists_name)})
    return flagged.unionByName(unkeyed)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys stored more than once: ``copies`` and whether all copies are ``identical``.

    Only the key column is shuffled to find repeated keys. Full rows travel
    only for those keys, to count distinct versions (nulls equal nulls).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    repeated = counts.select(F.col(key).alias("_rkey"))
    # Null-safe, so a key that is null in several rows is reported like any other.
    dupe_rows = df.join(repeated, df[key].eqNullSafe(repeated["_rkey"]), "left_semi")
    versions = dupe_rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = versions.groupBy(key).agg(
        F.sum("_rows").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical")
    )
    return per_key.select(key, F.col("copies").cast("bigint").alias("copies"), "identical")


def date_failures(df: DataFrame, table_name: str, key: str, cols: Sequence[str]) -> DataFrame:
    """Present, non-``NA`` date texts that the cleaning turns into null, one row per value.

    All ``cols`` are checked in one scan of ``df``, unpivoted with ``stack``.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = df.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias(key),
        F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, raw_text)"),
    )
    failing = (
        F.col("raw_text").isNotNull()
        & (F.col("raw_text") != F.lit(MISSING_MARKER))
        & date_from_text("raw_text").isNull()
    )
    return long.where(failing)
