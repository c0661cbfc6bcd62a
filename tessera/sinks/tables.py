"""Tables with a fixed schema, required columns and a key, appended all or nothing.

A table is either a Parquet folder (a path) or a relational table reached
over JDBC (``JdbcTable``). Neither Parquet nor a table Spark creates over
JDBC enforces ``NOT NULL`` or keys, so appends are validated first: every
row must have all required columns and a key that is new both within the
batch and to the table. If any row fails, nothing is written. A failed
Parquet write leaves no files either: tasks write under a temporary folder
that is only committed when the whole job succeeds. A JDBC append commits
per partition, so a crash partway through can leave some partitions
written; one writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.quality import check_key, null_columns


@dataclass(frozen=True)
class JdbcTable:
    """A relational table: JDBC ``url``, ``table`` name and connection ``properties`` (user, driver, ...)."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)


Table = str | JdbcTable


def read_target(spark: SparkSession, target: Table) -> DataFrame:
    """The rows of a Parquet folder or a JDBC table."""
    if isinstance(target, JdbcTable):
        return spark.read.jdbc(target.url, target.table, properties=dict(target.properties))
    return spark.read.parquet(target)


def write_target(df: DataFrame, target: Table, mode: str) -> None:
    """Write ``df`` to a Parquet folder or a JDBC table with the given save mode."""
    if isinstance(target, JdbcTable):
        df.write.jdbc(target.url, target.table, mode=mode, properties=dict(target.properties))
    else:
        df.write.mode(mode).parquet(target)


class AppendRejected(ValueError):
    """Raised when a batch fails validation; carries counts only, never row values."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        detail = ", ".join(f"{k}={v}" for k, v in counts.items())
        super().__init__(f"append refused, nothing written ({detail})")


# How Spark reports a missing path, a folder without data files, and a table unknown to its database.
_ABSENT = ("[PATH_NOT_FOUND]", "[UNABLE_TO_INFER_SCHEMA]", "[JDBC_EXTERNAL_ENGINE_SYNTAX_ERROR")


def table_exists(spark: SparkSession, target: Table) -> bool:
    """Whether ``target`` is there and holds data; any other failure to read it is raised, not taken for an absence."""
    try:
        read_target(spark, target).schema
    except (AnalysisException, Py4JJavaError) as error:
        if any(reason in str(error) for reason in _ABSENT):
            return False
        raise
    return True


def ensure_table(spark: SparkSession, target: Table, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists.

    An existing table and its rows are left untouched (the ``ignore`` save
    mode writes nothing when the table is there); its columns must match
    ``schema`` by name and order, case aside. Returns whether the table was
    created.
    """
    existed = table_exists(spark, target)
    if not existed:
        write_target(spark.createDataFrame([], schema), target, "ignore")
    current = [c.lower() for c in read_target(spark, target).columns]
    if current != [n.lower() for n in schema.names]:
        raise ValueError(f"table {target} has columns {current}, expected {schema.names}")
    return not existed


def validate_batch(
    batch: DataFrame, existing: DataFrame, required: Sequence[str], key: str
) -> DataFrame:
    """Rows of ``batch`` with ``null_columns``, ``duplicate_in_batch`` and ``exists_in_target``."""
    checked = batch.withColumn("null_columns", null_columns(required))
    return check_key(checked, key, existing)


def rejection_counts(checked: DataFrame) -> dict[str, int]:
    """Counts of rows failing each check, from one aggregation."""
    row = checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("null_columns") > 0).alias("rows_with_nulls"),
        F.count_if("duplicate_in_batch").alias("duplicate_keys"),
        F.count_if("exists_in_target").alias("existing_keys"),
    ).first()
    return row.asDict()


def append_table(
    spark: SparkSession,
    batch: DataFrame,
    target: Table,
    required: Sequence[str],
    key: str,
) -> int:
    """Append ``batch`` to ``target`` only if every row is valid.

    ``batch`` should be a stored table (or read from one), because it is
    scanned twice: once to validate and once to write. Returns the number of
    rows appended; raises ``AppendRejected`` and writes nothing otherwise.
    """
    existing = read_target(spark, target)
    names = {c.lower(): c for c in existing.columns}
    existing = existing.select(*[F.col(names[c.lower()]).alias(c) for c in batch.columns if c.lower() in names])
    counts = rejection_counts(validate_batch(batch, existing, required, key))
    bad = {k: v for k, v in counts.items() if k != "rows" and v}
    if bad:
        raise AppendRejected(counts)
    write_target(batch.select(*[F.col(c).alias(names.get(c.lower(), c)) for c in batch.columns]), target, "append")
    return counts["rows"]


def replace_rows(df: DataFrame, table: str) -> None:
    """Give the lasting table in folder ``table`` the rows of ``df``, all of them or, if anything fails, none.

    The rows are written beside those in use. A list of versions, which grows by
    one small file at the very end, then names them as the current ones. ``df``
    may read the table itself. Earlier versions stay; one writer at a time is assumed.
    """
    spark, versions = df.sparkSession, f"{table}/versions"
    last = spark.read.parquet(versions).agg(F.max("version")).first()[0] if table_exists(spark, versions) else 0
    rows = f"rows-{uuid.uuid4().hex}"
    df.write.parquet(f"{table}/{rows}")
    spark.createDataFrame([(last + 1, rows)], "version bigint, rows string").coalesce(1).write.mode("append").parquet(versions)


def current_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows that ``replace_rows`` gave the table last; None if it has none yet."""
    versions = f"{table}/versions"
    if not table_exists(spark, versions):
        return None
    return spark.read.parquet(f"{table}/{spark.read.parquet(versions).agg(F.max_by('rows', 'version')).first()[0]}")
