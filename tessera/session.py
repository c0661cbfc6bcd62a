"""Session helpers: where jobs put the files they write, and how tables are found."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs, taken from the session.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or the
    context's checkpoint directory), which every executor can reach. Only a
    local-mode session without one gets a fresh temporary folder, so that jobs
    also run on a laptop; a cluster session without one is refused.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write their outputs and checkpoints there"
        )
    folder = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(folder)  # the session setting of that name cannot change once the session runs
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the rows read back.

    Used where later steps must not recompute ``df`` (for instance after its
    inputs change) and to cut long lineage so a lost executor only repeats
    the work since the last written table.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
