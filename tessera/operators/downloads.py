"""Bookkeeping of remote inputs: classify download attempts, find batches to fetch again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("no_response", "http_error", "empty", "error_page", "ok")


def download_outcome(
    status: str = "http_status", content: str = "content", content_type: str = "content_type"
) -> Column:
    """Outcome of one download attempt.

    ``no_response`` without a status, ``http_error`` for a status other than
    200, ``empty`` without bytes, ``error_page`` for an HTML page served with
    200, else ``ok``.
    """
    ctype = F.lower(F.coalesce(F.col(content_type), F.lit("")))
    return (
        F.when(F.col(status).isNull(), F.lit("no_response"))
        .when(F.col(status) != 200, F.lit("http_error"))
        .when(F.col(content).isNull() | (F.octet_length(content) == 0), F.lit("empty"))
        .when(ctype.startswith("text/html"), F.lit("error_page"))
        .otherwise(F.lit("ok"))
    )


def usable(status: str = "http_status", content: str = "content", content_type: str = "content_type") -> Column:
    """True for an attempt whose bytes can be taken as the landed file."""
    return download_outcome(status, content, content_type) == F.lit("ok")


def classify_downloads(downloads: DataFrame) -> DataFrame:
    """``download_id, file_id, outcome`` for every download attempt."""
    return downloads.select("download_id", "file_id", download_outcome().alias("outcome"))


def landed_files(downloads: DataFrame, landed: Column | None = None) -> DataFrame:
    """Distinct ``file_id`` with at least one attempt meeting ``landed`` (default: outcome ok)."""
    cond = usable() if landed is None else landed
    return downloads.where(cond).select("file_id").distinct()


def manifest_files(manifest: DataFrame) -> DataFrame:
    """One row per (batch_id, file_id); repeated manifest rows count once."""
    return manifest.groupBy("batch_id", "file_id").agg(F.first("dest_path", ignorenulls=True).alias("dest_path"))


def with_landed(manifest: DataFrame, downloads: DataFrame, landed: Column | None = None) -> DataFrame:
    """Manifest files with a ``landed`` flag."""
    files = manifest_files(manifest)
    done = landed_files(downloads, landed).select(F.col("file_id").alias("_landed"))
    joined = files.join(done, files["file_id"] == done["_landed"], "left")
    return joined.select("batch_id", "file_id", "dest_path", F.col("_landed").isNotNull().alias("landed"))


def pending_inputs(manifest: DataFrame, downloads: DataFrame, landed: Column | None = None) -> DataFrame:
    """Every file of each batch that has at least one file not landed.

    All or nothing per batch: one missing file makes the whole batch pending,
    landed files included.
    """
    files = with_landed(manifest, downloads, landed)
    batches = files.groupBy("batch_id").agg(F.bool_and("landed").alias("_complete")).where(~F.col("_complete"))
    return files.join(batches.select("batch_id"), "batch_id", "left_semi")


def batch_status(manifest: DataFrame, downloads: DataFrame, landed: Column | None = None) -> DataFrame:
    """Per batch: distinct files, landed files and whether the batch is complete."""
    files = with_landed(manifest, downloads, landed)
    return files.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("landed").alias("landed_files"),
        F.bool_and("landed").alias("complete"),
    )
