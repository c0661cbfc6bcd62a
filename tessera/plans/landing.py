"""Jobs over the landing of remote input files: download outcomes, batch guards, landed rows.

``file_manifest`` lists the files each refresh batch needs; ``downloads``
records every attempt with the bytes it got. A file has landed when some
attempt has outcome ``ok``; a batch is re-fetched whole when any file of it
has not landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import downloads as dl
from tessera.operators.ordering import running_position
from tessera.session import materialize, read_table, run_dir
from tessera.sources.files import ZIP_TYPE, csv_rows, extract_zip, fetch_files, land_downloads


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_manifest")


def _downloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "downloads")


def download_status_check(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every download attempt: ok, empty, error_page, http_error or no_response."""
    return dl.classify_downloads(_downloads(spark, folder))


def pending_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the batches in which some file has not landed, with its landed flag."""
    return dl.pending_inputs(_manifest(spark, folder), _downloads(spark, folder))


def manifest_batch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: distinct files, landed files and completeness."""
    return dl.batch_status(_manifest(spark, folder), _downloads(spark, folder))


def refresh_batch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every download attempt of each batch's files in time order, with its outcome.

    ``attempt`` numbers the attempts of one file from 1 by fetch time (ties
    by download id); ``landed_after`` tells whether the file had landed once
    this attempt finished. The numbering does not gather a file's attempts
    into one task (see ``running_position``), so a file retried very often
    cannot stall the job.
    """
    files = dl.manifest_files(_manifest(spark, folder))
    attempts = _downloads(spark, folder).select(
        "download_id", "file_id", "fetched_at", dl.download_outcome().alias("outcome")
    )
    joined = files.join(attempts, "file_id", "inner")
    numbered = running_position(
        joined, "file_id", ["fetched_at", "download_id"], flag=F.col("outcome") == "ok",
        position="attempt", seen="landed_after",
    )
    return numbered.select("batch_id", "file_id", "download_id", "fetched_at", "outcome", "attempt", "landed_after")


# Reference SQL (DuckDB) for the landing jobs.

_OUTCOME_SQL = """
CASE WHEN http_status IS NULL THEN 'no_response'
     WHEN http_status <> 200 THEN 'http_error'
     WHEN content IS NULL OR octet_length(content) = 0 THEN 'empty'
     WHEN lower(content_type) LIKE 'text/html%' THEN 'error_page'
     ELSE 'ok' END
"""

DOWNLOAD_STATUS_CHECK_SQL = f"SELECT download_id, file_id, {_OUTCOME_SQL} AS outcome FROM downloads"

_FILES_CTE = f"""
WITH files AS (SELECT batch_id, file_id, any_value(dest_path) AS dest_path FROM file_manifest GROUP BY 1, 2),
ok AS (SELECT DISTINCT file_id FROM downloads WHERE {_OUTCOME_SQL} = 'ok'),
flagged AS (SELECT f.*, f.file_id IN (SELECT file_id FROM ok) AS landed FROM files f)
"""

PENDING_INPUTS_SQL = _FILES_CTE + """
SELECT batch_id, file_id, dest_path, landed FROM flagged
WHERE batch_id IN (SELECT batch_id FROM flagged WHERE NOT landed)
"""

MANIFEST_BATCH_STATUS_SQL = _FILES_CTE + """
SELECT batch_id, CAST(count(*) AS BIGINT) AS files, CAST(count(*) FILTER (WHERE landed) AS BIGINT) AS landed_files,
       bool_and(landed) AS complete
FROM flagged GROUP BY batch_id
"""


QUESTION_FILE_COLUMNS = ["Id", "OwnerUserId", "CreationDate", "ClosedDate", "Score", "Title", "Body"]
ANSWER_FILE_COLUMNS = ["Id", "OwnerUserId", "CreationDate", "ParentId", "Score", "Body"]


def zip_member_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of each downloaded ZIP archive; unreadable archives reported, not fatal."""
    archives = _downloads(spark, folder).where(F.col("content_type") == ZIP_TYPE)
    return extract_zip(archives)


def landed_rows(downloads: DataFrame, file_name: str, columns: list[str]) -> DataFrame:
    """Rows of every usable landed file named ``file_name``, plain CSV or inside ZIP archives."""
    usable = downloads.where(dl.usable() & F.col("dest_path").endswith("/" + file_name))
    is_zip = F.coalesce(F.col("content_type") == ZIP_TYPE, F.lit(False))
    plain = usable.where(~is_zip).select("download_id", "content")
    members = extract_zip(usable.where(is_zip)).where(F.col("is_zip") & F.col("member").endswith(file_name))
    return csv_rows(plain.unionByName(members.select("download_id", "content")), columns)


def landed_questions_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Question rows, as text, from every usable landed Questions.csv (plain or zipped)."""
    return landed_rows(_downloads(spark, folder), "Questions.csv", QUESTION_FILE_COLUMNS)


def landed_answers_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rows, as text, from every usable landed Answers.csv (plain or zipped)."""
    return landed_rows(_downloads(spark, folder), "Answers.csv", ANSWER_FILE_COLUMNS)


def latest_responses(downloads: DataFrame, file: str = "file_id", attempt: str = "download_id") -> DataFrame:
    """The most recent recorded response per ``file``: what fetching the file again returns.

    The latest attempt is found on ids and times only and stored as a table
    with one row per file. Its size is known when the responses are matched
    with it, so it is broadcast when small and their bytes are not shuffled.
    """
    latest = downloads.groupBy(file).agg(F.max_by(attempt, F.struct("fetched_at", attempt)).alias("_latest"))
    latest = materialize(latest, run_dir(downloads.sparkSession, "latest-responses"))
    return downloads.join(latest, downloads[attempt] == latest["_latest"], "left_semi")


def fetch_qa_inputs(spark: SparkSession, folder: str, landing_root: str | None = None, overwrite: bool = False) -> DataFrame:
    """Fetch every manifest file to its landing path, skipping existing ones, with a status per file.

    The remote side is the recorded responses in ``downloads``; with a
    network, ``tessera.sources.files.fetch_files`` without ``responses``
    fetches the URLs themselves. Files land under ``landing_root`` (by
    default a new folder under the checkpoint root).
    """
    work = run_dir(spark, "fetch")
    root = landing_root or f"{work}/landing"
    fetched = fetch_files(_manifest(spark, folder), root, latest_responses(_downloads(spark, folder)), overwrite=overwrite)
    # Fetching writes files, so it runs exactly once here; the statuses are kept as a table.
    return materialize(fetched, f"{work}/status")


def landed_file_digests(spark: SparkSession, folder: str, landing_root: str | None = None) -> DataFrame:
    """Land the latest good download of every path and return each landed file's size and SHA-256 digest.

    Both are read back from the storage, so comparing them with what the
    sender states proves a file complete. Files land under ``landing_root``,
    a path or URI (by default a new folder under the checkpoint root);
    landing the same downloads again changes nothing.
    """
    work = run_dir(spark, "landed")
    latest = latest_responses(_downloads(spark, folder).where(dl.usable()), file="dest_path")
    # Landing writes files, so it runs exactly once here; what was landed is kept as a table.
    return materialize(land_downloads(latest, landing_root or f"{work}/files"), f"{work}/digests")


_REPORTED = {"no_response": "files_no_response", "http_error": "files_http_error", "empty": "files_empty", "error_page": "files_error_page", "ok": "files_ok"}
RUN_REPORT_COLUMNS = ["batches_skipped", "batches_fetched", "files_ok", "files_http_error", "files_error_page", "files_empty", "files_no_response"]


def report_runs(manifest: DataFrame, checks: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per refresh run: batches skipped and fetched, and files by the outcome of their last attempt in the run.

    A batch counts as fetched when any file of it was attempted, and as
    skipped when the run only looked at it. Files that no batch lists count
    as files alone.
    """
    last = F.max_by("outcome", F.struct("fetched_at", "fetch_id")).alias("what")
    tried = fetches.select("run_id", "file_id", "fetched_at", "fetch_id", dl.download_outcome().alias("outcome"))
    files = tried.groupBy("run_id", "file_id").agg(last)
    listed = manifest.select("file_id", "batch_id").distinct()
    batches = files.join(listed, "file_id").select("run_id", "batch_id", F.lit(True).alias("fetched")).unionByName(
        checks.select("run_id", "batch_id", F.lit(False).alias("fetched"))
    )
    batches = batches.groupBy("run_id", "batch_id").agg(F.bool_or("fetched").alias("fetched"))
    told = files.replace(_REPORTED, subset="what").select("run_id", "what").unionByName(
        batches.select("run_id", F.when(F.col("fetched"), "batches_fetched").otherwise("batches_skipped").alias("what"))
    )
    return told.groupBy("run_id").agg(*(F.count_if(F.col("what") == c).alias(c) for c in RUN_REPORT_COLUMNS))


def refresh_run_report(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """What each refresh run did (see ``report_runs``), kept in ``table`` across runs of this job.

    ``table`` is a Parquet folder; each call adds its report to it, and of a run
    reported before only the newest row is returned. Without it the report
    starts anew.
    """
    table = table or run_dir(spark, "run-report")
    report = report_runs(*(read_table(spark, folder, name) for name in ("file_manifest", "refresh_checks", "refresh_fetches")))
    report.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(table)
    newest = F.max_by(F.struct(*RUN_REPORT_COLUMNS), "reported_at").alias("row")
    return spark.read.parquet(table).groupBy("run_id").agg(newest).select("run_id", "row.*")


LANDED_FILE_DIGESTS_SQL = f"""
SELECT dest_path, download_id, CAST(octet_length(content) AS BIGINT) AS bytes, sha256(content) AS sha256
FROM downloads WHERE {_OUTCOME_SQL} = 'ok'
QUALIFY row_number() OVER (PARTITION BY dest_path ORDER BY fetched_at DESC, download_id DESC) = 1
"""

REFRESH_RUN_REPORT_SQL = f"""
WITH files AS (
  SELECT run_id, file_id, {_OUTCOME_SQL} AS outcome FROM refresh_fetches
  QUALIFY row_number() OVER (PARTITION BY run_id, file_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
fetched AS (SELECT DISTINCT f.run_id, m.batch_id FROM files f JOIN file_manifest m USING (file_id)),
skipped AS (SELECT DISTINCT run_id, batch_id FROM refresh_checks EXCEPT SELECT run_id, batch_id FROM fetched),
runs AS (SELECT run_id FROM refresh_checks UNION SELECT run_id FROM refresh_fetches)
SELECT run_id,
  (SELECT count(*) FROM skipped s WHERE s.run_id = r.run_id) AS batches_skipped,
  (SELECT count(*) FROM fetched s WHERE s.run_id = r.run_id) AS batches_fetched,
  (SELECT count(*) FROM files f WHERE f.run_id = r.run_id AND outcome = 'ok') AS files_ok,
  (SELECT count(*) FROM files f WHERE f.run_id = r.run_id AND outcome = 'http_error') AS files_http_error,
  (SELECT count(*) FROM files f WHERE f.run_id = r.run_id AND outcome = 'error_page') AS files_error_page,
  (SELECT count(*) FROM files f WHERE f.run_id = r.run_id AND outcome = 'empty') AS files_empty,
  (SELECT count(*) FROM files f WHERE f.run_id = r.run_id AND outcome = 'no_response') AS files_no_response
FROM runs r
"""

REFRESH_BATCH_HISTORY_SQL = f"""
WITH files AS (SELECT DISTINCT batch_id, file_id FROM file_manifest),
attempts AS (SELECT download_id, file_id, fetched_at, {_OUTCOME_SQL} AS outcome FROM downloads)
SELECT f.batch_id, f.file_id, a.download_id, a.fetched_at, a.outcome,
  CAST(row_number() OVER w AS INTEGER) AS attempt,
  bool_or(a.outcome = 'ok') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS landed_after
FROM files f JOIN attempts a ON f.file_id = a.file_id
WINDOW w AS (PARTITION BY a.file_id ORDER BY a.fetched_at, a.download_id)
"""
