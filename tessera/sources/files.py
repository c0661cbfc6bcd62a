"""Remote files and archives: fetch files of a manifest, extract ZIP members, read landed CSV bytes.

These steps handle opaque bytes, so they run as Python inside executors
(``mapInPandas``, one Arrow batch at a time) while Spark partitions the rows.
Files land on any storage that pyarrow can open by path or URI and that every
executor reaches.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import sys
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from http.client import HTTPException
from itertools import chain
from typing import IO

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import materialize, run_dir

# Functions of this module run inside Python workers: ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZIP_TYPE = "application/zip"
_PIECE = 1 << 20  # bytes of a file held at once while it lands
_ROWS = 10_000  # rows of a landed file handed to Spark at once

ZIP_MEMBERS = T.StructType(
    [
        T.StructField("download_id", T.LongType()),
        T.StructField("member", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("is_zip", T.BooleanType()),
    ]
)


# Largest member read into one value; Spark cannot hold a binary value of 2 GB or more.
MAX_MEMBER_BYTES = (1 << 31) - 64


def _members(data: bytes | None, limit: int = MAX_MEMBER_BYTES) -> list[tuple[str, bytes]] | None:
    """Members of a ZIP archive as (name, bytes), directories excluded; None when unreadable.

    Each member is read in chunks and may not exceed ``limit`` bytes, whatever
    its header claims. A larger one raises an error that names it: leaving it
    out would lose its rows silently.
    """
    import io
    import zipfile

    if data is None:
        return None
    try:
        out = []
        with zipfile.ZipFile(io.BytesIO(bytes(data))) as archive:
            for info in archive.infolist():
                if info.is_dir():
                    continue
                if info.file_size > limit:
                    raise OverflowError(f"archive member {info.filename!r} has more than {limit} bytes")
                chunks, size = [], 0
                with archive.open(info) as member:
                    while chunk := member.read(1 << 20):
                        size += len(chunk)
                        if size > limit:
                            raise OverflowError(f"archive member {info.filename!r} has more than {limit} bytes")
                        chunks.append(chunk)
                out.append((info.filename, b"".join(chunks)))
        return out
    except OverflowError:
        raise
    except Exception:
        return None


def extract_zip(
    archives: DataFrame,
    id_col: str = "download_id",
    content_col: str = "content",
    max_member_bytes: int = MAX_MEMBER_BYTES,
) -> DataFrame:
    """One row per member file of each archive; one row with ``is_zip`` false for unreadable bytes.

    Member names are returned as data only: nothing is written to a path
    named by an archive. A member over ``max_member_bytes``, which no Spark value
    could hold, fails the job.
    """

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for key, data in zip(pdf["download_id"].tolist(), pdf["content"].tolist()):
                members = _members(data, max_member_bytes)
                found = [(key, None, None, False)] if members is None else [(key, name, body, True) for name, body in members]
                yield pd.DataFrame(found, columns=ZIP_MEMBERS.names)

    picked = archives.select(F.col(id_col).alias("download_id"), F.col(content_col).alias("content"))
    return picked.mapInPandas(explode, ZIP_MEMBERS)


def _parse_csv(data: bytes | None, columns: Sequence[str]) -> list[list[str | None]]:
    """Data rows of header CSV bytes as values in ``columns`` order; [] when not parseable.

    Quotes are removed and everything else is kept as written. Bytes that are
    not UTF-8, quoting errors and rows whose field count differs from the
    header make the whole content unparseable.
    """
    import csv
    import io

    if not data:
        return []
    csv.field_size_limit((1 << 31) - 1)  # the default refuses a long body, and with it the whole file
    try:
        text = bytes(data).decode("utf-8-sig")
        rows = [r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r]
    except (UnicodeDecodeError, csv.Error):
        return []
    if not rows:
        return []
    header, body = rows[0], rows[1:]
    if any(len(r) != len(header) for r in body):
        return []
    where = {name: i for i, name in enumerate(header)}
    picks = [where.get(c) for c in columns]
    return [[r[i] if i is not None else None for i in picks] for r in body]


def csv_rows(files: DataFrame, columns: Sequence[str], id_col: str = "download_id", content_col: str = "content") -> DataFrame:
    """Rows of the header CSV held in each row's bytes, all values as text, tagged with ``id_col``."""
    schema = T.StructType(
        [T.StructField(id_col, T.LongType())] + [T.StructField(c, T.StringType()) for c in columns]
    )
    names = list(columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for key, data in zip(pdf[id_col].tolist(), pdf[content_col].tolist()):
                rows = _parse_csv(data, names)
                for at in range(0, len(rows), _ROWS):
                    yield pd.DataFrame([[key, *values] for values in rows[at : at + _ROWS]], columns=schema.names)

    return files.select(id_col, content_col).mapInPandas(parse, schema)


FETCH_RESULT = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("dest_path", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _landing_path(root: str, dest: str) -> str | None:
    """``dest`` placed under ``root``; None when it would escape the root."""
    rel = posixpath.normpath("/" + dest).lstrip("/")
    if not rel or rel.startswith(".."):
        return None
    return posixpath.join(root, rel)


def _outcome(status, content_type, data) -> str:
    if status is None or pd.isna(status):
        return "no_response"
    if int(status) != 200:
        return "http_error"
    if data is None or len(data) == 0:
        return "empty"
    if str(content_type or "").lower().startswith("text/html"):
        return "error_page"
    return "ok"


class _Interrupted(Exception):
    """The source broke off in the middle of a file."""


def _http_get(url: str, timeout: float) -> tuple[int | None, str | None, IO[bytes] | None]:
    """Status, content type and open body of one GET; nothing when no one answers."""
    try:
        body = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as exc:
        exc.close()
        return int(exc.code), None, None
    except Exception:
        return None, None, None
    # Non-HTTP sources (file:, data:) carry no status; opening them is an answer.
    return int(200 if body.status is None else body.status), body.headers.get("Content-Type"), body


def _pieces(body: IO[bytes]) -> Iterator[bytes]:
    try:
        while piece := body.read(_PIECE):
            yield piece
    except (OSError, HTTPException) as exc:
        raise _Interrupted from exc
    if getattr(body, "length", None):  # bytes that an HTTP answer announced and did not send
        raise _Interrupted


def _land(store: fs.FileSystem, path: str, status, content_type, body: IO[bytes] | None) -> tuple[str, int | None]:
    """Write a usable answer piece by piece; returns the outcome and the bytes written.

    The file has a temporary name until it is whole, then it is renamed into place.
    """
    pieces = iter(()) if body is None else _pieces(body)
    partial, size, out = f"{path}.part-{uuid.uuid4().hex}", 0, None
    try:
        first = next(pieces, b"")
        outcome = _outcome(status, content_type, first)
        if outcome != "ok":
            return outcome, None
        store.create_dir(posixpath.dirname(path), recursive=True)
        with store.open_output_stream(partial, compression=None) as out:
            for piece in chain([first], pieces):
                out.write(piece)
                size += len(piece)
    except _Interrupted:
        if out is not None:
            store.delete_file(partial)
        return "no_response", None
    store.move(partial, path)
    return "fetched", size


def fetch_files(
    manifest: DataFrame,
    landing_root: str,
    responses: DataFrame | None = None,
    overwrite: bool = False,
    timeout: float = 60.0,
) -> DataFrame:
    """Fetch every distinct file of ``manifest`` to ``landing_root``/``dest_path``.

    A file already present is skipped unless ``overwrite``. The bytes come
    from an HTTP GET of ``url``, or, when ``responses`` is given, from the
    recorded response for the file (``file_id, http_status, content_type,
    content``). Only a 200 answer with bytes that is not an HTML page is
    stored, under a temporary name first and renamed into place, so a failed
    fetch never looks landed. ``landing_root`` is an absolute path or a URI of
    storage that every executor reaches; files pass through in small pieces.
    Returns ``file_id, dest_path, path, bytes, status`` with status
    ``fetched``, ``skipped_exists`` or the failed outcome.
    """
    spark = manifest.sparkSession
    files = manifest.dropDuplicates(["file_id"]).select("file_id", "url", "dest_path")
    if responses is None:
        answer = "CAST(NULL AS INT) AS http_status", "CAST(NULL AS STRING) AS content_type", "CAST(NULL AS BINARY) AS content"
        # The work is waiting for the network, so every core takes a share of the files.
        files = files.repartition(spark.sparkContext.defaultParallelism).selectExpr("*", *answer)
    else:
        # Stored, the list of files has a known size: it is broadcast when small, and the responses' bytes stay in place.
        files = materialize(files, run_dir(spark, "files-to-fetch"))
        recorded = responses.select("file_id", "http_status", "content_type", "content")
        silent = files.join(recorded.select("file_id"), "file_id", "left_anti")
        files = recorded.join(files, "file_id").unionByName(silent, allowMissingColumns=True)

    recorded_only = responses is not None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(landing_root)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                place = _landing_path(root, row.dest_path)
                if place is None:
                    out.append((row.file_id, row.dest_path, None, None, "bad_path"))
                    continue
                path = landing_root.rstrip("/") + place[len(root.rstrip("/")) :]
                there = store.get_file_info(place)
                if there.type != fs.FileType.NotFound and not overwrite:
                    out.append((row.file_id, row.dest_path, path, there.size, "skipped_exists"))
                    continue
                if recorded_only:
                    content = None if row.content is None else io.BytesIO(row.content)
                    status, size = _land(store, place, row.http_status, row.content_type, content)
                else:
                    answered, content_type, body = _http_get(row.url, timeout)
                    with body or nullcontext():
                        status, size = _land(store, place, answered, content_type, body)
                out.append((row.file_id, row.dest_path, path, size, status))
            yield pd.DataFrame(out, columns=FETCH_RESULT.names).astype({"bytes": "Int64"})

    return files.select("file_id", "url", "dest_path", "http_status", "content_type", "content").mapInPandas(run, FETCH_RESULT)


def _measure(store: fs.FileSystem, path: str) -> tuple[int, str]:
    """Length and SHA-256 digest of a stored file, read piece by piece."""
    size, digest = 0, hashlib.sha256()
    with store.open_input_stream(path, compression=None) as file:
        while piece := file.read(_PIECE):
            size += len(piece)
            digest.update(piece)
    return size, digest.hexdigest()


def land_downloads(downloads: DataFrame, landing_root: str) -> DataFrame:
    """Save each of ``downloads`` (download_id, dest_path, http_status, content_type, content) below ``landing_root``.

    The rows must have different paths. An earlier file is replaced once the
    new one is complete; an answer that is no usable file leaves it in place
    and gives no row. Returns ``dest_path, download_id, bytes, sha256``, the
    last two taken from the file as it lies on the storage. A path that leads
    out of the root fails the job.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(landing_root)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                place = _landing_path(root, row.dest_path)
                if place is None:
                    raise ValueError(f"download {row.download_id} has no path below the landing root")
                content = None if row.content is None else io.BytesIO(row.content)
                if _land(store, place, row.http_status, row.content_type, content)[0] == "fetched":
                    out.append((row.dest_path, row.download_id, *_measure(store, place)))
            yield pd.DataFrame(out, columns=["dest_path", "download_id", "bytes", "sha256"])

    columns = "download_id", "dest_path", "http_status", "content_type", "content"
    return downloads.select(*columns).mapInPandas(run, "dest_path string, download_id bigint, bytes bigint, sha256 string")
