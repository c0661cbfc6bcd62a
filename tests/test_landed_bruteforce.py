"""Landed rows and ZIP members against a plain-Python reading of the downloads table."""

import csv
import io
import os
import zipfile

import pandas as pd
import pytest

from tessera.plans import landing


def _usable(row) -> bool:
    return (
        row.http_status == 200
        and row.content is not None
        and len(row.content) > 0
        and not str(row.content_type or "").lower().startswith("text/html")
    )


def _rows(data: bytes, columns):
    try:
        parsed = [r for r in csv.reader(io.StringIO(data.decode("utf-8"), newline=""), strict=True) if r]
    except (UnicodeDecodeError, csv.Error):
        return []
    if not parsed or any(len(r) != len(parsed[0]) for r in parsed[1:]):
        return []
    header = parsed[0]
    return [tuple(dict(zip(header, r)).get(c) for c in columns) for r in parsed[1:]]


def _expected(folder, file_name, columns):
    downloads = pd.read_parquet(os.path.join(folder, "downloads.parquet"))
    out = []
    for row in downloads.itertuples(index=False):
        if not _usable(row) or not row.dest_path.endswith("/" + file_name):
            continue
        if row.content_type == "application/zip":
            try:
                with zipfile.ZipFile(io.BytesIO(row.content)) as archive:
                    blobs = [archive.read(i) for i in archive.infolist() if not i.is_dir() and i.filename.endswith(file_name)]
            except Exception:
                blobs = []
        else:
            blobs = [row.content]
        for blob in blobs:
            out += [(int(row.download_id), *values) for values in _rows(blob, columns)]
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, file_name, columns",
    [
        (landing.landed_questions_rows, "Questions.csv", landing.QUESTION_FILE_COLUMNS),
        (landing.landed_answers_rows, "Answers.csv", landing.ANSWER_FILE_COLUMNS),
    ],
)
def test_landed_rows(spark, data_root, scale, job, file_name, columns):
    folder = os.path.join(data_root, scale)
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=str)
    assert got == _expected(folder, file_name, columns)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_zip_members(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    downloads = pd.read_parquet(os.path.join(folder, "downloads.parquet"))
    expected = []
    for row in downloads.itertuples(index=False):
        if row.content_type != "application/zip":
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(row.content)) as archive:
                expected += [(int(row.download_id), i.filename, archive.read(i), True) for i in archive.infolist() if not i.is_dir()]
        except Exception:
            expected.append((int(row.download_id), None, None, False))
    got = [(r.download_id, r.member, bytes(r.content) if r.content is not None else None, r.is_zip)
           for r in landing.zip_member_extract(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fetch_statuses_follow_latest_attempt(spark, data_root, scale, scratch):
    folder = os.path.join(data_root, scale)
    manifest = pd.read_parquet(os.path.join(folder, "file_manifest.parquet")).drop_duplicates("file_id")
    downloads = pd.read_parquet(os.path.join(folder, "downloads.parquet"))
    latest = downloads.sort_values(["fetched_at", "download_id"]).groupby("file_id").tail(1).set_index("file_id")
    expected = {}
    for f in manifest.itertuples(index=False):
        if f.file_id not in latest.index:
            expected[f.file_id] = "no_response"
            continue
        row = latest.loc[f.file_id]
        if pd.isna(row.http_status):
            expected[f.file_id] = "no_response"
        elif int(row.http_status) != 200:
            expected[f.file_id] = "http_error"
        elif row.content is None or len(row.content) == 0:
            expected[f.file_id] = "empty"
        elif str(row.content_type or "").lower().startswith("text/html"):
            expected[f.file_id] = "error_page"
        else:
            expected[f.file_id] = "fetched"
    got = {r.file_id: r.status for r in landing.fetch_qa_inputs(spark, folder, landing_root=scratch).collect()}
    assert got == expected
    again = {r.file_id: r.status for r in landing.fetch_qa_inputs(spark, folder, landing_root=scratch).collect()}
    assert again == {k: ("skipped_exists" if v == "fetched" else v) for k, v in expected.items()}
