"""Download outcomes, batch guards, ZIP members, landed CSV bytes and file fetching.

File ids, pages, archives (including the truncated ones) and CSV contents are made up for the test.
"""

import io
import os
import zipfile

from tessera.operators.downloads import batch_status, classify_downloads, pending_inputs
from tessera.plans.landing import landed_rows
from tessera.sources.files import csv_rows, extract_zip, fetch_files

DOWNLOADS = "download_id bigint, file_id string, dest_path string, http_status int, content_type string, fetched_at timestamp_ntz, content binary"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buf.getvalue()


def test_outcomes(spark):
    rows = [
        (1, "f", "/d/a", None, None, None, None),
        (2, "f", "/d/a", 500, "text/html", None, b"x"),
        (3, "f", "/d/a", 200, "text/csv", None, b""),
        (4, "f", "/d/a", 200, "Text/HTML; charset=utf-8", None, b"<html>"),
        (5, "f", "/d/a", 200, "text/csv", None, b"a\n1\n"),
    ]
    got = {r.download_id: r.outcome for r in classify_downloads(spark.createDataFrame(rows, DOWNLOADS)).collect()}
    assert got == {1: "no_response", 2: "http_error", 3: "empty", 4: "error_page", 5: "ok"}


def test_pending_is_whole_batch(spark):
    manifest = spark.createDataFrame(
        [(1, "a", "/1/a"), (1, "b", "/1/b"), (2, "c", "/2/c"), (2, "d", "/2/d"), (3, "e", "/3/e"), (3, "f", "/3/f"), (3, "f", "/3/f")],
        "batch_id bigint, file_id string, dest_path string",
    )
    def ok(i, f):
        return (i, f, "/x", 200, "text/csv", None, b"a\n")

    downloads = spark.createDataFrame([ok(1, "a"), ok(2, "b"), ok(3, "c"), (4, "e", "/x", 404, None, None, None)], DOWNLOADS)
    pend = sorted((r.batch_id, r.file_id, r.landed) for r in pending_inputs(manifest, downloads).collect())
    assert pend == [(2, "c", True), (2, "d", False), (3, "e", False), (3, "f", False)]
    status = {r.batch_id: (r.files, r.landed_files, r.complete) for r in batch_status(manifest, downloads).collect()}
    assert status == {1: (2, 2, True), 2: (2, 1, False), 3: (2, 0, False)}


def test_zip_members_and_bad_archives(spark):
    good = _zip({"Questions.csv": b"Id\n1\n", "notes/": b"", "notes/readme.txt": b"hi"})
    df = spark.createDataFrame([(1, good), (2, b"PK\x03\x04truncated"), (3, None)], "download_id bigint, content binary")
    rows = sorted(((r.download_id, r.member, r.is_zip) for r in extract_zip(df).collect()), key=str)
    assert rows == sorted([(1, "Questions.csv", True), (1, "notes/readme.txt", True), (2, None, False), (3, None, False)], key=str)


def _brute_csv(data, columns):
    import csv

    rows = list(csv.reader(io.StringIO(data.decode("utf-8"), newline="")))
    header = rows[0]
    return [[dict(zip(header, r)).get(c) for c in columns] for r in rows[1:] if r]


def test_csv_rows_match_a_plain_parse(spark):
    text = 'Id,Body,Extra\n1,"a, ""b""\nc", x \n2,,y\n'.encode()
    bad = b'Id,Body\n1,"unclosed\n'
    df = spark.createDataFrame([(1, text), (2, bad), (3, b"\xff\xfe"), (4, b"Id,Body\n1,2,3\n")], "download_id bigint, content binary")
    got = [list(r)[1:] for r in csv_rows(df, ["Id", "Body", "Missing"]).orderBy("Id").collect()]
    assert got == _brute_csv(text, ["Id", "Body", "Missing"])


def test_landed_rows_reads_plain_and_zipped(spark):
    csv_bytes = b"Id,Title\n1,one\n2,two\n"
    rows = [
        (1, "f1", "/l/1/Questions.csv", 200, "text/csv", None, csv_bytes),
        (2, "f2", "/l/2/Questions.csv", 200, "application/zip", None, _zip({"Questions.csv": csv_bytes, "notes/readme.txt": b"x"})),
        (3, "f3", "/l/3/Questions.csv", 200, "text/html", None, b"<html>"),
        (4, "f4", "/l/4/Answers.csv", 200, "text/csv", None, b"Id\n9\n"),
        (5, "f5", "/l/5/Questions.csv", 200, "application/zip", None, b"PK\x03\x04bad"),
    ]
    got = sorted((r.download_id, r.Id, r.Title) for r in landed_rows(spark.createDataFrame(rows, DOWNLOADS), "Questions.csv", ["Id", "Title"]).collect())
    assert got == [(1, "1", "one"), (1, "2", "two"), (2, "1", "one"), (2, "2", "two")]


def test_fetch_skips_existing_and_checks_status(spark, scratch):
    manifest = spark.createDataFrame(
        [("a", "http://invalid.invalid/a", "/q/1/A.csv"), ("b", "http://invalid.invalid/b", "/q/1/B.csv"), ("c", "u", "/../escape.csv")],
        "file_id string, url string, dest_path string",
    )
    responses = spark.createDataFrame(
        [("a", 200, "text/csv", b"Id\n1\n"), ("b", 200, "text/html", b"<html>"), ("c", 200, "text/csv", b"x")],
        "file_id string, http_status int, content_type string, content binary",
    )
    first = {r.file_id: r.status for r in fetch_files(manifest, scratch, responses).collect()}
    assert first == {"a": "fetched", "b": "error_page", "c": "fetched"}
    assert open(os.path.join(scratch, "q/1/A.csv"), "rb").read() == b"Id\n1\n"
    assert not os.path.exists(os.path.join(scratch, "q/1/B.csv"))
    assert os.path.exists(os.path.join(scratch, "escape.csv"))
    assert not [n for n in os.listdir(os.path.join(scratch, "q/1")) if ".part-" in n]
    again = {r.file_id: r.status for r in fetch_files(manifest, scratch, responses).collect()}
    assert again["a"] == "skipped_exists"
    forced = {r.file_id: r.status for r in fetch_files(manifest, scratch, responses, overwrite=True).collect()}
    assert forced["a"] == "fetched"
    offline = {r.file_id: r.status for r in fetch_files(manifest.where("file_id = 'b'"), scratch).collect()}
    assert offline == {"b": "no_response"}


def test_fetch_over_urls(spark, scratch):
    remote = os.path.join(scratch, "remote")
    os.makedirs(remote)
    with open(os.path.join(remote, "Questions.csv"), "wb") as handle:
        handle.write(b"Id,Title\n1,one\n" * 5000)
    manifest = spark.createDataFrame(
        [("q", f"file://{remote}/Questions.csv", "/b 1/Questions.csv"), ("a", f"file://{remote}/Answers.csv", "/b 1/Answers.csv")],
        "file_id string, url string, dest_path string",
    )
    landing_root = os.path.join(scratch, "landing")
    got = {r.file_id: (r.status, r.bytes) for r in fetch_files(manifest, landing_root).collect()}
    assert got == {"q": ("fetched", 75000), "a": ("no_response", None)}
    with open(os.path.join(landing_root, "b 1/Questions.csv"), "rb") as handle:
        assert handle.read() == b"Id,Title\n1,one\n" * 5000


def test_oversized_member_fails_instead_of_losing_rows(spark):
    import pytest

    big = _zip({"Questions.csv": b"x" * 5000, "small.txt": b"ok"})
    df = spark.createDataFrame([(1, big)], "download_id bigint, content binary")
    with pytest.raises(Exception, match="more than 4096 bytes"):
        extract_zip(df, max_member_bytes=4096).collect()
    assert extract_zip(df).count() == 2


def test_long_fields_and_byte_order_marks_keep_their_rows(spark):
    from tessera.sources.files import csv_rows

    data = "\ufeffId,Body\n1,".encode() + b"x" * 200_000 + b"\n2,y\n"
    df = spark.createDataFrame([(1, data)], "download_id bigint, content binary")
    assert [(r["Id"], len(r["Body"])) for r in csv_rows(df, ["Id", "Body"]).collect()] == [("1", 200_000), ("2", 1)]


def test_fetch_lands_below_a_uri(spark, scratch):
    manifest = spark.createDataFrame([("a", "u", "/x/A.csv"), ("b", "u", "/x/B.csv")], "file_id string, url string, dest_path string")
    responses = spark.createDataFrame(
        [("a", 200, "text/csv", b"Id\n1\n" * 500_000)], "file_id string, http_status int, content_type string, content binary"
    )
    got = {r.file_id: (r.path, r.bytes, r.status) for r in fetch_files(manifest, f"file://{scratch}", responses).collect()}
    assert got == {
        "a": (f"file://{scratch}/x/A.csv", 2_500_000, "fetched"),
        "b": (f"file://{scratch}/x/B.csv", None, "no_response"),
    }
    assert os.path.getsize(f"{scratch}/x/A.csv") == 2_500_000


def test_a_broken_transfer_leaves_no_file(scratch):
    import io

    from pyarrow import fs

    from tessera.sources.files import _land

    body = io.BytesIO(b"Id\n1\n")
    cut = type("Cut", (), {"read": lambda self, n: body.read(n), "length": 10})()  # ten announced bytes never came
    assert _land(fs.LocalFileSystem(), f"{scratch}/in/A.csv", 200, "text/csv", cut) == ("no_response", None)
    assert os.listdir(f"{scratch}/in") == []


def test_reporting_runs_again_replaces_their_rows(spark, sf, scratch):
    from tessera.plans.landing import refresh_run_report

    once = sorted(refresh_run_report(spark, sf, f"{scratch}/report").collect())
    assert sorted(refresh_run_report(spark, sf, f"{scratch}/report").collect()) == once


def test_landing_again_changes_nothing(spark, sf, scratch):
    from tessera.plans.landing import landed_file_digests

    once = sorted(landed_file_digests(spark, sf, f"file://{scratch}/files").collect())
    assert once and sorted(landed_file_digests(spark, sf, f"file://{scratch}/files").collect()) == once
