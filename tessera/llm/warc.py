"""Write and read WARC archives; damaged ones give back every record that is still whole.

A reader that trusts its archives stops at the first bad byte. This one checks
every record (compression checksum, header, length and digest) and, when a
check fails, searches on for the next place where a compressed member or a
version line starts a valid record. The bytes in between are reported as a gap.
Archives are read in pieces, so memory follows the largest record, not the file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, read_table, run_dir

_READ = 1 << 20
_BATCH = 16 << 20
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_LONGEST_START = 10
_HEADER_LIMIT = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = """file string, position bigint, bytes bigint, problem string, record_type string, record_id string,
url string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"""


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response holding the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{quote(record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\s%]", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": refers_to and f"<urn:page:{quote(refers_to)}>",
        "WARC-Profile": refers_to and _REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as compressed WARC files into ``folder``, one file per task.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest page_id is stored and the others refer to it; rows that repeat
    its id are stored as well. A null html is an empty payload. Returns the
    files with their number of records. ``folder`` must be storage that all
    executors reach, given as a path or URI.
    """
    text = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    whole = pages.select("page_id", "url", text.alias("payload"), F.sha2(text, 256).alias("digest"))
    first = whole.where(F.length("payload") >= least_bytes).groupBy(F.col("digest").alias("_digest")).agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("_n")
    )
    # Few payloads repeat. Stored, their table has a known size: it is broadcast, or a very common payload is split.
    first = materialize(first.where("_n > 1").drop("_n"), run_dir(pages.sparkSession, "payloads"))
    known = whole.join(first, F.col("digest") == F.col("_digest"), "left")
    rows = known.select(
        F.col("page_id").cast("string").alias("id"), "url", "payload", "digest",
        F.when(F.col("page_id") != F.col("first"), F.col("first")).cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():05d}.warc.gz"
        partial, out, count = f"{root}/.{name}.{task.taskAttemptId()}", None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(partial, compression=None)
                text = record(row.id or "", row.url, row.payload, row.digest, row.refers_to, date)
                out.write(gzip.compress(text, 6, mtime=0))
                count += 1
        if out is not None:
            out.close()
            store.move(partial, f"{root}/{name}")  # complete files only, also after a task ran twice
            yield pd.DataFrame({"file": [f"{folder}/{name}"], "records": [count]})

    return materialize(rows.mapInPandas(write, "file string, records bigint"), run_dir(pages.sparkSession, "archives"))


class _Broken(ValueError):
    """What stands at the current place is not a whole record."""


class _Archive:
    """The part of an archive that is being looked at; ``data`` starts at byte ``at`` of the file."""

    def __init__(self, file):
        self.file, self.data, self.at = file, bytearray(), 0

    def more(self) -> bool:
        found = self.file.read(_READ)
        self.data += found
        return bool(found)

    def drop(self, count: int) -> None:
        del self.data[:count]
        self.at += count

    def member(self) -> tuple[bytes, int]:
        """The compressed member that starts here, unpacked, and its length in the file."""
        unpack, parts, fed = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            if fed == len(self.data) and not self.more():
                raise _Broken("the file ends inside a record")
            piece = bytes(self.data[fed : fed + _READ])
            try:
                parts.append(unpack.decompress(piece))
            except zlib.error as error:
                raise _Broken(str(error)) from error
            fed += len(piece)
        return b"".join(parts), fed - len(unpack.unused_data)

    def plain(self) -> tuple[bytes, int]:
        """The uncompressed record that starts here, and its length."""
        while (head := self.data.find(b"\r\n\r\n")) < 0:
            if len(self.data) > _HEADER_LIMIT or not self.more():
                raise _Broken("the header has no end")
        length = head + 8 + _content_length(_fields(bytes(self.data[:head])))
        while len(self.data) < length:
            if not self.more():
                raise _Broken("the file ends inside a record")
        return bytes(self.data[:length]), length

    def to_next_start(self) -> bool:
        """Go to the next place behind this one where a record may start."""
        self.drop(1)
        while not (found := _START.search(self.data)):
            self.drop(max(len(self.data) - _LONGEST_START, 0))
            if not self.more():
                self.drop(len(self.data))
                return False
        self.drop(found.start())
        return True


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _content_length(fields: dict[str, str]) -> int:
    if not re.fullmatch(r"\d{1,18}", fields.get("content-length", ""), re.A):
        raise _Broken("the header has no length")
    return int(fields["content-length"])


def _matches(digest: str | None, block: bytes) -> bool:
    """Whether ``block`` has the digest; unknown kinds of digest cannot be checked and pass."""
    name, _, value = (digest or "").partition(":")
    if name.lower() not in ("sha1", "sha256", "md5"):
        return True
    found = hashlib.new(name.lower(), block)
    return value.lower() in (found.hexdigest(), base64.b32encode(found.digest()).decode().lower())


def _parse(text: bytes) -> dict:
    head, _, rest = text.partition(b"\r\n\r\n")
    if not re.match(rb"WARC/1\.[01]\r\n", head):
        raise _Broken("no version line")
    fields = _fields(head)
    length = _content_length(fields)
    block = rest[:length]
    if len(block) < length or rest[length:] != b"\r\n\r\n":
        raise _Broken("the length does not fit")
    if not _matches(fields.get("warc-block-digest"), block):
        raise _Broken("the digest does not fit")
    kind, payload, size = fields.get("warc-type"), block, length
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            size = int(_fields(http).get("content-length") or 0)
    named = fields.get("warc-payload-digest")
    digest = named.partition(":")[2] if kind == "revisit" and named else hashlib.sha256(payload).hexdigest()
    url = fields.get("warc-target-uri")
    return {
        "record_type": kind, "record_id": _page(fields.get("warc-record-id")), "url": url and unquote(url),
        "refers_to": _page(fields.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest, "payload": payload,
    }


def _page(uri: str | None) -> str | None:
    return unquote((uri or "").strip("<>").removeprefix("urn:page:")) or None


def salvage(file) -> Iterator[dict]:
    """All whole records of an open archive in order, and a row with ``problem`` for each gap between them."""
    archive, gap = _Archive(file), None
    archive.more()
    going = bool(archive.data)
    while going:
        try:
            text, length = archive.member() if archive.data[:2] == b"\x1f\x8b" else archive.plain()
            found = _parse(text)
        except _Broken as problem:
            gap = gap or (archive.at, str(problem))
            going = archive.to_next_start()
            continue
        if gap:
            yield {"position": gap[0], "bytes": archive.at - gap[0], "problem": gap[1]}
            gap = None
        yield {"position": archive.at, "bytes": length, **found}
        archive.drop(length)
        going = bool(archive.data) or archive.more()
    if gap:
        yield {"position": gap[0], "bytes": archive.at - gap[0], "problem": gap[1]}


def read_archives(files: DataFrame, payload: bool = True) -> DataFrame:
    """Records and gaps of the archives named in ``files`` (file), one task per archive.

    A gap has a ``problem`` and no record; a record has none. Without
    ``payload`` the payloads are only measured and checked, not returned.
    """
    names = [c.split()[0] for c in RECORDS.split(",")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["file"]):
            store, name = _open(path)
            with store.open_input_stream(name, compression=None) as file:
                rows, held = [], 0
                for row in salvage(file):
                    if not payload:
                        row.pop("payload", None)
                    rows.append({"file": path, **row})
                    held += 200 + len(row.get("payload") or b"")
                    if held >= _BATCH:
                        yield _frame(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _frame(rows, names)

    return files.select("file").repartition(max(files.count(), 1)).mapInPandas(read, RECORDS)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    """A frame of objects, so that missing numbers stay missing."""
    return pd.DataFrame({n: pd.Series([row.get(n) for row in rows], dtype="object") for n in names})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives say about every page of ``folder`` after they were written and read back."""
    files = write_archives(read_table(spark, folder, "pages"), f"{run_dir(spark, 'warc')}")
    found = read_archives(files, payload=False).where("problem IS NULL")
    return found.select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )
