"""Web archives in ZIP packages: written by one job, read record by record.

A package is a ZIP file whose members are stored without compression:
``archive/data.warc.gz`` holds WARC records, each compressed by itself, and
``indexes/index.cdx`` lists every record's place. A reader needs only the
package's directory and index to read single records by their byte range; no
member is ever unpacked. Packages over 4 GB or of over 65,535 members use the
ZIP64 directory.

Of records with the same payload only one stores it, as a response; the others
are revisits that name it and keep just its HTTP header.
"""

from __future__ import annotations

import base64
import gzip
import io
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Compressed bytes after which a package is closed.
PACKAGE_BYTES = 32 << 20
_RECORD_ID = "<urn:record:{}>"
_RECORDS = "id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"


def _record(id_: int, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID.format(id_),
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        head |= {
            "WARC-Refers-To": _RECORD_ID.format(refers_to),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 3, mtime=0)


def _package(records: list[bytes]) -> bytes:
    """A ZIP file without its last byte, which is a line feed: the text writer
    ends each row with one, and here it serves as the archive's comment."""
    out, at, lines = io.BytesIO(), 0, []
    for r in records:
        lines.append(f"{at} {len(r)}\n")
        at += len(r)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(zipfile.ZipInfo(DATA), b"".join(records))
        z.writestr(zipfile.ZipInfo(INDEX), "".join(lines))
        z.comment = b"\n"
    return out.getvalue()[:-1]


def _packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, size = [], 0
    row = lambda: pa.record_batch([pa.array([_package(records)], pa.binary())], names=["package"])
    for batch in batches:
        for values in zip(*(c.to_pylist() for c in batch.columns)):
            records.append(_record(*values))
            size += len(records[-1])
            if size >= PACKAGE_BYTES:
                yield row()
                records, size = [], 0
    if records:
        yield row()


def write_packages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 0
) -> None:
    """Write one record per row of ``pages`` into packages under ``folder``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the largest id is the response that the others revisit; smaller
    payloads are always stored. A null payload is empty, and rows without an id
    are left out, as nothing could refer to them. An id that repeats with one
    payload gives as many records.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    large = F.octet_length("payload") >= min_revisit_bytes
    firsts = rows.where(large).groupBy("sha1").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = rows.join(firsts.select("sha1", "first"), "sha1", "left").select(
        "id", "url", "payload", "sha1", F.when(F.col("first") != F.col("id"), F.col("first"))
    )
    marked.mapInArrow(_packages, "package binary").select(F.col("package").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder)


class Member(NamedTuple):
    name: str
    start: int
    size: int


def members(file: BinaryIO, size: int) -> list[Member]:
    """Stored members of a ZIP file with the place of their bytes, from its
    central directory. Compressed members cannot be read by range and are left
    out; a file without a directory is an error."""
    tail_at = max(0, size - 65557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<10xHII", tail, end)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        file.seek(tail_at + end - 20)
        (wide,) = struct.unpack("<8xQ4x", file.read(20))
        file.seek(wide)
        count, length, start = struct.unpack("<32xQQQ", file.read(56))
    file.seek(start)
    directory, at, found = file.read(length), 0, []
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra, end_extra = at + 46 + n_name, at + 46 + n_name + n_extra
        while extra + 4 <= end_extra:
            kind, n = struct.unpack_from("<HH", directory, extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                full, packed, local = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, local))
            extra += 4 + n
        if method == zipfile.ZIP_STORED:
            found.append(Member(name, local, packed))
        at = end_extra + n_comment
    return found


def _start_of_bytes(file: BinaryIO, member: Member) -> int:
    file.seek(member.start)
    n_name, n_extra = struct.unpack("<26xHH", file.read(30))
    return member.start + 30 + n_name + n_extra


def _read_range(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def _parse(record: bytes) -> tuple:
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    number = lambda x: int(x.strip("<>").rpartition(":")[2]) if x else None
    stored = fields["WARC-Type"] == "response"
    return (
        number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
        fields["WARC-Payload-Digest"].removeprefix("sha1:"), length, number(fields.get("WARC-Refers-To")), payload if stored else None,
    )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    names = [x.split()[0] for x in _RECORDS.split(", ")]
    for batch in batches:
        for path, size in zip(*(c.to_pylist() for c in batch.columns)):
            where, inner = fs.FileSystem.from_uri(path)
            with where.open_input_file(inner) as file:
                found = {m.name: m for m in members(file, size)}
                index = found[INDEX]
                places = _read_range(file, _start_of_bytes(file, index), index.size).decode().splitlines()
                data, rows, held = _start_of_bytes(file, found[DATA]), [], 0
                for at, n in (map(int, line.split()) for line in places):
                    rows.append(_parse(_read_range(file, data + at, n)))
                    held += n
                    if held > 1 << 20:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record in the packages under ``folder``: id, url,
    record_type, payload_digest (base32 SHA-1), payload_bytes, refers_to and
    payload (null for revisits). A folder without packages gives no rows."""
    packages = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    return packages.mapInArrow(_records, _RECORDS)
