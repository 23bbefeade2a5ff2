"""Web archives (WARC 1.1): writing with revisit records, and salvage reading.

The writer stores every payload once: of the pages that share one, the page with
the largest ID holds it, and the others become revisit records that refer to it.
The reader checks each record it meets. Where a check fails, it looks for the
next place at which a whole record can be read, goes on there, and reports the
bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import tempfile
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.session import cut_lineage, work_dir
from civicledger.sources.tables import table_path

#: An archive file is closed when it holds so many bytes.
ARCHIVE_BYTES = 64 << 20
#: Bytes read at a time, and those of a header.
READ_BYTES, HEADER_BYTES = 1 << 20, 1 << 16
#: Bytes of a gzip member's content that are held in memory; more go to a temporary file.
MEMBER_BYTES = 32 << 20
RECORD_PREFIX = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = "path string, records long, bytes long"
RECORDS = ("path string, offset long, length long, inner_offset long, inner_length long, problem string, "
           "record_type string, record_id string, refers_to string, uri string, payload_digest string, payload_bytes long, payload binary")
ROWS = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                  for name, kind in map(str.split, RECORDS.split(", "))])


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id, url: str | None, payload: bytes, digest: str, size: int, refers_to) -> bytes:
    """One record as a gzip member. A revisit keeps the payload's digest and
    length, not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    uri = quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_PREFIX}{'' if page_id is None else page_id}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{RECORD_PREFIX}{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to
    archive files in ``folder``; returns their paths, record counts and sizes.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the
    largest ``page_id`` is stored as a response and the others as revisits of it;
    rows repeated with that ID are all responses. A null ``html`` is an empty
    payload, a null ``url`` becomes ``about:blank``, and a page without an ID is a
    response unless another page holds the same payload. Other columns are
    ignored. Executors write the files through the folder's file system, under
    new names for each attempt; only files in the returned table count.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    held = (pages.filter(F.length("payload") >= min_bytes)
            .groupBy("digest").agg(F.max("page_id").alias("holder")))
    records = pages.join(held, "digest", "left").select(
        "page_id", "url", "digest", F.length("payload").alias("size"),
        F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")).alias("refers_to"),
        "payload").withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, count, size = "", None, 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record_bytes(None if pd.isna(row.page_id) else int(row.page_id), row.url,
                                    row.payload or b"", base64.b32encode(row.digest).decode(), row.size,
                                    None if pd.isna(row.refers_to) else int(row.refers_to))
                out.write(data)
                count, size = count + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame([(f"{folder}/{name}", count, size)], columns=["path", "records", "bytes"])
        if out is not None:
            out.close()
            yield pd.DataFrame([(f"{folder}/{name}", count, size)], columns=["path", "records", "bytes"])

    return cut_lineage(records.mapInPandas(write, FILES))


class Archive:
    """Random access to a file's bytes, one stretch of them in memory at a time."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.start, self.stretch = 0, b""

    def read(self, at: int, length: int) -> bytes:
        if not (self.start <= at and at + length <= self.start + len(self.stretch)):
            self.start, self.stretch = at, self.file.read_at(min(max(length, READ_BYTES), self.size - at), at)
        return self.stretch[at - self.start: at - self.start + length]

    def some(self, at: int) -> bytes:
        """Up to ``HEADER_BYTES`` bytes from ``at`` on, as many as are at hand."""
        if not self.start <= at < self.start + len(self.stretch):
            self.read(at, 1)
        return self.stretch[at - self.start: at - self.start + HEADER_BYTES]


def read_member(archive: Archive, at: int) -> tuple[Archive, int]:
    """The content of the gzip member at ``at``, checksum verified, and its end."""
    member, content, end = zlib.decompressobj(31), tempfile.SpooledTemporaryFile(MEMBER_BYTES), at
    while not member.eof:
        if end >= archive.size:
            raise ValueError("member is cut off")
        data = archive.some(end)
        content.write(member.decompress(data))
        end += len(data) - len(member.unused_data)
    return Archive(pa.PythonFile(content, "r")), end


def read_header(read, size: int) -> bytes:
    """The bytes of a record's header, which ends at the first blank line. One cut
    off by the next record's version line is none."""
    head, stop = bytearray(), -1
    if re.fullmatch(rb"WARC/1\.\d\r\n", read(0, min(10, size))):
        while stop < 0 and (more := read(len(head), min(HEADER_BYTES, size - len(head)))):
            seen = max(0, len(head) - 11)
            head += more
            stop = head.find(b"\r\n\r\n", seen)
            if re.search(rb"\r\nWARC/1\.\d\r\n", head[seen:stop + 2 if stop >= 0 else None]):
                raise ValueError("header is cut off")
    if stop < 0:
        raise ValueError("no record header")
    return bytes(head[:stop])


def parse_record(read, size: int) -> tuple[dict, int]:
    """A record's fields and length. ``read(at, length)`` gives its bytes, of
    which there are ``size`` at most."""
    head = read_header(read, size)
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no content length")
    length, start = int(headers["content-length"]), len(head) + 4
    if start + length + 4 > size:
        raise ValueError("record is cut off")
    if read(start + length, 4) != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = read(start, length)
    if (told := headers.get("warc-block-digest", "")).startswith("sha1:") and told[5:] != sha1_base32(block):
        raise ValueError("block does not match its digest")
    kind = headers.get("warc-type", "")
    http, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    digest, told = sha1_base32(payload), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    count = len(payload)
    if kind == "revisit":
        full = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        digest, count, payload = told, int(full[1]) if full else None, None
    elif told and told != digest:
        raise ValueError("payload does not match its digest")
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    return {"record_type": kind, "record_id": bare("warc-record-id"), "refers_to": bare("warc-refers-to"),
            "uri": headers.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": count,
            "payload": payload}, start + length + 4


def rows_at(archive: Archive, at: int) -> tuple[Iterator[dict], int]:
    """The record at ``at``, or all records and gaps of the gzip member there, and
    the place after it."""
    if archive.read(at, min(2, archive.size - at)) != b"\x1f\x8b":
        fields, length = parse_record(lambda a, n: archive.read(at + a, n), archive.size - at)
        return iter([{"offset": at, "length": length, **fields}]), at + length
    content, end = read_member(archive, at)
    rows, first = salvaged(content), []
    for row in rows:
        first.append(row)
        if "problem" not in row:
            break
    else:
        raise ValueError(first[0]["problem"] if first else "member is empty")
    return ({**row, "offset": at, "length": end - at, "inner_offset": row["offset"], "inner_length": row["length"]}
            for row in chain(first, rows)), end


def next_start(archive: Archive, at: int) -> int:
    """The next place at or after ``at`` that looks like a record's start."""
    while at < archive.size:
        data = archive.read(at, min(READ_BYTES, archive.size - at))
        if found := re.search(rb"\x1f\x8b\x08|WARC/1\.\d\r\n", data):
            return at + found.start()
        at += max(1, len(data) - 9) if at + len(data) < archive.size else len(data)
    return archive.size


def salvaged(archive: Archive) -> Iterator[dict]:
    """All readable records in order, and the gaps between them."""
    at = 0
    while at < archive.size:
        start, problem, rows = at, None, None
        while at < archive.size:
            try:
                rows, end = rows_at(archive, at)
                break
            except (ValueError, zlib.error) as error:
                problem = problem or str(error)
                at = next_start(archive, at + 1)
        if at > start:
            yield {"offset": start, "length": at - start, "problem": problem}
        if rows is not None:
            yield from rows
            at = end


def salvage(path: str) -> Iterator[dict]:
    """The records and gaps of the archive at ``path``."""
    store, inner = fs.FileSystem.from_uri(path)
    for row in salvaged(Archive(store.open_input_file(inner))):
        yield {"path": path, **row}


def read_archives(paths: DataFrame) -> DataFrame:
    """The records and gaps of the archives named in column ``path``.

    A record has its place in the file, type, IDs without brackets, payload with
    digest and length; a revisit has those of the payload it stands for, but no
    payload. A gap is a row with a ``problem`` (the first check that failed) and
    null record fields; no byte of a file is in neither. Empty files have no rows.
    What a gzip member holds has the member's place in the file, and its own in the
    member's content as ``inner_offset`` and ``inner_length``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                for row in salvage(path):
                    held.append(row)
                    size += len(row.get("payload") or b"")
                    if size >= READ_BYTES * 8 or len(held) >= 5000:
                        yield pa.RecordBatch.from_pylist(held, ROWS)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, ROWS)

    tasks = paths.sparkSession.sparkContext.defaultParallelism
    return paths.select("path").repartition(max(tasks, paths.count()), "path").mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and read the archives back: what each page's record says.

    The archives go to ``folder``, by default a new one under the shared
    checkpoint folder.
    """
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    files = write_archives(pages, folder or work_dir(spark, "archives"))
    number = lambda c: F.expr(f"try_cast(substring({c}, {len(RECORD_PREFIX) + 1}) AS bigint)")
    return (read_archives(files).filter("problem IS NULL")
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    number("refers_to").alias("refers_to")))
