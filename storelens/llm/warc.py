"""Writing web pages to WARC archives and reading archives back.

An archive is a sequence of records, each compressed as a gzip member of its own.
The reader inflates a file piece by piece, cuts the stream into records by their
declared content lengths, and checks the digest of each record.  It holds one
record at a time, never an archive.

Tasks write and read archives on the shared file system through Arrow's file
systems.  Each attempt of a task writes files of new names, and a table in the same
folder lists those of the attempts that succeeded.  A repeated or speculative task
thus leaves at most unlisted files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.shared import columns_of, slices, stored
from storelens.session import work_dir
from storelens.sources.catalog import read_table

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A capture date, as records need one and pages carry none.
UNDATED = "1970-01-01T00:00:00Z"
READ_BYTES = 1 << 20


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path, and the path there.  Spark writes local ones with one slash."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


@dataclass(frozen=True)
class Record:
    """A WARC record: its header fields by lower-case name, and its block."""

    fields: dict[str, str]
    block: bytes


def write_record(fields: dict[str, str], block: bytes) -> bytes:
    """A record as one gzip member."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items()),
             f"WARC-Block-Digest: sha1:{digest(block)}", f"Content-Length: {len(block)}"]
    squeeze = zlib.compressobj(4, wbits=31)
    return squeeze.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def _members(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a file, each as an iterator over inflated pieces that must be used up."""
    rest = file.read(READ_BYTES)

    def inflated() -> Iterator[bytes]:
        nonlocal rest
        inflate = zlib.decompressobj(wbits=31)
        while not inflate.eof:
            if not rest and not (rest := file.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            piece = inflate.decompress(rest, READ_BYTES)
            rest = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
            if piece:
                yield piece

    while rest or (rest := file.read(READ_BYTES)):
        yield inflated()


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order.  A record that is cut off, misframed or damaged raises an error."""
    for pieces in _members(file):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            try:
                data += next(pieces)
            except StopIteration:
                raise ValueError("a record has no end of its header") from None
        version, *lines = bytes(data[:end]).decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("a record doesn't start with its version")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        del data[:end + 4]
        for piece in pieces:
            data += piece
        if len(data) != length + 4 or data[length:] != b"\r\n\r\n":
            raise ValueError("a record's length differs from the declared one")
        block = bytes(data[:length])
        if fields.get("warc-block-digest", expected := f"sha1:{digest(block)}") != expected:
            raise ValueError("a record's digest differs from the declared one")
        yield Record(fields, block)


def _page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": UNDATED,
              "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if page_id is not None:
        fields["X-Page-ID"] = str(page_id)
    if url is not None:
        fields["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is None:
        return write_record(fields, http + payload)
    return write_record(fields | {"WARC-Profile": IDENTICAL_PAYLOAD, "X-Refers-To-Page-ID": str(refers_to)}, http)


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages as ``page_id``, ``url``, ``payload`` and ``refers_to``: the smallest page id with the same payload.

    ``refers_to`` is null for that page itself, and for payloads of fewer than ``least_bytes``.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_hash"))
    repeated = (keyed.where(F.length("payload") >= least_bytes).groupBy("payload_hash")
                .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1 and original is not null").select("payload_hash", "original"))
    # As a stored table it can be measured, for a broadcast, or else have a large group's side of the join split.
    joined = keyed.join(stored(repeated, "warc-originals"), "payload_hash", "left")
    return joined.select("page_id", "url", "payload", F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = 32 << 20) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) to archives below ``folder``; return their list.

    The payload is the html in UTF-8, or nothing for null.  Of pages with equal payloads,
    the one with the smallest id is stored whole, and the others as revisits of it.
    Rows that repeat that id are stored whole too; a null id is larger than any other.
    A new archive starts after ``archive_bytes``.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        name, out, size, records = "", None, 0, 0

        def listed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [name], "records": [records], "bytes": [size]})

        for batch in slices(batches):
            for row in zip(*columns_of(batch), strict=True):
                if out is None:
                    name, size, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                data = _page_record(*row)
                out.write(data)
                size, records = size + len(data), records + 1
                if size >= archive_bytes:
                    yield listed()
                    out = None
        if out is not None:
            yield listed()

    return stored(with_originals(pages, least_bytes).mapInArrow(
        written, "archive string, records long, bytes long"), "warc-list")


def read_archives(archives: DataFrame, folder: str, task_bytes: int = 32 << 20) -> DataFrame:
    """The page records of listed archives, verified against their digests.

    ``archives`` is what ``write_archives`` returns.  A task reads about ``task_bytes`` of them.

    A row per record: ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type``, ``refers_to``, and ``html``, which is null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("html", pa.string())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{base}/{name}", compression=None) as file:
                    for record in read_records(file):
                        rows.append(_read_page(record))
                        held += len(record.block)
                        if held > READ_BYTES or len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    total = archives.agg(F.sum("bytes")).first()[0] or 0
    dealt = archives.select("archive").repartition(1 + total // task_bytes)
    return dealt.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                 "record_type string, refers_to long, html string")


def _read_page(record: Record) -> dict:
    fields = record.fields
    head, _, payload = record.block.partition(b"\r\n\r\n")
    sizes = [line for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    whole = fields["warc-type"] == "response"
    if whole and digest(payload) != stated:
        raise ValueError("a payload's digest differs from the declared one")
    page_id, refers_to = fields.get("x-page-id"), fields.get("x-refers-to-page-id")
    return {"page_id": None if page_id is None else int(page_id), "url": fields.get("warc-target-uri"),
            "payload_bytes": int(sizes[0].split(b":")[1]), "payload_digest": stated, "record_type": fields["warc-type"],
            "refers_to": None if refers_to is None else int(refers_to), "html": payload.decode() if whole else None}


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, read these back, and describe each record."""
    folder = work_dir(spark, "warc")
    archives = write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(archives, folder).drop("html", "url")
