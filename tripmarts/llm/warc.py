"""Web archives: writing pages as WARC records, and a sequential reader.

Every record is a gzip member of its own. The reader inflates an archive piece by piece, frames
records by their content length and verifies the digest of every payload. Pages whose payload is
equal to that of an earlier one are stored as revisits, which refer to it and have no payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.storage import Scratch
from tripmarts.sources.scans import arrow_path
from tripmarts.sources.tables import read_table

ARCHIVE_BYTES = 1 << 30
"""Compressed size from which a task begins another archive."""

COMMON = 1000
"""Payloads, from the most common on, that are sent to all tasks; any other has less than a thousandth of the pages."""

PIECE = 1 << 20
DATE = "2000-01-01T00:00:00Z"
"""Date of records whose page has none."""

PAGE_RECORDS = ("response", "revisit")
"""Types of records that hold a page; archives begin with one about themselves and may hold requests and notes."""

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """A record that is cut short, wrongly framed or not what its digest says."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "replace")


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page/{page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One compressed record: a response, or a revisit if another page has the same payload."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else record_id(page_id),
              "WARC-Refers-To": record_id(refers_to) if refers_to is not None else None,
              "WARC-Date": DATE, "WARC-Target-URI": url, "Page-ID": page_id, "Refers-To-Page-ID": refers_to,
              "WARC-Profile": PROFILE if refers_to is not None else None,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_headers("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """Inflated gzip members of a stream, which is read a piece at a time."""
    unpacker, parts, data = zlib.decompressobj(wbits=31), [], stream.read(PIECE)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(wbits=31), []
        data = data or stream.read(PIECE)
    if any(parts):
        raise DamagedArchive("the archive ends within a record")


def _parsed(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of each record in turn."""
    for member in _members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _parsed(head)
        size = int(fields.get("content-length", -1))
        if not head.startswith(b"WARC/") or size < 0 or rest[size:] != b"\r\n\r\n":
            raise DamagedArchive(f"record {fields.get('warc-record-id')} does not have the length that it states")
        http, _, payload = rest[:size].partition(b"\r\n\r\n")
        stated = fields.get("warc-payload-digest", "")
        if fields.get("warc-type") == "response" and stated.startswith("sha1:") and stated != f"sha1:{payload_digest(payload)}":
            raise DamagedArchive(f"the payload of record {fields.get('warc-record-id')} does not have its digest")
        yield fields, _parsed(http), payload


def _writer(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = arrow_path(folder)
        files.create_dir(root, recursive=True)
        out, name, size, count = None, "", 0, 0
        for batch in batches:
            for page in batch.itertuples(index=False):
                if out is None:
                    # A task that is tried again writes new names; only archives of finished tasks are listed.
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                packed = record(page.page_id and int(page.page_id), page.url, (page.html or "").encode("utf-8", "replace"),
                                page.refers_to and int(page.refers_to))
                out.write(packed)
                size, count = size + len(packed), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [count]})

    return run


def _reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def row(fields: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
        number = [int(fields[k]) if k in fields else None for k in ("page-id", "refers-to-page-id")]
        revisit, size = fields["warc-type"] == "revisit", http.get("content-length", "")
        digest = fields.get("warc-payload-digest", "" if revisit else f"sha1:{payload_digest(payload)}")
        return (number[0], fields.get("warc-target-uri"), len(payload) if not revisit else int(size) if size.isdigit() else None,
                digest.rpartition(":")[2] or None, fields["warc-type"], number[1], None if revisit else payload)

    for batch in batches:
        for archive in batch["archive"]:
            files, path = arrow_path(archive)
            with files.open_input_stream(path, compression=None) as stream:
                held, size = [], 0
                for found in records(stream):
                    if found[0].get("warc-type") not in PAGE_RECORDS:
                        continue
                    held.append(row(*found))
                    size += len(found[2]) + 500
                    if size >= 8 * PIECE:
                        yield _frame(held)
                        held, size = [], 0
                yield _frame(held)


_COLUMNS = {"page_id": "Int64", "url": "object", "payload_bytes": "Int64", "payload_digest": "object",
            "record_type": "object", "refers_to": "Int64", "payload": "object"}


def _frame(rows: list[tuple]) -> pd.DataFrame:
    # Without a type of its own a column with NULLs becomes floating, which rounds large ids.
    return pd.DataFrame(rows, columns=list(_COLUMNS), dtype=object).astype(_COLUMNS)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes page_id, url and html as archives under `folder`; returns archive and records of each.

    Of pages with equal payloads the one with the smallest id is stored and the others revisit it.
    Pages without an id, and repeated rows of the stored page, are stored in full where nothing smaller
    has their payload. A NULL html is an empty payload. The result must be stored to take effect once.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("digest"))
    repeated = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # The most common payloads are looked up where their pages are read, so that none gathers in one task.
    common = repeated.orderBy(F.desc("n"), "digest").limit(COMMON)
    looked_up = pages.join(F.broadcast(common.withColumn("is_common", F.lit(True))), "digest", "left")
    others = (looked_up.where("is_common is null").drop("first", "n")
              .join(repeated.join(F.broadcast(common), "digest", "left_anti"), "digest", "left"))
    # Ids travel as text: pandas rounds whole numbers beside NULLs.
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to")
    listed = [rows.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", refers_to)
              for rows in (looked_up.where("is_common"), others)]
    return listed[0].unionByName(listed[1]).mapInPandas(_writer(folder), "archive string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """All pages in the archives named in column `archive`, whoever wrote them; other records are passed over.

    Returns page_id, url, payload_bytes and payload_digest (of the full payload, for revisits too),
    record_type, refers_to and payload (NULL for revisits). Records of other writers have no page_id and
    refers_to, and their revisits may not state size or digest. A damaged record stops the job.
    """
    return archives.select("archive").mapInPandas(
        _reader, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, payload binary")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to archives in the shared folder and reads them back."""
    scratch = Scratch(spark)
    pages = read_table(spark, source_dir, "pages")
    listed = scratch.keep("archive_list", write_archives(pages, scratch.folder("archives")))
    spread = listed.repartition(max(1, listed.count()), "archive")
    return read_archives(spread).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
