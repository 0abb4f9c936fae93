"""Write pages as WARC archives and read archives back, both as Spark jobs.

Each record is a gzip member of its own. Spark's text writer stores them, so
archives land on any file system that Spark writes to, and a lost executor's
files are written again; the line end it puts after each record is an empty
gzip member, which readers pass over. Pages with the same payload as an
earlier one are stored as revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .warc_records import END, Gap, compress_member, read_archive, read_headers, record_bytes

# Shorter payloads are stored in full even if they repeat.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 1000
# Payload bytes of the records that leave the reader together.
BATCH_BYTES = 16 * 1024 * 1024
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NOT_IN_HEADERS = re.compile(r"[\x00-\x20\x7f]")
RECORD_TYPE = ("file string, start long, end long, gap string, page_id long, url string, record_type string, "
               "refers_to long, payload_digest string, payload_bytes long, payload binary")


def page_record(page_id: int | None, url: str | None, html: str | None, first: int | None, date: str) -> bytes:
    """The record of one page; first is the page whose payload it repeats, if any."""
    payload = (html or "").encode()
    headers = {"WARC-Type": "response" if first is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
               "Content-Type": "application/http;msgtype=response",
               "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}"}
    if url:
        headers["WARC-Target-URI"] = NOT_IN_HEADERS.sub(lambda c: f"%{ord(c[0]):02X}", url)
    if first is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{first}>"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record_bytes(headers, http.encode() + (payload if first is None else b""))


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", date: datetime | None = None) -> None:
    """Write one record for each page into archives below path, a new folder.

    page_id is a whole number; a null one is stored without a number, and rows
    that share one each get their own record. A null page has an empty payload,
    a null url no target. Other columns are not stored.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
                         F.sha2(html, 256).alias("digest"))
    payloads = pages.filter(F.octet_length("html") >= REVISIT_BYTES).select("page_id", "digest")
    repeated = payloads.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = payloads.join(repeated, "digest").filter("page_id != first")
    revisits = revisits.select("page_id", "digest", "first").distinct()

    @F.arrow_udf("binary")
    def record(page_ids: pa.Array, urls: pa.Array, texts: pa.Array, firsts: pa.Array) -> pa.Array:
        rows = zip(page_ids, urls, texts, firsts, strict=True)
        return pa.array((compress_member(page_record(*[v.as_py() for v in row], stamp)) for row in rows), pa.binary())

    (pages.join(revisits, ["page_id", "digest"], "left")
     .select(record("page_id", "url", "html", "first").cast("string"))
     .write.option("lineSep", compress_member(b"").decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def page_number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record below path, and one for each stretch of bytes that could not be read.

    Rows of lost bytes have their reason in gap and nulls in the record's
    columns; start and end give the place in the file. payload_digest and
    payload_bytes are computed from a response's payload, and taken from the
    headers of a revisit, which holds none. payloads=False leaves the payload
    column null.
    """
    def rows_of(file: str, content: bytes) -> Iterator[dict]:
        for part in read_archive(content):
            row = {"file": file, "start": part.start, "end": part.end}
            if isinstance(part, Gap):
                yield row | {"gap": part.reason}
                continue
            head, _, payload = part.block.partition(END)
            kind = part.headers.get("warc-type")
            row |= {"page_id": page_number(part.headers.get("warc-record-id")), "url": part.headers.get("warc-target-uri"),
                    "record_type": kind, "refers_to": page_number(part.headers.get("warc-refers-to"))}
            if kind == "revisit":
                length = read_headers(head).get("content-length", "")
                row |= {"payload_digest": part.headers.get("warc-payload-digest", "").removeprefix("sha256:"),
                        "payload_bytes": int(length) if length.isdigit() else None}
            else:
                row |= {"payload_digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload),
                        "payload": payload if payloads else None}
            yield row

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for row in rows_of(file.as_py(), content.as_py()):
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 1000
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([
        ("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("gap", pa.string()),
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, RECORD_TYPE)
