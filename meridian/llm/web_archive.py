"""Web archives (WARC): a writer with revisit records and a reader that salvages damage.

Archives are series of gzip members, one record each.  Spark's text writer
stores them: the bytes of a member form the value, and an empty gzip member,
which every reader skips, is the separator.  So files are committed as any
other output, on any file system.

The reader checks every record.  Where a check fails it looks for the next valid
member or version line, also within the text of a member, goes on from there,
and reports the bytes between.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import textbytes as tb

RECORDS_PER_FILE = 10_000
_CHUNK = 1 << 16  # compressed bytes read at once
_SEPARATOR = gzip.compress(b"", mtime=0)
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A record as a gzip member; with ``refers_to`` a revisit without the payload."""
    revisit = refers_to is not None
    block = _HTTP if revisit else _HTTP + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", target),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("WARC-Payload-Length", len(payload)),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if revisit:
        fields[3:3] = [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    return gzip.compress(b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


class Part(NamedTuple):
    """A stretch of an archive: a record with its fields and payload, or a gap (``fields`` is None).

    The payload of a gap inside a gzip member is the unreadable part of the member's text.
    """

    start: int
    end: int
    fields: dict[str, str] | None
    payload: bytes


def _record(data: bytes, start: int) -> Part | None:
    """The record whose version line is at ``start``, if it is whole."""
    head_end = data.find(b"\r\n\r\n", start)
    if not data.startswith(b"WARC/1.", start) or head_end < 0:
        return None
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdigit():
        return None
    end = head_end + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    block = data[head_end + 4:end]
    payload = block.partition(b"\r\n\r\n")[2] if "msgtype=response" in fields.get("content-type", "") else block
    stated = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "response" and stated.startswith("sha1:") and stated[5:] != payload_digest(payload):
        return None
    return Part(start, end + 4, fields, payload)


def _inflate(data: bytes, start: int) -> tuple[bytes, int, bool]:
    """The text of the gzip member at ``start`` up to any damage, where reading ended, and whether it is whole."""
    member, text, at, step = zlib.decompressobj(wbits=31), bytearray(), start, _CHUNK
    while not member.eof and at < len(data):
        before = member.copy()
        try:
            text += member.decompress(data[at:at + step])
        except zlib.error:
            if step == 1:
                return bytes(text), at, False
            member, step = before, 1  # a failed call returns nothing, so approach the damage byte by byte
            continue
        at = min(at + step, len(data))
    return bytes(text), at - len(member.unused_data), member.eof


def _member_parts(text: bytes, start: int, end: int) -> list[Part]:
    """All whole records in the text of the member from ``start`` to ``end``, and the gaps between them."""
    found, at, gap = [], 0, 0
    while at < len(text):
        part = _record(text, at)
        if part is None:
            following = _VERSION.search(text, at + 1)
            at = following.start() if following else len(text)
            continue
        if gap < at:
            found.append(Part(start, end, None, text[gap:at]))
        found.append(part._replace(start=start, end=end))
        at = gap = part.end
    if gap < len(text):
        found.append(Part(start, end, None, text[gap:]))
    return found


def read_parts(data: bytes) -> Iterator[Part]:
    """All whole records of an archive in order, and the gaps between them.

    Records and gaps inside a gzip member have the member's place.
    """
    at = gap = 0
    salvaged: list[Part] = []  # from the last damaged member, which was read up to ``gap``
    while at < len(data):
        found: list[Part] = []
        end, whole = None, True
        if data.startswith(b"\x1f\x8b\x08", at):
            text, stop, whole = _inflate(data, at)
            found = _member_parts(text, at, stop)
            if any(p.fields is not None for p in found) or (whole and not text):
                end = stop
        elif part := _record(data, at):
            found, end = [part], part.end
        if end is not None:
            if gap < at:
                yield Part(gap, at, None, b"")
            elif gap > at:  # a member without compression shows its records a second time
                found = [p for p in found if (p.fields, p.payload) not in [(s.fields, s.payload) for s in salvaged]]
            yield from found
            gap = max(gap, end)
        if end is None or not whole:
            # The next member may begin before the place where the damage was noticed.
            salvaged = found if end is not None else salvaged
            following = _NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
        else:
            at = end
    if gap < len(data):
        yield Part(gap, len(data), None, b"")


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one record per row of (page_id, url, html).

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with
    the largest ``page_id`` is a response and the others are revisits of it.
    A null html is an empty payload.  Rows that repeat the largest id are all
    responses; a page without an id revisits, unless no equal page has one.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.unhex(F.sha1("html")))
    first = (keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
             .agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    newest = F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    rows = keyed.join(first, "digest", "left").select("page_id", "url", "html", newest.alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.text_batches(batches, "html"):
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")]
            members = [make_record(i, url, html.encode(), to, date) for i, url, html, to in zip(*columns)]
            yield pa.RecordBatch.from_pydict({"value": pa.array(members, pa.binary())})

    (tb.map_arrow(rows, run, "value binary").select(F.col("value").cast("string")).write
     .option("encoding", "ISO-8859-1").option("lineSep", _SEPARATOR.decode("latin-1"))
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record or gap of every archive in ``path``.

    Columns: archive, start, end (bytes in the archive), record_type (null for
    a gap of unreadable bytes), record_id, url, refers_to, payload_digest,
    payload_bytes (both of the full payload, also for revisits), payload (null
    for revisits, gaps, and without ``payload``).  Gaps inside a gzip member
    have the member's place and their unreadable bytes as payload_bytes.
    """
    schema = ("archive string, start long, end long, record_type string, record_id string, url string, "
              "refers_to string, payload_digest string, payload_bytes long, payload binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for part in read_parts(data.as_py()):
                    f = part.fields or {}
                    kind = f.get("warc-type")
                    length = f.get("warc-payload-length", str(len(part.payload)))
                    rows.append({
                        "archive": name, "start": part.start, "end": part.end, "record_type": kind,
                        "record_id": f.get("warc-record-id"), "url": f.get("warc-target-uri"),
                        "refers_to": f.get("warc-refers-to"),
                        "payload_digest": f.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        "payload_bytes": int(length) if (part.fields or part.payload) and length.isdigit() else None,
                        "payload": part.payload if payload and kind not in (None, "revisit") else None})
                    size += len(part.payload)
                    if size > tb.SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    text, long = pa.string(), pa.int64()
    arrow = pa.schema([("archive", text), ("start", long), ("end", long), ("record_type", text), ("record_id", text),
                       ("url", text), ("refers_to", text), ("payload_digest", text), ("payload_bytes", long),
                       ("payload", pa.binary())])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return tb.map_arrow(files, run, schema)
