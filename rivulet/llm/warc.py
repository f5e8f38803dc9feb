"""Web archives (WARC 1.1): write pages as records, read them back, reassemble segmented records.

A page's reply is stored with chunked transfer framing.  Blocks over ``SEGMENT_BYTES`` are cut
into a first record and continuations, which may lie in any file.  The reader brings the records
of one origin together, orders them by segment number, verifies the total length and takes the
framing off.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.working import join_groups, shuffle_cleanup, write_table
from rivulet.session import run_dir

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 400  # with segments of that size, no file is over 13 MB

_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PARSED = ("record_id string, origin_id string, segment int, total_length long, page_id long, record_type string, "
           "refers_to_record string, payload_digest string, block binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """Transfer framing: each chunk after its length in hexadecimal, then an empty chunk."""
    cuts = (payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in cuts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the two line ends that close it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, first_id: int | None) -> Iterator[bytes]:
    """The records of one page: a response, in segments if it is long, or a revisit of page ``first_id``."""
    digest = payload_digest(payload)
    own = _record_id(page_id, digest)
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
              "X-Page-Id": page_id, "WARC-Payload-Digest": f"sha1:{digest}"}
    if page_id != first_id:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": own, **common,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "WARC-Refers-To": _record_id(first_id, digest)}, b"")
        return
    block = _HEAD + chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    for no, part in enumerate(parts, 1):
        last = {"WARC-Segment-Total-Length": len(block)} if no == len(parts) > 1 else {}
        if no == 1:
            yield _record({"WARC-Type": "response", "WARC-Record-ID": own, **common,
                           "Content-Type": "application/http;msgtype=response",
                           "WARC-Segment-Number": 1 if len(parts) > 1 else None}, part)
        else:
            yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{own}:{no}')}>",
                           "WARC-Date": common["WARC-Date"], "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": no, **last}, part)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive, compressed or not."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        begin = end + 4
        at = begin + int(fields["content-length"])
        yield fields, data[begin:at]
        at += 4


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            page_id, url, html, first_id = (batch.column(c)[row].as_py() for c in ("page_id", "url", "html", "first_id"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(page_records(page_id, url, html.encode(), first_id)), pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one reply per row of ``pages`` (``page_id, url, html``) as gzip-compressed archives under ``path``.

    Of equal payloads the one with the smallest id is stored, the others refer to it.  A null page is empty.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    keyed = pages.withColumn("payload", F.sha1(F.col("html").cast("binary")))
    firsts = keyed.groupBy("payload").agg(F.min("page_id").alias("first_id"))
    records = join_groups(keyed, firsts, "payload").select("page_id", "url", "html", "first_id").mapInArrow(_write, "record binary")
    with shuffle_cleanup(pages.sparkSession):
        (records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n")
         .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("origin_id", pa.string()), ("segment", pa.int32()),
                        ("total_length", pa.int64()), ("page_id", pa.int64()), ("record_type", pa.string()),
                        ("refers_to_record", pa.string()), ("payload_digest", pa.string()), ("block", pa.binary())])

    def number(text: str | None) -> int | None:
        return None if text is None else int(text)

    for batch in batches:
        for content in batch.column("content"):
            rows = [{"record_id": f["warc-record-id"], "origin_id": f.get("warc-segment-origin-id", f["warc-record-id"]),
                     "segment": int(f.get("warc-segment-number", 1)), "total_length": number(f.get("warc-segment-total-length")),
                     "page_id": number(f.get("x-page-id")), "record_type": f["warc-type"],
                     "refers_to_record": f.get("warc-refers-to"),
                     "payload_digest": f.get("warc-payload-digest", "").removeprefix("sha1:") or None, "block": block}
                    for f, block in parse_records(content.as_py())]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = []
        for parts, total, kind in zip(*(batch.column(c) for c in ("parts", "total_length", "record_type"))):
            parts, block = parts.as_py(), None
            if kind.as_py() == "response":
                block = b"".join(p["block"] for p in parts)
                whole = [p["segment"] for p in parts] == list(range(1, len(parts) + 1))
                if not whole or total.as_py() not in (None, len(block)) or (total.as_py() is None and len(parts) > 1):
                    block = None
            if block is not None:
                head, _, body = block.partition(b"\r\n\r\n")
                block = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
            payloads.append(block)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("record_id", "page_id", "record_type", "refers_to_record")),
             pa.array(payloads, pa.binary()),
             pa.array([None if p is None else payload_digest(p) for p in payloads], pa.string())],
            ["record_id", "page_id", "record_type", "refers_to_record", "payload", "payload_digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return ``record_id, page_id, record_type, refers_to_record, payload, payload_digest`` per reply.

    The payload is null for revisits and for replies whose segments are missing or do not add up
    to the stated length.  ``payload_digest`` is computed from the payload as read.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_parse, _PARSED)
    gathered = records.groupBy("origin_id").agg(
        F.max("total_length").alias("total_length"), F.max("page_id").alias("page_id"),
        F.max(F.when(F.col("record_type") != "continuation", F.col("record_type"))).alias("record_type"),
        F.max("refers_to_record").alias("refers_to_record"),
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"))
    return (gathered.withColumnRenamed("origin_id", "record_id")
            .select("record_id", "page_id", "record_type", "refers_to_record", "total_length", "parts")
            .mapInArrow(_reassemble, "record_id string, page_id long, record_type string, refers_to_record string, "
                                     "payload binary, payload_digest string"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, read the archives back and describe each page's reply.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``; a revisit has the
    size and digest of the reply that it refers to.  Rows repeating both id and payload are one reply.
    """
    path = run_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    replies = write_table(read_archives(pages.sparkSession, path).select(
        "record_id", "page_id", "record_type", "refers_to_record", F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest"), "replies")
    stored = replies.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("stored_bytes"), F.col("payload_digest").alias("stored_digest"))
    return replies.join(stored, "refers_to_record", "left").select(
        "page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "stored_digest").alias("payload_digest"), "record_type", "refers_to")
