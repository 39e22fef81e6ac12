"""Write web pages to WARC archives and read them back.

Archives are plain WARC 1.1 in gzip files.  A record over ``segment_bytes`` is split into a first
segment and continuation records; bodies are framed as chunked HTTP.  Spark itself reads and writes
the files, so any file system that Spark reaches will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE = b"\r\n"
_DATE = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def chunked(data: bytes, size: int = 4096) -> bytes:
    """Frame a body as chunked transfer coding."""
    parts = [b"%x\r\n%b\r\n" % (len(data[i:i + size]), data[i:i + size]) for i in range(0, len(data), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undo chunked transfer coding; extensions and trailers are dropped."""
    parts, at = [], 0
    while True:
        end = body.index(_LINE, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk is cut off")
        at = end + 2 + size + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(page_id: object, url: str | None, payload: bytes, digest: str, response: object,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit of an equal payload, or a response in one or more segments.

    A record is named by page_id and digest, since pages can share an id or have none.
    """
    own = f"<urn:page:{'' if page_id is None else page_id}:{digest}>"
    fields = {"WARC-Record-ID": own, "WARC-Date": _DATE, "WARC-Target-URI": " ".join((url or "").split()) or None,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if response is not None and response != page_id:
        yield _record({"WARC-Type": "revisit", **fields, "WARC-Refers-To": f"<urn:page:{response}:{digest}>", "WARC-Profile": _PROFILE},
                      b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record({"WARC-Type": "response", **fields}, block)
        return
    yield _record({"WARC-Type": "response", **fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{number}>", "WARC-Date": _DATE,
                       "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if last else None}, block[at:at + segment_bytes])


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, segment_bytes: int = 16_384,
                   records_per_file: int = 16_384) -> None:
    """Write one response or revisit per row of ``pages`` (page_id, url, html) into a new folder.

    Among equal payloads of at least ``least_revisit_bytes`` the one with the largest page_id is the
    response and the others revisit it.  A file holds at most ``records_per_file`` records of at
    most ``segment_bytes`` each, so a reader's memory is bounded.

    A null html is an empty payload.  Repeated rows give repeated records.  A row with a null
    page_id is always a response.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    latest = (pages.filter((F.octet_length("payload") >= least_revisit_bytes) & F.col("page_id").isNotNull())
              .groupBy("sha1").agg(F.max("page_id").alias("response")))

    def write(batches):
        for batch in batches:
            records = []
            for page_id, url, payload, sha1, response in zip(*(c.to_pylist() for c in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                records += page_records(page_id, url, payload, digest, None if page_id is None else response, segment_bytes)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    # The two line ends that close a record are the text writer's line separator.
    (pages.join(latest, "sha1", "left").select("page_id", "url", "payload", "sha1", "response")
     .mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        stop = end + 4 + int(fields["content-length"])
        if stop > len(data):
            raise ValueError("the last record is cut off")
        yield fields, data[end + 4:stop]
        at = stop + 4


def join_segments(segments: list[tuple[int, int | None, bytes]]) -> tuple[bytes, int]:
    """The whole block from its (number, total length, part) in any order, and how often it is stored.

    Raises if a segment is missing or the length differs from the stated total.
    """
    by_number = {number: part for number, _, part in segments}
    totals = {total for _, total, _ in segments if total is not None}
    block = b"".join(by_number[n] for n in sorted(by_number))
    if sorted(by_number) != list(range(1, len(by_number) + 1)) or totals != {len(block)}:
        raise ValueError("segments are missing or their total length is wrong")
    return block, sum(number == 1 for number, _, _ in segments)


_FIELDS = ["origin", "number", "total", "type", "url", "digest", "refers_to", "block"]
_SCHEMA = "origin string, number int, total long, type string, url string, digest string, refers_to string, block binary"


def _number(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the gzip archives in a folder; ``origin`` is the record that a segment belongs to."""
    kinds = (pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4, pa.binary())
    schema = pa.schema(list(zip(_FIELDS, kinds)))

    def rows(batches):
        for batch in batches:
            for content in batch.column("content"):
                found, size = [], 0
                for f, block in parse_records(gzip.decompress(content.as_py())):
                    found.append((f.get("warc-segment-origin-id", f["warc-record-id"]), _number(f, "warc-segment-number"),
                                  _number(f, "warc-segment-total-length"), f["warc-type"], f.get("warc-target-uri"),
                                  f.get("warc-payload-digest"), f.get("warc-refers-to"), block))
                    size += len(block)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], schema=schema)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(rows, _SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, record_type, payload, payload_bytes, payload_digest, refers_to), one row per page.

    Segments are grouped by the record they continue and joined in order; only segmented records
    are shuffled.  Payloads are freed of their chunked framing.  A revisit has no payload of its own;
    its length and digest are those stated for the payload it repeats.
    """
    def join(table: pa.Table) -> pa.Table:
        block, copies = join_segments(list(zip(*(table.column(c).to_pylist() for c in ("number", "total", "block")))))
        head = table.filter(pa.compute.equal(table.column("number"), 1)).slice(0, copies)
        return head.set_column(len(_FIELDS) - 1, "block", pa.array([block] * copies, pa.binary()))

    def decode(batches):
        for batch in batches:
            payloads, sizes, digests = [], [], []
            for block, digest in zip(batch.column("block").to_pylist(), batch.column("digest").to_pylist()):
                head, _, body = block.partition(b"\r\n\r\n")
                headers = {k.lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(_LINE)[1:])}
                payload = unchunked(body) if headers.get(b"transfer-encoding") == b"chunked" else None
                payloads.append(payload)
                sizes.append(int(headers[b"content-length"]) if payload is None else len(payload))
                digests.append(digest.removeprefix("sha1:") if payload is None else payload_digest(payload))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("origin", "url", "type", "refers_to")]
                + [pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                names=["origin", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])

    records = read_records(spark, folder)
    whole = records.filter("number IS NULL").union(
        records.filter("number IS NOT NULL").groupBy("origin").applyInArrow(join, _SCHEMA))
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:([^:>]*)", 1), F.lit("")).cast("long")
    return (whole.mapInArrow(decode, "origin string, url string, record_type string, refers_to string, payload binary, "
                             "payload_bytes long, payload_digest string")
            .select(page("origin").alias("page_id"), "url", "record_type", "payload", "payload_bytes", "payload_digest",
                    page("refers_to").alias("refers_to")))
