"""Writes web pages as WARC archives and reads archives in parallel, from any byte on.

Every record is a gzip member of its own.  A reading task gets a byte range.
It looks for the bytes that begin a gzip member, decodes the start of each
candidate, and accepts it if a WARC header comes out.  It reads every record
that starts inside its range to the end, even past the range, so each record
is read by exactly one task and archives of any size can be split.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.common import fresh_folder, stored, text_bytes

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 18
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One compressed record: a response, or a revisit of page ``original`` that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {page_name(page_id)}", f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest_of(payload)}"]
    if original is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {page_name(original)}"]
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join(fields).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def parse_record(data: bytes) -> dict:
    """Fields of an uncompressed record.  A response's digest is taken of the payload read, a revisit's is as stated."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    stated = re.search(rb"(?i)\r\nContent-Length: (\d+)", http)
    return {
        "page_id": page_of(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(stated[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest_of(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": page_of(fields.get("WARC-Refers-To")),
        "payload": None if revisit else payload,
    }


def records_in_range(source, start: int, stop: int) -> Iterator[bytes]:
    """Uncompressed records whose first byte lies in ``[start, stop)`` of an open file."""
    buffer, at = b"", start

    def more() -> bool:
        nonlocal buffer
        new = source.read_at(READ_BYTES, at + len(buffer))
        buffer += new
        return bool(new)

    while at < stop:
        if len(buffer) < len(MAGIC) and not more() and len(buffer) < len(MAGIC):
            return
        found = buffer.find(MAGIC)
        if found < 0:
            skip = len(buffer) - len(MAGIC) + 1
            buffer, at = buffer[skip:], at + skip
            if not more():
                return
            continue
        buffer, at = buffer[found:], at + found
        if at >= stop:
            return
        member, parts, used, head = zlib.decompressobj(31), [], 0, b""
        try:
            while not member.eof:
                if used == len(buffer) and not more():
                    raise zlib.error("member is cut off")
                parts.append(member.decompress(buffer[used:]))
                used = len(buffer)
                if len(head) < 5:
                    head = (head + parts[-1])[:5]
                    if not b"WARC/".startswith(head):
                        raise zlib.error("not a record")
            if len(head) < 5:
                raise zlib.error("not a record")
        except zlib.error:
            buffer, at = buffer[1:], at + 1
            continue
        yield b"".join(parts)
        used -= len(member.unused_data)
        buffer, at = buffer[used:], at + used


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) as archives; returns the files: path and bytes.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id is stored and the others refer to it; repeated rows of
    that page are all stored.  A null html is an empty payload.  Pages without
    an id refer to one that has an id, if any.  File names are new for each
    attempt at a task, and only the returned ones count.
    """
    folder = fresh_folder(pages.sparkSession, "archives")
    files, name = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(name, recursive=True)
    own = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("same"))
    firsts = own.groupBy("same").agg(F.min("page_id").alias("first"))
    first = F.when((F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    marked = own.join(firsts, "same").select("page_id", "url", "html", first.alias("original"))

    def write(batches):
        path, out, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in batch.to_pylist():
                out = out or pyarrow.fs.FileSystem.from_uri(path)[0].open_output_stream(pyarrow.fs.FileSystem.from_uri(path)[1], compression=None)
                record = write_record(row["page_id"], row["url"], text_bytes(row["html"]), row["original"])
                out.write(record)
                size += len(record)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": pa.array([size], pa.int64())})

    return stored(marked.mapInArrow(write, "path string, bytes long"), "archive-files")


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of archive files (path, bytes), read in ranges of ``range_bytes``."""
    ranges = files.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, name = pyarrow.fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(name) as source:
                    found, size = [], 0
                    for data in records_in_range(source, row["start"], row["start"] + range_bytes):
                        found.append(parse_record(data))
                        size += len(data)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found, size = [], 0
                    if found:
                        yield pa.RecordBatch.from_pylist(found, schema)

    return ranges.repartition(ranges.sparkSession.sparkContext.defaultParallelism * 4, "path", "start").mapInArrow(read, RECORD)
