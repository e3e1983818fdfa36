"""Web archives of individually compressed records, written and read by Spark.

An archive is a ``.warc.zst`` stream: a skippable frame that holds the
compression dictionary, then one Zstandard frame per WARC record. Spark's text
writer puts one frame on each "line", and its separator is an empty skippable
frame, which every reader of the format passes over; so archives can go to any
storage that Spark writes to, and tasks that fail leave none behind.

Of pages with equal payloads the one with the smallest id is stored as a
response; the others are revisits that refer to it and hold no payload.

A null page is stored as an empty payload, and a null url is left out. Pages
that repeat the smallest id with its payload are responses, too. An empty table
gives archives without records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"  # a skippable frame that holds a dictionary
SKIPPABLE = b"\x2a\x4d\x18"  # after the first byte, 0x50 to 0x5f
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # a skippable frame of length 0
DICTIONARY_BYTES = 32_768
SAMPLE_PAGES = 400
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url: str | None, payload: bytes, refers_to=None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """A response record, or a revisit of the page ``refers_to`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8").split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page(urn: str | None) -> int | None:
    number = urn.removeprefix("<urn:page:").rstrip(">") if urn else ""
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """The checked fields of one record; raises ``ValueError`` if a header or a length is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not found or not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes where the header says {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_fields(http)[1]["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == "response"
    if is_response and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its length and digest")
    return {
        "page_id": _page(fields["warc-record-id"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": _page(fields.get("warc-refers-to")),
        "payload": payload if is_response else None,
    }


def archive_records(archive: bytes) -> Iterator[bytes]:
    """The records of a ``.warc.zst`` archive, one per frame."""
    view, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic = bytes(view[at : at + 4])
        if magic[1:] == SKIPPABLE and magic[0] >> 4 == 5:
            length = struct.unpack("<I", view[at + 4 : at + 8])[0]
            if magic == DICTIONARY_MAGIC and at == 0:
                content = bytes(view[at + 8 : at + 8 + length])
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + length
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a frame")
            piece = view[at : at + 65_536]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from the first 20,000 characters of at most ``SAMPLE_PAGES`` different pages, chosen by a hash."""
    rows = pages.select(F.substring("html", 1, 20_000).alias("html")).where("html <> ''").withColumn("hash", F.xxhash64("html"))
    # Only hashes are sorted; the pages themselves are fetched once they are chosen.
    chosen = [row.hash for row in rows.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).collect()]
    sample = rows.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html"))
    samples = [row.html.encode() for row in sample.orderBy("hash").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: common text serves as it is
        return b"".join(samples)[:DICTIONARY_BYTES] or b"<!DOCTYPE html>"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, pages_per_archive: int = 5_000) -> None:
    """Store ``page_id, url, html`` rows as archives in the new folder ``path``.

    Payloads below ``least_bytes`` are stored in full even if they repeat. Readers load an archive as a
    whole, so none has more than ``pages_per_archive`` records.
    """
    dictionary = train_dictionary(pages)
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    first = payloads.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    known = payloads.join(first, "sha1").select("page_id", "url", "html", "first_id")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        head = DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary
        yield _lines([head])
        written = 0
        for batch in batches:
            lines = []
            for page_id, url, html, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                if written and written % pages_per_archive == 0:
                    lines.append(head)  # the writer begins a new file here
                payload = html.encode()
                repeats = first_id is not None and page_id != first_id and len(payload) >= least_bytes
                lines.append(compressor.compress(warc_record(page_id, url, payload, first_id if repeats else None)))
                written += 1
            yield _lines(lines)

    archives = known.mapInArrow(frames, "value string").write.option("maxRecordsPerFile", pages_per_archive + 1)
    archives.option("lineSep", EMPTY_FRAME).text(path)


def _lines(frames: list[bytes]) -> pa.RecordBatch:
    """Frames as a string column that the text writer copies byte by byte."""
    return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary()).view(pa.string())], ["value"])


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` and ``payload`` of every record below ``path``."""
    types = {
        "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
        "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
    }
    if not with_payload:
        types.pop("payload")
    schema = pa.schema(types)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for record in archive_records(archive.as_py()):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(records, fields + ", payload binary" * with_payload)
