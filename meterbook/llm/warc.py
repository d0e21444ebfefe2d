"""Web archives whose records are compressed one by one against a shared dictionary.

Each archive is a sequence of Zstandard frames: first a skippable frame that holds a
dictionary built from the archive's own records, then one frame per WARC record. Any
record can be read alone, and small pages still compress as well as their archive.

A page whose payload is already archived becomes a ``revisit`` record that names the first
page with that payload and repeats only its headers.

Archives are written through Spark's text writer, so they can go to any store Spark can
write and a lost task leaves nothing behind. That writer puts a separator after each
archive; here it is an empty skippable frame, which readers of Zstandard pass over.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
MAX_HEADER = 1 << 16


def classify_captures(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 100
) -> DataFrame:
    """``record_id``, ``url``, ``payload``, ``digest``, ``payload_bytes`` and ``refers_to``.

    Of the pages with one payload of at least ``min_revisit_bytes``, the one with the
    smallest id keeps it; ``refers_to`` of the others is that id and their payload is NULL.
    A NULL payload is empty. Rows repeated with one id are captures of their own.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    shared = (
        rows.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("payload_bytes").alias("payload_bytes"), F.min("record_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # The length adds nothing to the digest, but with it the join has its own exchange on
    # both sides, and Spark can then split the partition of a very common payload.
    again = F.col("first_id") != F.col("record_id")
    return rows.join(shared, ["digest", "payload_bytes"], "left").select(
        "record_id",
        "url",
        F.when(again, None).otherwise(F.col("payload")).alias("payload"),
        "digest",
        "payload_bytes",
        F.when(again, F.col("first_id")).alias("refers_to"),
    )


def _record(row: dict, date: str) -> bytes:
    revisit = row["refers_to"] is not None
    name = f"urn:x-capture:{row['record_id']}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    uri = re.sub(r"[\s\x00-\x1f\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), row["url"] or name)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {uri}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: <urn:x-capture:{row['refers_to']}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_archive(records: list[bytes], dictionary_bytes: int = 64 * 1024, level: int = 3) -> bytes:
    """One archive of ``records``. The dictionary is built from up to 100 times its size of
    them, spread over the whole archive; too few records to build one go without."""
    step = max(1, sum(map(len, records)) // (100 * dictionary_bytes))
    try:
        trained = zstandard.train_dictionary(dictionary_bytes, records[::step], d=8, k=512)
    except zstandard.ZstdError:
        trained = None
    head = struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained.as_bytes() if trained else b""
    packer = zstandard.ZstdCompressor(level=level, dict_data=trained, write_checksum=True)
    return head + b"".join(map(packer.compress, records))


def read_archive(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, in order."""
    trained = None
    if len(archive) >= 8:
        magic, size = struct.unpack_from("<II", archive)
        if magic == DICTIONARY_FRAME:
            trained = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    unpacked = zstandard.ZstdDecompressor(dict_data=trained).stream_reader(io.BytesIO(archive), read_across_frames=True)
    with io.BufferedReader(unpacked, MAX_HEADER) as stream:
        while stream.readline():
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name.lower()] = value
            block = stream.read(int(headers["content-length"]))
            stream.read(4)
            yield headers, block


def write_archives(
    captures: DataFrame, path: str, archive_bytes: int = 32 << 20, dictionary_bytes: int = 64 * 1024, date: dt.datetime | None = None
) -> str:
    """Write the rows of ``classify_captures`` as archives in the new folder ``path``, each
    a file of about ``archive_bytes`` before compression. No rows give no archive."""
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches):
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                held.append(_record(row, stamp))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pa.record_batch([pa.array([build_archive(held, dictionary_bytes)], pa.binary())], ["archive"])
                    held, size = [], 0
        if held:
            yield pa.record_batch([pa.array([build_archive(held, dictionary_bytes)], pa.binary())], ["archive"])

    (
        captures.mapInArrow(archives, "archive binary")
        .select(F.col("archive").cast("string").alias("value"))  # the bytes stay as they are
        .write.option("lineSep", EMPTY_FRAME)
        .option("maxRecordsPerFile", 1)
        .text(path)
    )
    return path


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per archived record: its id, URI, type, payload (NULL for a revisit), the
    length and SHA-256 of the full payload, and the id it refers to. A response whose
    payload does not match its digest is an error."""

    def records(batches):
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows = []
                for headers, block in read_archive(archive):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, revisit = headers["warc-payload-digest"].removeprefix("sha256:"), headers["warc-type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {headers['warc-record-id']}")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    bare = lambda name: headers[name].strip("<>").removeprefix("urn:x-capture:") if name in headers else None
                    rows.append((bare("warc-record-id"), headers["warc-target-uri"], headers["warc-type"], None if revisit else payload, length, digest, bare("warc-refers-to")))
                if rows:
                    kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], NAMES)

    NAMES = ["record_id", "uri", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    return (
        spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile").load(path)
        .select("content")
        .mapInArrow(records, "record_id string, uri string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string")
    )
