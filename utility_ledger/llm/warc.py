"""Web archives: WARC records in Zstandard frames that share a dictionary.

An archive starts with a skippable frame that holds the dictionary. Every record
is a frame of its own after that, so readers can start at any record. Pages
whose payload was seen before are written as revisits, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.llm.storage import table
from utility_ledger.sources.store import new_run_dir

#: Magic number of the dictionary's skippable frame, and of the empty one that ends each frame's line.
DICTIONARY, EMPTY = 0x184D2A5D, 0x184D2A50
#: As text, because Spark's text writer puts it after every row.
SEPARATOR = struct.pack("<II", EMPTY, 0).decode("ascii")
#: Pages that the dictionary is trained on, and its size.
SAMPLE, DICTIONARY_BYTES = 400, 64 << 10
#: Smaller payloads are always written in full.
LEAST_REVISIT = 0
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One record: WARC headers, then the HTTP headers and, unless it is a revisit, the payload."""
    revisit = first is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url}")
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{name}>",
               "WARC-Target-URI: " + " ".join((url or "").split()), f"WARC-Payload-Digest: sha1:{digest(payload)}",
               f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http;msgtype=response",
               f"Content-Length: {len(block)}"]
    headers += [f"Page-ID: {page_id}"] * (page_id is not None) + [f"Refers-To-Page: {first}"] * revisit
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BadRecord(ValueError):
    """A frame that does not hold one whole and unchanged record."""


def headers_of(data: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found:
        raise BadRecord("headers do not end")
    lines = head.decode("utf-8").split("\r\n")
    return {"": lines[0]} | {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}, rest


def parsed(data: bytes) -> dict:
    """The fields of one record, after checking its version, length and digests."""
    headers, rest = headers_of(data)
    if not headers[""].startswith("WARC/1."):
        raise BadRecord(f"unknown version {headers['']!r}")
    size = int(headers["content-length"])
    block = rest[:size]
    if len(block) != size or rest[size:] != b"\r\n\r\n":
        raise BadRecord("length differs from Content-Length")
    if headers["warc-block-digest"] != f"sha1:{digest(block)}":
        raise BadRecord("block digest differs")
    http, payload = headers_of(block)
    payload_digest = headers["warc-payload-digest"].removeprefix("sha1:")
    full = headers["warc-type"] == "response"
    if full and (len(payload) != int(http["content-length"]) or digest(payload) != payload_digest):
        raise BadRecord("payload differs from its headers")
    page, first = headers.get("page-id"), headers.get("refers-to-page")
    return {"page_id": page and int(page), "payload_bytes": int(http["content-length"]), "payload_digest": payload_digest,
            "record_type": headers["warc-type"], "refers_to": first and int(first), "url": headers["warc-target-uri"] or None,
            "payload": payload if full else None}


def frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, decoded frame by frame with the dictionary at its start."""
    at, dictionary = 0, None
    view = memoryview(archive)
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at) if at + 8 <= len(archive) else (0, 0)
        if 0x184D2A50 <= magic <= 0x184D2A5F:
            if magic == DICTIONARY and at == 0:
                dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size])
            at += 8 + size
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts = []
        while not decoder.eof:
            piece = view[at:at + (1 << 16)]
            if not len(piece):
                raise BadRecord("the last frame is cut off")
            parts.append(decoder.decompress(piece))
            at += len(piece) - len(decoder.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``: page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for data in frames(archive.as_py()):
                    rows.append(parsed(data))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, RECORD)


def trained_dictionary(payloads: list[bytes]) -> bytes:
    """A dictionary for pages like these, or none if they are too few or too small to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str) -> None:
    """Write (page_id, url, html) as archives, one for each partition.

    Of pages with equal payloads, the one with the smallest page_id is written in
    full and the others refer to it. A null html is an empty payload. A page
    without an id can refer to another but is never referred to.

    Copies are found by checksum, without their payloads, which are shuffled once at
    most, into partitions of the size that adaptive execution aims at.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sum", F.sha1("payload")).withColumn(
        "key", F.concat_ws(" ", "sum", F.col("page_id").cast("string")))
    firsts = rows.filter(F.length("payload") >= LEAST_REVISIT).groupBy("sum").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    sample = rows.filter(F.length("payload").between(1, 1 << 16)).orderBy(F.xxhash64("sum"), "sum").limit(SAMPLE).select("payload").collect()
    dictionary = trained_dictionary([bytes(r["payload"]) for r in sample])

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        coder = zstandard.ZstdCompressor(level=6, dict_data=shared)
        opened = not dictionary
        for batch in batches:
            found = [] if opened else [struct.pack("<II", DICTIONARY, len(dictionary)) + dictionary]
            opened = True
            for row in batch.to_pylist():
                first = row["first"] if row["first"] != row["page_id"] else None
                found.append(coder.compress(record(row["page_id"], row["url"], row["payload"], first)))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["frame"])

    links = rows.select("key", "sum").join(firsts, "sum").select("key", "first").distinct()
    dealt = rows.drop("sum").join(links, "key", "left").select("page_id", "url", "payload", "first")
    dealt.mapInArrow(archived, "frame binary").select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole pages table, and return the index of the archives as read back."""
    path = new_run_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
