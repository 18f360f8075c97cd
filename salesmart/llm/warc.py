"""WARC archives compressed record by record with Zstandard and a shared dictionary.

An archive opens with a skippable frame that holds the dictionary; every record
is one frame of its own, so a record can be read without the others. Spark's
text writer stores the frames, which gives archives on any file system that
Spark reaches and commits each file once, also when a task is run again. The
writer needs something between two rows: an empty skippable frame, which
readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import run_dir, stored

DICTIONARY_MAGIC, SKIPPABLE = 0x184D2A5D, range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame: magic number 0x184D2A50 and length 0.
BETWEEN = "P*M\x18\0\0\0\0"
#: The dictionary is trained on the first records of an archive, up to these bounds.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 4_000_000, 32_768
READ_BYTES = 1 << 16
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, payload_digest string, "
                 "payload_bytes long, payload binary")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(first: str, fields: dict[str, str]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def build_record(record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit without its payload if it ``refers_to`` an earlier record."""
    block = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
              "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
              "Content-Type": "application/http;msgtype=response"}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    else:
        block += payload
    fields |= {"WARC-Block-Digest": f"sha1:{_digest(block)}", "Content-Length": str(len(block))}
    return _header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _parse_header(data: bytes, at: int, first: str) -> tuple[dict[str, str], int]:
    end = data.find(b"\r\n\r\n", at)
    lines = data[at:end].decode().split("\r\n")
    if end < 0 or not lines[0].startswith(first):
        raise ValueError(f"expected a {first} header, found {data[at:at + 40]!r}")
    return dict(line.split(": ", 1) for line in lines[1:]), end + 4


def parse_record(data: bytes) -> dict:
    """One record's fields; raises where a header is missing or a length or digest is wrong."""
    fields, at = _parse_header(data, 0, "WARC/1.")
    block = data[at:at + int(fields["Content-Length"])]
    if len(data) != at + int(fields["Content-Length"]) + 4 or not data.endswith(b"\r\n\r\n"):
        raise ValueError(f"{fields['WARC-Record-ID']}: the frame and Content-Length disagree")
    if fields["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
        raise ValueError(f"{fields['WARC-Record-ID']}: the block does not match its digest")
    http, body = _parse_header(block, 0, "HTTP/")
    payload, digest = block[body:], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != int(http["Content-Length"]) or _digest(payload) != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its length or digest")
    return {"record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"],
            "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
            "target_uri": fields["WARC-Target-URI"], "payload_digest": digest,
            "payload_bytes": int(http["Content-Length"]), "payload": payload}


def _compressor(sample: list[bytes]) -> tuple[bytes | None, zstandard.ZstdCompressor]:
    """The leading dictionary frame and a compressor that uses it; no dictionary where the sample is too small."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:
        return None, zstandard.ZstdCompressor(write_checksum=True)
    frame = struct.pack("<II", DICTIONARY_MAGIC, len(trained.as_bytes())) + trained.as_bytes()
    return frame, zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)


def compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: the dictionary, then one frame per record."""
    sample, size = [], 0
    for record in islice(records, SAMPLE_RECORDS):
        sample.append(record)
        size += len(record)
        if size > SAMPLE_BYTES:
            break
    if sample:
        frame, compressor = _compressor(sample)
        yield from [frame] if frame else []
        yield from map(compressor.compress, chain(sample, records))


def read_frames(data: memoryview) -> Iterator[bytes]:
    """The decoded frames of one archive, with the dictionary from its leading skippable frame."""
    decompressor, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic in SKIPPABLE:
            size = int.from_bytes(data[at + 4:at + 8], "little")
            if at == 0 and magic == DICTIONARY_MAGIC:
                content = bytes(data[8:8 + size])
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a frame")
            parts.append(frame.decompress(data[at:at + READ_BYTES]))
            at = min(at + READ_BYTES, len(data))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archives(records: DataFrame, path: str, date: str) -> None:
    """Write ``record_id, target_uri, payload, refers_to`` rows to ``path``, one archive per partition."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        built = (build_record(i, uri, date, payload, refers_to) for i, uri, payload, refers_to in rows)
        for frame in compress_records(built):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    (records.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(frames, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", BETWEEN).text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, checked; without ``payloads`` that column is null.

    A task holds one archive at a time, so archives should stay near the usual
    1 GB. A revisit has the length and digest of the payload it refers to.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                parsed = map(parse_record, read_frames(memoryview(content.as_buffer())))
                while some := list(islice(parsed, 100)):
                    if not payloads:
                        some = [r | {"payload": None} for r in some]
                    yield pa.RecordBatch.from_pylist(some, schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_SCHEMA)


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload an earlier page holds already.

    Of equal payloads of at least ``min_bytes`` the smallest ``page_id`` is the
    original. Its digest is joined from a written table, so a payload that very
    many pages share is split over tasks.
    """
    digests = stored(pages.filter(F.octet_length("html") >= min_bytes).select("page_id", F.sha1("html").alias("digest")),
                     "page_digests")
    shared = digests.groupBy(F.col("digest").alias("_digest")).agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return (digests.join(stored(shared, "shared_payloads"), F.col("digest") == F.col("_digest"))
            .filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct())


def archive_pages(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Archive ``page_id, url, html`` rows; a null html is empty, a null url has an empty target.

    Repeated rows of one page are archived each. Characters that a header
    cannot hold are percent-encoded in urls.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    again = stored(revisits(rows, min_bytes), "revisits").select(
        F.col("page_id").alias("_page_id"), F.col("digest").alias("_digest"), "refers_to")
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    records = (rows.join(again, (F.col("page_id") == F.col("_page_id")) & (F.sha1("html") == F.col("_digest")), "left")
               .select(name("page_id").alias("record_id"), uri.alias("target_uri"),
                       F.col("html").cast("binary").alias("payload"),
                       F.when(F.col("refers_to").isNotNull(), name("refers_to")).alias("refers_to")))
    write_archives(records, path, date)


def archive_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back and list their records."""
    path = f"{run_dir(spark, 'warc')}/archives"
    archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    number = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
