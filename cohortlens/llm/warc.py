"""Web archives whose records are compressed one by one with a shared Zstandard dictionary.

A task starts a new archive once the current one has reached `ARCHIVE_BYTES`. Each archive starts with
a skippable frame that holds a dictionary built from the archive's own records, so the file needs nothing beside it. Every record is a frame of its own and can be read from
its offset. Spark's text writer lays the files down, which works wherever Spark can write and leaves
no half-written archive when a task is lost; the "line ends" it puts between records are empty
skippable frames, which every Zstandard reader passes over.

Pages with equal payloads are stored once: the one with the smallest page_id as a response, the
others as revisits that refer to it. Payloads under `least_bytes` are always stored.

A null html is an empty payload, a null url an empty address. A page with a null id is a response
unless an id'd page has the same payload. Rows that repeat the smallest id are all responses.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import count
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.texts import table
from cohortlens.session import run_folder

DICTIONARY_BYTES = 65_536
SAMPLE_BYTES = 4_000_000  # records held back to build an archive's dictionary
ARCHIVE_BYTES = 256_000_000  # compressed size at which an archive ends; readers hold one archive at a time
LEVEL = 3
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # a skippable frame of length 0

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """`pages` (page_id, url, html) with `original`: the page_id whose payload a row repeats, or null."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(
        F.col("size") >= least_bytes)
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where(
        "n > 1 and original is not null").select("digest", "original")
    repeats = digests.join(shared, "digest").where("page_id is null or page_id > original").select(
        "page_id", "digest", "original").distinct()
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest")).alias("p")
    return rows.join(repeats.alias("r"), F.col("p.page_id").eqNullSafe(F.col("r.page_id"))
                     & (F.col("p.digest") == F.col("r.digest")), "left").select("p.page_id", "url", "html", "original")


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One archive record with its HTTP head; a revisit leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = "urn:page:%d" % page_id if page_id is not None else "urn:uuid:%s" % uuid4()
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if original is not None else head + payload
    lines = ["WARC/1.1", "WARC-Type: " + ("response" if original is None else "revisit"),
             "WARC-Record-ID: <%s>" % name, "WARC-Date: " + date,
             "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: "%%%02X" % ord(m[0]), url or ""),
             "WARC-Payload-Digest: sha1:" + digest, "Content-Type: application/http;msgtype=response"]
    if original is not None:
        lines += ["WARC-Profile: " + PROFILE, "WARC-Refers-To: <urn:page:%d>" % original]
    lines.append("Content-Length: %d" % len(block))
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list) -> bytes:
    """A trained dictionary, or plain record text where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def compressed(records: Iterator[bytes], limit: int) -> Iterator[bytes]:
    """The dictionary's frame, then one frame a record, until `limit` bytes are reached or no records are left."""
    held, size = [], 0
    for r in records:
        held.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not held:
        return
    dictionary = build_dictionary(held)
    yield struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
    writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
    size = 0
    for frame in map(writer.compress, held):
        size += len(frame)
        yield frame
    del held
    while size < limit and (r := next(records, None)) is not None:
        frame = writer.compress(r)
        size += len(frame)
        yield frame


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archives of each task's share of `pages`, below the new folder `path`; `archive` numbers those of one task."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(i, u, (h or "").encode("utf-8", "surrogatepass"), o, date) for b in batches
                for i, u, h, o in zip(*(b[c].to_pylist() for c in ("page_id", "url", "html", "original"))))
        for archive in count():
            part, size, start = [], 0, 0
            for frame in compressed(rows, archive_bytes):
                part.append(frame)
                size += len(frame)
                if size > SAMPLE_BYTES:
                    yield batch_of(archive, start, part)
                    part, size, start = [], 0, start + len(part)
            if not start and not part:
                return
            yield batch_of(archive, start, part)

    def batch_of(archive: int, start: int, part: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([archive] * len(part), pa.int64()), pa.array(range(start, start + len(part)), pa.int64()),
             pa.array(part, pa.binary())], names=["archive", "place", "frame"])

    frames = with_originals(pages, least_bytes).mapInArrow(run, "archive bigint, place bigint, frame binary")
    # The writer keeps this order, as it begins with the column that names the folders.
    frames.sortWithinPartitions("archive", "place").select("archive", F.col("frame").cast("string").alias("value")).write.option(
        "lineSep", EMPTY_FRAME).option("compression", "none").partitionBy("archive").text(path)


def read_records(archive: bytes) -> Iterator[tuple]:
    """(header fields, block) of each record in an archive."""
    magic, size = struct.unpack("<II", archive[:8])
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:8 + size]))
    data = io.BufferedReader(reader.stream_reader(io.BytesIO(archive[8 + size:]), read_across_frames=True), 1 << 20)
    while data.readline().strip():
        fields = {}
        while line := data.readline().strip():
            name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
            fields[name] = value.strip()
        block = data.read(int(fields["Content-Length"]))
        data.read(4)
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload of each record."""

    def number(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
        return int(found[1]) if found else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, block in read_records(content.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if fields["WARC-Type"] == "revisit":
                        payload = None
                        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
                        digest = fields["WARC-Payload-Digest"].partition(":")[2]
                    rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                                 number(fields.get("WARC-Refers-To")), length, digest, payload))
                    size += len(block)
                    if size > SAMPLE_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    def batch_of(rows: list) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
            names=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    return spark.read.format("binaryFile").load(path).where("length > 0").select("content").mapInArrow(
        run, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
        "payload_digest string, payload binary")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to archives and reports what reading them back gives."""
    path = run_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
