"""Dictionary-compressed WARC archives of web pages.

Every Spark task writes one archive file. It trains a Zstandard dictionary on the first records
it gets, puts the dictionary into a leading skippable frame, and compresses each record as a frame
of its own, so single records can be read by offset. Only the files named in the returned manifest
count: a task that is retried or runs twice leaves a file that no reader opens.

Pages with equal payloads from `min_revisit_bytes` on are stored once, under the largest page id;
the others become revisit records that name it. Rules for odd input: a null payload is an empty one;
a null page id is archived and read back as null, and is never the page that others refer to.
Repeated rows give repeated records. An empty table gives no files and no rows.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.tables import stored
from leaguelens.session import fresh_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
SAMPLE_RECORD_BYTES = 64 << 10
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def record_id(page_id: int | None, digest: str) -> str:
    """The id of a page's record. It follows from page and payload, so a revisit can name the record it refers to;
    repeated rows share it."""
    return f"urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, f'{_PAGE}{page_id} {digest}')}"


def with_references(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """Add `refers_to`: the page whose record holds the same payload, or null.

    Only payloads that occur more than once are joined, as a stored table of one row each, so
    Spark can split the partition of a payload that very many pages share.
    """
    digest = F.sha1("payload")
    first = stored(pages.filter(F.length("payload") >= min_revisit_bytes).groupBy(digest.alias("_digest")).agg(
        F.max("page_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"), "warc-repeated")
    joined = pages.withColumn("_key", F.when(F.length("payload") >= min_revisit_bytes, digest)).join(
        first, F.col("_key") == F.col("_digest"), "left")
    refers = F.when(F.col("_first") != F.coalesce("page_id", F.col("_first") - 1), F.col("_first"))
    return joined.select("page_id", "url", "payload", refers.alias("refers_to"))


def _record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{record_id(page_id, digest)}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: {digest}", "Content-Type: application/http; msgtype=response"]
    if page_id is not None:
        head.append(f"WARC-Page-ID: <{_PAGE}{page_id}>")
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{record_id(refers_to, digest)}>",
                 f"WARC-Refers-To-Page-ID: <{_PAGE}{refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for the records, or none where they are too few to learn from."""
    samples = [r[:SAMPLE_RECORD_BYTES] for r in records]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    if len(samples) < 8 or size < 1024:
        return None
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:  # the samples are too small or too alike
        return None


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder if ":" in folder else "file://" + folder))


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 1000,
                   date: str | None = None) -> DataFrame:
    """Archive `page_id, url, payload` (binary) rows; returns the manifest `path, n_records, n_bytes`.

    `folder` must be a store that all executors reach (default: a new one in the shared folder).
    """
    folder = folder or fresh_folder(pages.sparkSession, "warc")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*(c[i].as_py() for c in b.columns), date) for b in batches for i in range(b.num_rows))
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not first:
            return
        task = TaskContext.get()
        store, base = _filesystem(folder)
        store.create_dir(base, recursive=True)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
        learned = _dictionary(first)
        compress = zstandard.ZstdCompressor(level=3, dict_data=learned, write_checksum=True).compress
        count = 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            if learned:
                data = learned.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            for source in (first, records):
                for record in source:
                    out.write(compress(record))
                    count += 1
                first.clear()
            written = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [count], "n_bytes": [written]})

    rows = with_references(pages, min_revisit_bytes)
    return stored(rows.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"), "refers_to").mapInArrow(
        write, "path string, n_records long, n_bytes long"), "warc-manifest")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, one at a time."""
    start = stream.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary, start = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", start)[1])), b""
    stream = stream if not start else io.BufferedReader(_Rest(start, stream))
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        stream, read_across_frames=True), 1 << 16)
    while line := reader.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a record: {line[:40]!r}")
        headers = {}
        while line := reader.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, reader.read(int(headers["Content-Length"]))
        reader.read(4)


class _Rest(io.RawIOBase):
    """The first bytes, already read, and then the rest of a stream."""

    def __init__(self, start: bytes, stream):
        self.start, self.stream = start, stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.start[:len(buffer)] or self.stream.read(len(buffer))
        self.start = self.start[len(buffer):]
        buffer[:len(data)] = data
        return len(data)


PAGE_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _page(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != stated:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    number = lambda name: int(headers[name][1 + len(_PAGE):-1]) if name in headers else None
    return {"page_id": number("WARC-Page-ID"), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
            "refers_to": number("WARC-Refers-To-Page-ID"), "payload_digest": stated, "payload": None if revisit else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)}


def read_archives(manifest: DataFrame) -> DataFrame:
    """The archived pages: `page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload`.

    Size and digest are those of the full payload also for revisits, whose `payload` is null. Each
    payload is checked against its digest. Files are spread over the cluster; a task holds one
    batch of records at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b.column("path")):
            store, name = _filesystem(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for headers, block in records_of(stream):
                    rows.append(_page(headers, block))
                    size += len(block)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, PAGE_SCHEMA)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, PAGE_SCHEMA)

    files = manifest.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
