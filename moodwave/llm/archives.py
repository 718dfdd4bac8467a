"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress independently.  Each bundle ends
with a seek table (a skippable frame that lists all frame sizes), so any Zstandard tool
reads the whole file and a reader can go straight to one frame.  The index maps a
record's id to its bundle, frame and offset within the frame.
"""

from __future__ import annotations

import struct
import uuid
from hashlib import sha256

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.session import scratch_path, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 128 << 20
#: Shorter payloads are written in full even if an earlier record has the same.
REVISIT_BYTES = 100
#: Magic numbers of the seekable format: skippable frame and end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: What a revisit has in common with its response.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of records that a task reads back.
READ_BYTES = 32 << 20
#: The pages carry no crawl time, which the format asks for.
NO_DATE = "1970-01-01T00:00:00Z"

INDEX = ("page_id long, bundle string, frame_offset long, frame_bytes long, record_offset long, record_bytes long")
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record; a revisit holds the response's HTTP headers without its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": NO_DATE,
        "WARC-Target-URI": "".join((url or "").split()) or f"urn:page:{'' if page_id is None else page_id}",
        "WARC-Profile": "" if refers_to is None else SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": "" if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[tuple, int]:
    """The record at an offset as a row of ``RECORD``, and the offset of the next one."""
    body = data.index(b"\r\n\r\n", at) + 4
    lines = data[at:body - 4].decode().split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    end = body + int(fields["Content-Length"])
    http = data.index(b"\r\n\r\n", body) + 4
    number = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[10:-1]) else None
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = data[http:end] if kind == "response" else None
    size = int(data[body:http].split(b"Content-Length: ")[1].split(b"\r\n")[0])
    if payload is not None and (len(payload) != size or sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), size, digest, kind, number("WARC-Refers-To"), payload), end + 4


class Bundle:
    """A file of frames; ``close`` appends the seek table and gives the index rows."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        self.file = system.open_output_stream(path, compression=None)
        self.frame, self.records, self.frames, self.rows, self.size = bytearray(), [], [], [], 0

    def add(self, page_id, data: bytes) -> None:
        self.records.append((page_id, len(self.frame), len(data)))
        self.frame += data
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        packed = zstandard.compress(bytes(self.frame))
        self.file.write(packed)
        self.rows += [(i, self.path, self.size, len(packed), at, n) for i, at, n in self.records]
        self.frames.append((len(packed), len(self.frame)))
        self.size += len(packed)
        self.frame, self.records = bytearray(), []

    def close(self) -> list[tuple]:
        if self.records:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        return self.rows


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) to bundles in ``folder``; return the index.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the smallest page_id is
    stored and the others revisit it.  A null html is an empty payload.  A task that is run again writes
    new bundles; the index names only those of the tasks that counted.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    full = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    digests = stored(full.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest"), "page-digests")
    originals = stored(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
                       .where("refers_to < last").select("digest", "refers_to"), "repeated-payloads")
    revisits = stored(digests.join(originals, "digest").where("page_id > refers_to").distinct(), "revisits")

    def write(batches):
        bundle = None
        for batch in batches:
            for page_id, digest, url, payload, refers_to in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).astype(object).where(
                    lambda x: x.notna(), None).itertuples(index=False):
                bundle = bundle or Bundle(folder)
                bundle.add(page_id, record(page_id, url, payload, digest, refers_to))
                if bundle.size >= BUNDLE_BYTES:
                    yield pd.DataFrame(bundle.close(), columns=columns)
                    bundle = None
        if bundle:
            yield pd.DataFrame(bundle.close(), columns=columns)

    columns = [field.split()[0] for field in INDEX.split(", ")]
    rows = full.join(revisits, ["page_id", "digest"], "left").select("page_id", "digest", "url", "payload", "refers_to")
    return stored(rows.mapInPandas(write, INDEX), "archive-index")


def frames(index: DataFrame) -> DataFrame:
    """All frames of the indexed bundles, as their seek tables list them."""
    def read(batches):
        for batch in batches:
            found = []
            for bundle in batch["bundle"]:
                system, path = fs.FileSystem.from_uri(bundle)
                with system.open_input_file(path) as file:
                    count, _, magic = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
                    if magic != SEEKABLE:
                        raise ValueError(f"no seek table in {bundle}")
                    table = file.read_at(8 * count, file.size() - 9 - 8 * count)
                at = 0
                for size, _ in struct.iter_unpack("<II", table):
                    found.append((bundle, at, size))
                    at += size
            yield pd.DataFrame(found, columns=["bundle", "frame_offset", "frame_bytes"])

    return index.select("bundle").distinct().mapInPandas(read, "bundle string, frame_offset long, frame_bytes long")


def read_frame(bundle: str, offset: int, size: int) -> bytes:
    system, path = fs.FileSystem.from_uri(bundle)
    with system.open_input_file(path) as file:
        return zstandard.decompress(file.read_at(size, offset))


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles, read frame by frame and checked against its digest."""
    def read(batches):
        for batch in batches:
            for where in batch.itertuples(index=False):
                data, at, rows = read_frame(*where), 0, []
                while at < len(data):
                    row, at = parse(data, at)
                    rows.append(row)
                yield records(rows)

    # The rows to deal out are small, but what they stand for is not.
    size = index.agg(F.sum("record_bytes")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // READ_BYTES + 1)
    return frames(index).repartition(tasks, "bundle", "frame_offset").mapInPandas(read, RECORD)


def read_records(located: DataFrame) -> DataFrame:
    """The records at some rows of the index, each read from its frame alone."""
    def read(batches):
        for batch in batches:
            for (bundle, offset, size), rows in batch.groupby(["bundle", "frame_offset", "frame_bytes"]):
                data = read_frame(bundle, offset, size)
                yield records([parse(data, at)[0] for at in rows["record_offset"]])

    return located.mapInPandas(read, RECORD)


def records(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=[field.split()[0] for field in RECORD.split(", ")])
    return table.astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_folder(spark: SparkSession) -> str:
    """A new folder for bundles in the folder that all executors share."""
    folder = scratch_path(spark, f"archives-{uuid.uuid4().hex}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return folder
