"""Web archives that can be read at any record: WARC files in seekable Zstandard.

Records are gathered into frames that are compressed one by one. A table of
the frames' sizes closes the file, in a frame that ordinary decompressors
skip. An index maps each record to its file, frame and place in the frame, so
reading one record decompresses one frame.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.config import work_folder
from tallyline.llm.scratch import Scratch, bounded_batches
from tallyline.llm.workers import batch_work

# Payloads of at least this size are stored once.
LEAST_BYTES = 100
# A frame is closed when its records reach this size, a file when its frames do.
FRAME_BYTES = 1024 * 1024
FILE_BYTES = 256 * 1024 * 1024
# Records that one task reads back, at most about this much if there are many.
TASK_BYTES = 64 * 1024 * 1024

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id bigint, record_type string, file string, frame int, start bigint, length bigint"
_READ = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def _local(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder that Spark names, and the path in it."""
    return pafs.FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path)


def record_bytes(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record with the HTTP response that delivers the payload; a revisit has its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append(f"WARC-Target-URI: {''.join(url.split())}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """What ``record_bytes`` wrote; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda urn: int(urn[len("<urn:page:"):-1]) if len(urn) > len("<urn:page:>") else None
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": number(fields["WARC-Record-ID"]), "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]), "payload_digest": digest,
            "record_type": kind, "refers_to": number(fields.get("WARC-Refers-To", "")), "payload": payload if kind == "response" else None}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and original size of each frame before it."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int]]:
    """Where each frame of an open file starts and how long it is."""
    size = file.size()
    file.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no table of frames")
    entry = 12 if flags & 0x80 else 8
    file.seek(size - 9 - count * entry)
    table = file.read(count * entry)
    sizes = [struct.unpack_from("<I", table, k * entry)[0] for k in range(count)]
    return list(zip(accumulate(sizes, initial=0), sizes))


class _File:
    """An archive that is being written; it gets its final name when it is whole."""

    def __init__(self, folder: str, name: str):
        self.system, root = _local(folder)
        self.name = f"{folder}/{name}"
        self.path = f"{root}/{name}"
        self.partial = f"{root}/_{name}-{TaskContext.get().taskAttemptId()}"
        self.out = self.system.open_output_stream(self.partial, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.frame = bytearray()
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame and place in it of a record."""
        if len(self.frame) >= FRAME_BYTES:
            self.flush()
        at = len(self.frames), len(self.frame)
        self.frame += record
        return at

    def flush(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.frame)))
        self.size += len(packed)
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self.flush()
        self.out.write(seek_table(self.frames))
        self.out.close()
        self.system.move(self.partial, self.path)


def _writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(source):
        task, number, file = TaskContext.get().partitionId(), 0, None
        for batch in source:
            rows = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None:
                    file = _File(folder, f"{task:06d}-{number:04d}.warc.zst")
                record = record_bytes(page_id, url, date, (html or "").encode(), digest, refers_to)
                rows.append((page_id, "response" if refers_to is None else "revisit", file.name, *file.add(record), len(record)))
                if file.size >= FILE_BYTES:
                    file.close()
                    file, number = None, number + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                                             names=["page_id", "record_type", "file", "frame", "start", "length"])
        if file is not None:
            file.close()

    return batches


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes a record for each page (page_id, url, html) into archives in ``folder`` and returns their index.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest page_id is stored; the others only refer to it. A null html is an
    empty payload. Rows that share the smallest page_id are all stored. A page
    without an id gets a record without a number. ``date`` (as in
    2024-01-31T00:00:00Z) is every record's date. A task that runs again
    writes the same files again.
    """
    scratch = Scratch(pages.sparkSession, "archive_index")
    system, root = _local(folder)
    system.create_dir(root)
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(payload, 256).alias("digest"))
    first = scratch.save(keyed.where(F.octet_length("html") >= LEAST_BYTES).groupBy(F.col("digest").alias("of"))
                         .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("of", "first"))
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    decided = keyed.join(first, F.col("digest") == F.col("of"), "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    index = scratch.keep(decided.mapInArrow(batch_work(_writer(folder, date)), _INDEX))
    scratch.clear()
    return index


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, frame, table, file, name = None, b"", [], None, None
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    for batch in batches:
        rows, size = [], 0
        for path, number, start, length in zip(*(c.to_pylist() for c in batch.columns)):
            if path != name:
                system, place = _local(path)
                file, name = system.open_input_file(place), path
                table = read_seek_table(file)
            if (path, number) != at:
                offset, packed = table[number]
                file.seek(offset)
                frame, at = zstandard.ZstdDecompressor().decompress(file.read(packed)), (path, number)
            rows.append(tuple(parse_record(frame[start:start + length]).values()))
            size += length
            if size > 16 * FRAME_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_names(_READ))
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_names(_READ))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def read_records(index: DataFrame) -> DataFrame:
    """The records of index rows: page_id, payload_bytes, payload_digest, record_type, refers_to, payload.

    Takes the whole index or any rows of it. A revisit has no payload of its
    own, but the size and digest of the one it refers to.
    """
    spark = index.sparkSession
    bounded_batches(spark)
    places = index.select("file", "frame", "start", "length")
    # The index is small whatever it leads to, so the number of tasks follows the records' size.
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(1 + size // TASK_BYTES, min(1 + size // FRAME_BYTES, 2 * spark.sparkContext.defaultParallelism))
    return places.repartition(tasks, "file", "frame").sortWithinPartitions("file", "frame", "start").mapInArrow(batch_work(_read_batches), _READ)


def archive_folder(spark) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return work_folder(spark, "archives")
