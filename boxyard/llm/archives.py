"""Write pages as WARC archives and find them again through a two-level capture index.

Every record is its own gzip member, so a byte range of an archive can be read alone.  A page whose payload an
earlier page already has becomes a revisit record without a payload.

The index lists captures by URL key, the host reversed (``com,example,www)/path``), so a site's pages stand
together.  Sorted keys are cut into compressed blocks; each index file ends with a sparse directory of its
blocks' first keys.  A lookup finds the file and then the block by binary search, and reads just that range.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.llm.texts import bound_batches, read, stored
from boxyard.session import new_run_folder

LEAST_REVISIT = 100
BLOCK_CAPTURES = 1000
# Archived bytes that one task reads back.
TASK_BYTES = 32 << 20
_TAIL = struct.Struct("<QQ")
_CAPTURE = "key string, file string, offset bigint, length bigint"


def url_key(url: Column) -> Column:
    """A URL with its host reversed; what has no ``://`` keeps its own text, and null gives an empty key."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    turned = F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), rest)
    return F.coalesce(F.when(url.contains("://"), turned).otherwise(url), F.lit(""))


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the shared one, made before any task writes to it."""
    folder = new_run_folder(spark, job)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return folder


def _identifier(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(identifier: str) -> int | None:
    number = identifier.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A WARC record, compressed as a gzip member of its own."""
    uri = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_identifier(page_id)}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_identifier(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse(member: bytes) -> dict:
    """What a record says about its page; a response's digest is taken of the payload itself."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    response = fields["WARC-Type"] == "response"
    digest = hashlib.sha256(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload": payload if response else None,
            "payload_bytes": len(payload) if response else size, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": None if response else _page(fields["WARC-Refers-To"])}


def _archived(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    task, file, offset = TaskContext.get(), None, 0
    path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
    for batch in batches:
        if file is None:
            system, name = fs.FileSystem.from_uri(path)
            file = system.open_output_stream(name, compression=None)
        offsets = [offset]
        for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
            member = record(*row, date)
            file.write(member)
            offsets.append(offsets[-1] + len(member))
        offset = offsets[-1]
        yield pa.record_batch({"key": batch.column("key"), "file": pa.array([path] * batch.num_rows, pa.string()),
                               "offset": pa.array(offsets[:-1], pa.int64()), "length": pa.array(np.diff(offsets), pa.int64())})
    if file:
        file.close()


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages(page_id, url, html)``; returns the captures ``(key, file, offset, length)``.

    A null page has an empty payload.  Of pages with equal payloads of at least 100 bytes, the one with the
    least ``page_id`` keeps it and all others refer to it; rows that repeat its id keep theirs too.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    source = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"),
                          F.sha2(payload, 256).alias("digest"))
    first = (source.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    first = stored(first, "payloads")
    rows = source.join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))).withColumn("key", url_key(F.col("url")))
    return stored(rows.mapInArrow(partial(_archived, folder=shared_folder(spark, "archives"), date=date), _CAPTURE), "captures")


def _indexed(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    task, file, offset, keys, blocks = TaskContext.get(), None, 0, [], []
    path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.index"
    last = ""
    for batch in batches:
        if file is None:
            system, name = fs.FileSystem.from_uri(path)
            file = system.open_output_stream(name, compression=None)
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("key", "file", "offset", "length"))))
        for start in range(0, len(rows), BLOCK_CAPTURES):
            part = rows[start : start + BLOCK_CAPTURES]
            data = zlib.compress(json.dumps(part).encode())
            file.write(data)
            keys.append(part[0][0])
            blocks.append((offset, len(data)))
            offset += len(data)
            last = part[-1][0]
    if file:
        directory = zlib.compress(json.dumps([keys, blocks]).encode())
        file.write(directory + _TAIL.pack(offset, len(directory)))
        file.close()
        yield pa.record_batch({"file": [path], "first": [keys[0]], "last": [last]})


def write_index(captures: DataFrame) -> DataFrame:
    """Write the capture index; returns its files with their first and last keys."""
    ordered = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    return stored(ordered.mapInArrow(partial(_indexed, folder=shared_folder(captures.sparkSession, "capture_index")),
                                     "file string, first string, last string"), "index_files")


class IndexFile:
    """Lookups in one file of the index."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        offset, size = _TAIL.unpack(self.file.read_at(_TAIL.size, self.file.size() - _TAIL.size))
        self.keys, self.blocks = json.loads(zlib.decompress(self.file.read_at(size, offset)))
        self.held: tuple[int, list] = (-1, [])

    def _block(self, number: int) -> list:
        if self.held[0] != number:
            offset, size = self.blocks[number]
            self.held = number, json.loads(zlib.decompress(self.file.read_at(size, offset)))
        return self.held[1]

    def find(self, key: str) -> Iterator[list]:
        """All captures of a key; they may run over several blocks."""
        for number in range(max(bisect_left(self.keys, key) - 1, 0), bisect_right(self.keys, key)):
            rows = self._block(number)
            yield from rows[bisect_left(rows, key, key=lambda r: r[0]) : bisect_right(rows, key, key=lambda r: r[0])]


def _routed(batches: Iterator[pa.RecordBatch], files: list[tuple[str, str, str]]) -> Iterator[pa.RecordBatch]:
    firsts, lasts = [f for _, f, _ in files], [x for _, _, x in files]
    for batch in batches:
        found = [(key, files[i][0]) for key in batch.column("key").to_pylist()
                 for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
        yield pa.record_batch({"key": pa.array([k for k, _ in found], pa.string()),
                               "index": pa.array([f for _, f in found], pa.string())})


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, index = None, None
    for batch in batches:
        rows = []
        for key, name in zip(batch.column("key").to_pylist(), batch.column("index").to_pylist()):
            if name != path:
                path, index = name, IndexFile(name)
            rows += index.find(key)
        yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in
                               enumerate((pa.string(), pa.string(), pa.int64(), pa.int64()))], ["key", "file", "offset", "length"])


def find_captures(index: DataFrame, urls: DataFrame) -> DataFrame:
    """Captures of every distinct ``url``, found by binary search in the index."""
    # One row for each index file, of which there are as many as shuffle partitions.
    files = sorted((r.file, r.first, r.last) for r in index.collect())
    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    routed = keys.mapInArrow(partial(_routed, files=files), "key string, index string")
    return routed.repartition("index").sortWithinPartitions("index", "key").mapInArrow(_looked_up, _CAPTURE)


def _records(batches: Iterator[pa.RecordBatch], payload: bool, span: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    path = file = None
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if payload else {})
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
        start = 0
        while start < len(rows):
            name, low, size = rows[start]
            end = start + 1
            # Records that touch are read as one range.
            while end < len(rows) and rows[end][:2] == (name, low + size) and size < span:
                size += rows[end][2]
                end += 1
            if name != path:
                system, where = fs.FileSystem.from_uri(name)
                path, file = name, system.open_input_file(where)
            data = file.read_at(size, low)
            out = [parse(data[o - low : o - low + n]) for _, o, n in rows[start:end]]
            yield pa.record_batch({k: pa.array([r[k] for r in out], kind) for k, kind in kinds.items()})
            start = end


def read_records(captures: DataFrame, payload: bool = True) -> DataFrame:
    """The records at the given places, read archive by archive in ascending ranges.

    Places are short and records long, so the number of tasks is taken from the bytes to read.
    """
    captures = stored(captures, "places")
    size = captures.agg(F.sum("length").alias("size")).first().size or 0
    schema = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
              + ", payload binary" * payload)
    return (captures.repartitionByRange(size // TASK_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(partial(_records, payload=payload), schema))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, find every URL through the index, and report the records read back."""
    pages = read(spark, folder, "pages")
    index = write_index(write_archives(pages))
    records = read_records(find_captures(index, pages), payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
