"""Store token ids bit-packed in files, and read them back whole or in ranges.

An id takes the least bits that hold the vocabulary.  A file holds blocks of 65,536 packed ids and ends with a
footer: the byte offset of every block, the id and token count of every document, and the footer's own size.
Any range of ids is read by seeking to its blocks, and numpy unpacks a block at once.

Documents stand in ascending order of ``doc_id``, within files and across them.  Each task writes its own file
in a folder that all machines share, under a name of its own attempt; only files named in the manifest count,
so a repeated task leaves no trace.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boxyard.llm.encoder import ENCODED_BYTES, encoder, shipped, tokenizer_path
from boxyard.llm.texts import Texts, bound_batches, read, slices, stored
from boxyard.session import new_run_folder

BLOCK = 1 << 16
TAIL = struct.Struct("<QQQQ")  # blocks, documents, bits for each id, bytes of packed ids


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive little-endian fields of ``bits`` bits."""
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(fields[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    fields = np.zeros((count, 32), np.uint8)
    fields[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(fields, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    def __init__(self, path: str, bits: int):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_output_stream(name)
        self.bits, self.waiting, self.held = bits, [], 0
        self.offsets: list[int] = []
        self.documents: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_ids: np.ndarray, present: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.documents.append(np.stack([doc_ids, present, counts], 1).astype("<i8"))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK:
            self._write(self.held // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        for start in range(0, count, BLOCK):
            data = pack(ids[start : min(start + BLOCK, count)], self.bits)
            self.offsets.append(self.size)
            self.file.write(data)
            self.size += len(data)
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> None:
        if self.held:
            self._write(self.held)
        documents = np.concatenate(self.documents) if self.documents else np.zeros((0, 3), "<i8")
        self.file.write(np.array(self.offsets, "<u8").tobytes() + documents.tobytes())
        self.file.write(TAIL.pack(len(self.offsets), len(documents), self.bits, self.size))
        self.file.close()


class TokenReader:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        end = self.file.size() - TAIL.size
        blocks, documents, self.bits, self.size = TAIL.unpack(self.file.read_at(TAIL.size, end))
        footer = self.file.read_at(end - self.size, self.size)
        self.offsets = np.append(np.frombuffer(footer, "<u8", blocks), self.size).astype(np.int64)
        self.documents = np.frombuffer(footer, "<i8", offset=8 * blocks).reshape(documents, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.documents[:, 2])])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids at positions ``start`` to ``end`` of the file, read from only the blocks that hold them."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        held = min((last + 1) * BLOCK, int(self.starts[-1])) - first * BLOCK
        return unpack(data, self.bits, held)[start - first * BLOCK : end - first * BLOCK]


def _written(batches: Iterator[pa.RecordBatch], definition: Broadcast, folder: str, end_id: int | None) -> Iterator[pa.RecordBatch]:
    task, writer, documents, tokens = TaskContext.get(), None, 0, 0
    path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.ids"
    tool = encoder(definition.value)
    for batch in slices(batches, size=ENCODED_BYTES):
        writer = writer or TokenWriter(path, tool.bits)
        ids, at = tool.encode(Texts.of(batch.column("text")))
        if end_id is not None:
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
        keys = batch.column("doc_id")
        writer.add(keys.fill_null(0).to_numpy(), keys.is_valid().to_numpy(zero_copy_only=False), np.diff(at), ids)
        documents, tokens = documents + batch.num_rows, tokens + len(ids)
    if writer:
        writer.close()
        yield pa.record_batch({"file": [path], "part": pa.array([task.partitionId()], pa.int32()),
                               "documents": pa.array([documents], pa.int64()), "tokens": pa.array([tokens], pa.int64())})


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """Encode all texts into packed files; returns the manifest ``(file, part, documents, tokens, start)``.

    ``start`` counts the ids in all files before.  A null text counts as empty; ``end_id`` is appended to every
    document, empty ones too.  Rows that repeat a ``doc_id`` are all kept, in the order of their texts; a null
    one comes first.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = new_run_folder(spark, "token_files")
    where = spark._jvm.org.apache.hadoop.fs.Path(folder)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(where)
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    manifest = stored(ordered.mapInArrow(partial(_written, definition=shipped(spark, tokenizer), folder=folder, end_id=end_id),
                                         "file string, part int, documents bigint, tokens bigint"), "token_manifest")
    # One row for each file, so one task can order them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _documents(batches: Iterator[pa.RecordBatch], size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            reader = TokenReader(path)
            row, last = 0, len(reader.documents)
            while row < last:
                end = max(row + 1, int(np.searchsorted(reader.starts, reader.starts[row] + size, "right")) - 1)
                bounds = reader.starts[row : end + 1]
                raw = reader.ids(int(bounds[0]), int(bounds[-1])).tobytes()
                at = ((bounds - bounds[0]) * 4).tolist()
                keys, present, counts = reader.documents[row:end].T
                yield pa.record_batch({
                    "doc_id": pa.array(keys, pa.int64(), mask=present == 0), "start": pa.array(bounds[:-1] + start, pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids": pa.array([raw[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())})
                row = end


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document; ids are little-endian unsigned 32-bit integers.

    Every file is read by a task of its own.  Spark can't tell from the short manifest how much there is to read,
    so the number of tasks is given.
    """
    files = max(manifest.count(), 1)
    return manifest.select("file", "start").repartition(files).mapInArrow(
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed ids, read the files back, and give each document's place and checksum."""
    manifest = write_token_files(read(spark, folder, "documents"), tokenizer_path(), end_id=1)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
