"""Whole texts in Arrow batches: byte-level word splitting and hashing shared by the text operators.

Words are runs of bytes other than ASCII white space (``\\x20``, ``\\x09``-``\\x0D``).  Those bytes never
occur inside a UTF-8 sequence, so words can be cut from the raw buffer without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.session import new_run_folder
from boxyard.sources.tables import table_path

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Text bytes worked on at once; numpy needs some tens of bytes for each.
SLICE_BYTES = 4 << 20

_BYTE_CODES = np.random.default_rng(35).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C17)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_GRAM_BASE = np.uint64(0xD1342543DE82EF97)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def bound_batches(spark: SparkSession, size: str = "16m") -> None:
    """Bound Arrow batches by bytes, so that batches of very long texts still fit in a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a frame to a new shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_digest(column: str = "text"):
    """16-byte digest that stands for a whole text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit(""))))


@dataclass
class Texts:
    """The texts (or binary values) of one column back to back, as bytes with their bounds."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        if data is None or not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        return cls(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


@dataclass
class Words:
    """All words of some texts: byte bounds of each word, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Words:
        inside = ~WHITE[texts.data]
        size = len(inside)
        starts, ends = inside.copy(), inside.copy()
        if size:
            starts[1:] &= ~inside[:-1]
            ends[:-1] &= ~inside[1:]
            edges = texts.bounds[(texts.bounds > 0) & (texts.bounds < size)]
            starts[edges] = inside[edges]
            ends[edges - 1] = inside[edges - 1]
        begin = np.flatnonzero(starts)
        return cls(texts.data, begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        powers = np.full(len(self.data) + 1, _BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers[:-1], out=total[1:])
        back = np.full(len(self.data) + 1, _BASE_INVERSE, np.uint64)
        back[0] = 1
        np.cumprod(back, out=back)
        return mix((total[self.ends] - total[self.starts]) * back[self.starts])

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the words, each followed by one space, and where each word starts in them (with the end)."""
        sizes = self.ends - self.starts + 1
        at = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.starts - at[:-1], sizes) + np.arange(at[-1])
        out = np.take(self.data, source, mode="clip") if len(source) else np.zeros(0, np.uint8)
        out[at[1:] - 1] = 32
        return out, at


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive word hashes."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(size if count else 0):
        total = total * _GRAM_BASE + words[i : i + count]
    return mix(total)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        bounds = Texts.of(batch.column(column)).bounds
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
