"""Encode documents with BPE, encoding passages that documents share only once.

A rolling hash over the last 16 bytes cuts texts into chunks of about 2 kB at places that depend on the
content alone, so a shared passage gives equal chunks wherever it stands.  Chunks that occur more than once
are encoded in the first text that holds them, and their ids are joined to all others; the rest are encoded in
place.  A cut may fall inside a word, where the ids of both chunks are wrong.  Each such join is repaired: the
word is encoded anew and replaces its two halves, once the ids around it agree with the halves' own ids; where
they do not, the text is encoded whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxyard.llm.encoder import Encoder, encoder, shipped, tokenizer_path
from boxyard.llm.texts import Texts, Words, bound_batches, mix, read, slices, stored, text_digest

ROLLING = 16
CHUNK_BYTES = 2048
_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def cut(texts: Texts, size: int = CHUNK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Byte bounds of all chunks, and the first chunk of each text (with the end).  ``size`` is a power of two."""
    data = texts.data
    rolled, width = _CODES[data], 1
    while width < ROLLING:  # doubling: the hash of 2w bytes comes from those of its halves
        rolled[width:] = rolled[width:] + rolled[:-width] * np.uint64(2 * width + 0x9E3779B1)
        width *= 2
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = mix(rolled) & np.uint64(size - 1) == 0
    ends[:-1] &= data & 0xC0 != 0x80  # never inside a character
    for i in range(ROLLING):  # the hash would reach into the text before
        ends[np.minimum(texts.bounds + i, len(data))] = False
    ends[texts.bounds] = True
    bounds = np.flatnonzero(ends)
    return bounds, np.searchsorted(bounds, texts.bounds)


def _pieces(raw: bytes, bounds: np.ndarray) -> list[bytes]:
    at = bounds.tolist()
    return [raw[a:b] for a, b in zip(at[:-1], at[1:])]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts.of(batch.column("text"))
        bounds, first = cut(texts)
        keys = [hashlib.blake2b(p, digest_size=16).digest() for p in _pieces(texts.data.tobytes(), bounds)]
        yield pa.record_batch({"digest": batch.column("digest"), "id": batch.column("id"),
                               "chunks": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(keys, pa.binary()))})


def _owned(batches: Iterator[pa.RecordBatch], definition: Broadcast) -> Iterator[pa.RecordBatch]:
    """Ids of the shared chunks that a text is the first to hold; of equal texts, only the named one counts."""
    tool = encoder(definition.value)
    for batch in slices(batches):
        ids = batch.column("row").field(batch.column("row").type.get_field_index("doc_id")).to_pylist()
        batch = batch.filter(pa.array([a == b for a, b in zip(ids, batch.column("id").to_pylist())], pa.bool_()))
        texts = Texts.of(batch.column("text"))
        bounds, first = cut(texts)
        wanted = batch.column("own")
        rows = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        at = first[rows] + wanted.flatten().to_numpy()
        raw = texts.data.tobytes()
        parts = [raw[a:b] for a, b in zip(bounds[at].tolist(), bounds[at + 1].tolist())]
        yield pa.record_batch({"chunk": pa.array([hashlib.blake2b(p, digest_size=16).digest() for p in parts], pa.binary()),
                               "ids": pa.array([i.astype(tool.kind).tobytes() for i in tool.encode_strings(parts)], pa.binary())})


def join_chunks(tool: Encoder, texts: Texts, given: dict[tuple[int, int], np.ndarray]) -> list[np.ndarray]:
    """The ids of each text, from its chunks' ids; ``given`` holds known ids by text and chunk number."""
    raw = texts.data.tobytes()
    if not tool.by_word:  # white space doesn't bound what a join can change
        return tool.encode_strings(_pieces(raw, texts.bounds))
    bounds, first = cut(texts)
    ids: list = [None] * max(len(bounds) - 1, 0)
    for (row, number), known in given.items():
        ids[first[row] + number] = known
    missing = [i for i, known in enumerate(ids) if known is None]
    at = bounds.tolist()
    for i, own in zip(missing, tool.encode_strings([raw[at[i] : at[i + 1]] for i in missing])):
        ids[i] = own

    words = Words.of(texts)
    inner = np.setdiff1d(bounds, texts.bounds)
    word = np.unique(np.searchsorted(words.starts, inner) - 1)
    word = word[word >= 0]
    low, high = words.starts[word], words.ends[word]
    left, right = np.searchsorted(bounds, low, "right") - 1, np.searchsorted(bounds, high, "left") - 1
    split = left < right
    low, high, left, right = (x[split].tolist() for x in (low, high, left, right))
    n = len(low)
    whole = tool.encode_strings([raw[a:b] for a, b in zip(low, high)]
                                + [raw[a : at[i + 1]] for a, i in zip(low, left)]
                                + [raw[at[i] : b] for b, i in zip(high, right)])
    begin, end = [0] * len(ids), [len(x) for x in ids]
    after: dict[int, np.ndarray] = {}
    wrong = set()
    for k, (i, j) in enumerate(zip(left, right)):
        tail, head = whole[n + k], whole[2 * n + k]
        if not (np.array_equal(ids[i][len(ids[i]) - len(tail) :], tail) and np.array_equal(ids[j][: len(head)], head)):
            wrong.add(int(np.searchsorted(first, i, "right")) - 1)
        end[i] -= len(tail)
        begin[j] = len(head)
        for inside in range(i + 1, j):
            end[inside] = 0
        after[i] = whole[k]
    out = []
    for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if row in wrong:
            out += tool.encode_strings([raw[at[a] : at[b]]])
            continue
        parts = []
        for i in range(a, b):
            parts.append(ids[i][begin[i] : max(begin[i], end[i])])
            if i in after:
                parts.append(after[i])
        out.append(np.concatenate(parts) if parts else np.zeros(0, np.uint32))
    return out


def _joined(batches: Iterator[pa.RecordBatch], definition: Broadcast, names: list[str], decode: bool) -> Iterator[pa.RecordBatch]:
    tool = encoder(definition.value)
    for batch in slices(batches):
        held = batch.column("given").to_pylist()
        given = {(row, g["number"]): np.frombuffer(g["ids"], tool.kind).astype(np.uint32) for row, all_ in enumerate(held) for g in all_ or ()}
        ids = join_chunks(tool, Texts.of(batch.column("text")), given)
        columns = {n: batch.column(n) for n in names} | {
            "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
            "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())}
        if decode:
            texts = tool.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)
            columns["decoded"] = pa.array(texts, pa.string())
        yield pa.record_batch(columns)


def encode_documents(docs: DataFrame, tokenizer: str, decode: bool = True) -> DataFrame:
    """Documents with ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and, on demand, ``decoded`` text.

    The ids are exactly those that the tokenizer gives for each whole text, without special tokens.  All
    columns but ``text`` pass through; columns of the three new names are replaced.  A null text counts as
    empty and has no ids.  Repeated rows are all kept, and an empty table gives an empty table.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    definition = shipped(spark, tokenizer)
    names = [c for c in docs.columns if c not in ("text", "n_tokens", "ids", "decoded")]
    source = docs.select(F.struct(*names).alias("row"), text_digest().alias("digest"), "text").where("digest is not null")

    hashed = docs.select(text_digest().alias("digest"), F.col("doc_id").cast("bigint").alias("id"), "text").mapInArrow(
        _digests, "digest binary, id bigint, chunks array<binary>")
    chunks = stored(hashed.select("digest", "id", F.posexplode("chunks").alias("number", "chunk")), "chunks")
    owners = (chunks.groupBy("chunk").agg(F.min(F.struct("digest", "number", "id")).alias("owner"), F.count("*").alias("n"))
              .where("n > 1"))
    owners = stored(owners.select("chunk", "owner.*"), "shared_chunks")
    own = owners.groupBy("digest", "id").agg(F.collect_list("number").alias("own"))
    # Both joins with the texts shuffle them alike, so Spark moves them once.
    encoded = (source.join(own, "digest").select("row", "text", "own", "id")
               .mapInArrow(partial(_owned, definition=definition), "chunk binary, ids binary"))
    shared = chunks.select("digest", "number", "chunk").distinct().join(owners.select("chunk"), "chunk")
    given = (shared.join(encoded, "chunk").groupBy("digest")
             .agg(F.collect_list(F.struct("number", "ids")).alias("given")))
    schema = T.StructType([*[docs.schema[n] for n in names], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType()), *[T.StructField("decoded", T.StringType())] * decode])
    return (source.join(given, "digest", "left").select("row.*", "text", "given")
            .mapInArrow(partial(_joined, definition=definition, names=names, decode=decode), schema))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of its ids, a digest of them, and a digest of the text they decode to."""
    coded = encode_documents(read(spark, folder, "documents").select("doc_id", "text"), tokenizer_path())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
