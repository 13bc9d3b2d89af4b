"""Byte-level BPE: token ids, character offsets and exact bytes of whole texts, over Arrow batches.

A rank file lists the tokens' bytes by rank.  It becomes a tokenizer of the ``tokenizers`` library whose vocabulary
spells each byte as one printable character, and whose merges are all ways to join two tokens into a third.  A text
is cut before white space that follows a visible ASCII character, and between an ASCII letter and a stop.  No match of
the split pattern can reach across such a place, so a part that returns is encoded once.  Decoding looks up each id's bytes.  A character may be split over
several tokens: bytes come back exactly, offsets cover the whole character, and text decoded from only some of its
tokens holds U+FFFD in its place.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, pre_tokenizers
from tokenizers.models import BPE

from boxyard.llm.encoder import tokenizer_path
from boxyard.llm.texts import WHITE, Texts, bound_batches, read, slices

RANKS = "byte_bpe_multi_50k.tiktoken"
# The split pattern that was published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Parts that the pattern leaves whole: most words of languages in Latin script.
_PLAIN = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+|[.,;:!?]")
_LETTERS, _STOPS = np.zeros(256, bool), np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_STOPS[list(b".,;:!?")] = True
# Parts handed to the tokenizer at once, and parts whose ids a worker remembers.
_PARTS = 20_000
_KNOWN = 500_000


def byte_characters() -> list[str]:
    """A printable character for each byte: its own in Latin-1 if that is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one token in base64 and its id on each line."""
    with open(path, "rb") as file:
        return {b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def tokenizer_of(ranks: dict[bytes, int], pattern: str = SPLIT) -> Tokenizer:
    """A tokenizer that joins, in each match of ``pattern``, the two neighbours that give the lowest rank first."""
    names = byte_characters()
    spelled = {token: "".join(names[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        halves = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += [(spelled[a], spelled[b]) for a, b in sorted(halves, key=lambda h: (ranks[h[0]], ranks[h[1]]))]
    out = Tokenizer(BPE(vocab={spelled[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    out.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return out


class ByteTable:
    """The bytes of all tokens back to back, to decode many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, number in ranks.items():
            tokens[number] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, and where each id's bytes start in them (with the end)."""
        sizes = self.sizes[ids]
        at = np.concatenate([[0], np.cumsum(sizes)])
        return self.data[np.repeat(self.starts[ids] - at[:-1], sizes) + np.arange(at[-1])], at

    def offsets(self, texts: Texts, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first character of each id in its text, and the one after its last."""
        leads = np.concatenate([[0], np.cumsum(texts.data & 0xC0 != 0x80)])
        at = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        before = np.repeat(leads[texts.bounds[:-1]], np.diff(first))
        return leads[at[:-1] + 1] - 1 - before, leads[at[1:]] - before


@lru_cache(maxsize=1)
def encoder(definition: str) -> ByteEncoder:
    return ByteEncoder(definition)


class ByteEncoder:
    """Encodes texts with one tokenizer of :func:`tokenizer_of`; made once in each Python worker."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.spelling = dict(enumerate(byte_characters()))

    def _ids(self, parts: list[str]) -> list[bytes]:
        """The ids of each part; plain parts go straight to the model, which saves most of the tokenizer's time."""
        known, tokenize, new = self.known, self.tokenizer.model.tokenize, []
        if len(known) > _KNOWN:
            known.clear()
        for part in parts:
            if part not in known:
                if _PLAIN.fullmatch(part):
                    spelled = part.encode().decode("latin-1").translate(self.spelling)
                    known[part] = array("I", [t.id for t in tokenize(spelled)]).tobytes()
                else:
                    new.append(part)
        for start in range(0, len(new), _PARTS):
            some = new[start : start + _PARTS]
            for part, coded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[part] = array("I", coded.ids).tobytes()
        return [known[p] for p in parts]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start in it (with the end)."""
        cut = np.zeros(len(texts.data) + 1, bool)
        before, after = texts.data[:-1], texts.data[1:]
        cut[1:-1] = WHITE[after] & (before > 32) & (before < 127) | _STOPS[after] & _LETTERS[before]
        cut[texts.bounds] = True
        cuts = np.flatnonzero(cut)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(texts.data))
        coded = parts.dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        which = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        source = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])
        return np.frombuffer(b"".join(ids), np.uint32)[source], ends[np.searchsorted(cuts, texts.bounds)]


def _binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _encoded(batches: Iterator[pa.RecordBatch], definition: Broadcast, names: list[str], table: Broadcast | None) -> Iterator[pa.RecordBatch]:
    tool = encoder(definition.value)
    for batch in slices(batches):
        texts = Texts.of(batch.column("text"))
        ids, first = tool.encode(texts)
        columns = {n: batch.column(n) for n in names} | {
            "n_tokens": pa.array(np.diff(first), pa.int64()), "ids": _binaries(ids.astype("<u4"), first * 4)}
        if table:
            for name, values in zip(("starts", "ends"), table.value.offsets(texts, ids, first)):
                columns[name] = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int32()))
        yield pa.record_batch(columns)


def encode_bytes(docs: DataFrame, ranks: str, offsets: bool = False) -> DataFrame:
    """Documents with ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) in place of ``text``.

    ``ranks`` is the path of a rank file.  With ``offsets``, ``starts`` and ``ends`` give for each id the characters
    of the text that it covers, a split character counting for each of its ids.  A null text counts as empty and has
    no ids; a text of any length is encoded whole.  Repeated rows are all kept, other columns pass through, columns
    with the new names are replaced, and an empty table gives an empty table.
    """
    spark, tokens = docs.sparkSession, read_ranks(ranks)
    bound_batches(spark)
    new = [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]
    if offsets:
        new += [T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("starts", "ends")]
    names = [c for c in docs.columns if c != "text" and c not in [f.name for f in new]]
    share = spark.sparkContext.broadcast  # a vocabulary has a few megabytes at any corpus size
    task = partial(_encoded, definition=share(tokenizer_of(tokens).to_str()), names=names, table=share(ByteTable(tokens)) if offsets else None)
    return docs.select(*names, "text").mapInArrow(task, T.StructType([*[docs.schema[n] for n in names], *new]))


def _decoded(batches: Iterator[pa.RecordBatch], table: Broadcast, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "ids"):
        coded = Texts.of(batch.column("ids"))
        data, at = table.value.decode(np.frombuffer(coded.data.tobytes(), "<u4"))
        yield pa.record_batch({n: batch.column(n) for n in names} | {"decoded": _binaries(data, at[coded.bounds // 4])})


def decode_bytes(coded: DataFrame, ranks: str) -> DataFrame:
    """Rows of :func:`encode_bytes`, or any part of their ids, with the bytes that the ids stand for as ``decoded``.

    Null ids count as none.  Bytes of a character whose other ids are missing are given as they are; see
    :func:`decoded_text` for text.
    """
    bound_batches(coded.sparkSession)
    names = [c for c in coded.columns if c != "decoded"]
    task = partial(_decoded, table=coded.sparkSession.sparkContext.broadcast(ByteTable(read_ranks(ranks))), names=names)
    return coded.select(*names).mapInArrow(task, T.StructType([*[coded.schema[n] for n in names], T.StructField("decoded", T.BinaryType())]))


def decoded_text(column: str) -> Column:
    """Decoded bytes as text, with U+FFFD for characters of which some bytes are missing."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of its byte-level ids, a digest of them, and a digest of the bytes they decode to."""
    ranks = tokenizer_path(RANKS)
    coded = encode_bytes(read(spark, folder, "documents").select("doc_id", "text"), ranks)
    return decode_bytes(coded, ranks).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                             F.sha2("decoded", 256).alias("decoded_sha256"))
