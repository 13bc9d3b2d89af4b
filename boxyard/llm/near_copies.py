"""Group near copies of documents by SimHash fingerprints, found through a Gray-order hierarchical index.

A fingerprint holds one bit per position that is set in over half of the hashes of a text's word shingles.
Distinct fingerprints are linked when they differ in at most ``distance`` bits; components of links are groups
of near copies.

The index is a tree.  Its top level are masked bit patterns: the 64 positions are cut into ``distance + 1``
bands, and since two linked fingerprints agree in at least one whole band, every pattern of a band's leading bits
is a node that Spark deals out by hash.  As many bits lead as leave some hundred fingerprints to a pattern; where
many more share one, the whole band takes its place.  Below it the fingerprints stand in the order of their Gray rank, in which neighbours
differ in few bits.  Each run of neighbours has a parent that holds the bits they share, every node keeps only
the bits that its parent lacks, and a search adds up differences on the way down, leaving a whole group as
soon as the sum exceeds the distance.

A whole band shared by more fingerprints than one task should hold is not searched: two fingerprints within
two bits of each other have a common neighbour at one bit from both, so grouping by all one-bit neighbours
links them exactly, in groups of at most 65.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxyard.llm.components import components
from boxyard.llm.texts import LOWER, Texts, Words, bound_batches, read, slices, stored

SEED = 42
FAN_OUT = 8
# Fingerprints that should share a pattern, and how many may before the whole band splits them.
PATTERN_ROWS, LARGE_PATTERN = 256, 4096
GROUP_ROWS = 50_000


def fingerprints_of(texts: Texts, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text; a text without words has fingerprint zero."""
    words = Words.of(Texts(LOWER[texts.data], texts.bounds))
    data, at = words.joined()
    raw = data.tobytes()
    counts = words.counts
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    begin = np.repeat(words.first[:-1] - first[:-1], shingles) + np.arange(first[-1])
    end = np.minimum(begin + shingle, np.repeat(words.first[1:], shingles))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in zip(at[begin].tolist(), (at[end] - 1).tolist())),
                         np.uint64, len(begin))
    out = np.zeros(len(counts), np.uint64)
    held = np.flatnonzero(shingles)
    if len(held):
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)).astype(np.uint8) & 1, first[held], dtype=np.int64)
            out[held] |= (2 * ones > shingles[held]).astype(np.uint64) << np.uint64(bit)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values = fingerprints_of(Texts.of(batch.column("text")), shingle)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(values.view(np.int64))})


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Where each value stands in the Gray code, whose neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class GrayIndex:
    """Fingerprints in Gray order below a hierarchy of shared bit patterns."""

    def __init__(self, values: np.ndarray):
        self.values = values[np.argsort(gray_rank(values))]
        value, fixed = self.values, np.full(len(values), ~np.uint64(0))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            if len(value) <= FAN_OUT:
                self.levels.append((value, fixed))
                break
            begin = np.arange(0, len(value), FAN_OUT)
            differ = np.bitwise_or.reduceat(value ^ np.repeat(value[begin], FAN_OUT)[: len(value)], begin)
            shared = np.bitwise_and.reduceat(fixed, begin) & ~differ
            self.levels.append((value, fixed & ~np.repeat(shared, FAN_OUT)[: len(value)]))
            value, fixed = value[begin] & shared, shared
        self.levels.reverse()

    def search(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's number and a stored value within the distance."""
        value, own = self.levels[0]
        query = np.repeat(np.arange(len(queries)), len(value))
        node = np.tile(np.arange(len(value)), len(queries))
        spent = np.zeros(len(node), np.uint8)
        for depth, (value, own) in enumerate(self.levels):
            if depth:
                query, spent = np.repeat(query, FAN_OUT), np.repeat(spent, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                inside = node < len(value)
                query, node, spent = query[inside], node[inside], spent[inside]
            spent = spent + np.bitwise_count((queries[query] ^ value[node]) & own[node])
            near = spent <= distance
            query, node, spent = query[near], node[near], spent[near]
        return query, self.values[node]


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each band pattern.  Rows arrive sorted by pattern, and no pattern outgrows a task."""
    def found(band: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        begin = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
        sizes = np.diff(np.append(begin, len(band)))
        # So few are a single node of the tree, without anything above to search.
        small = np.repeat(sizes <= FAN_OUT, sizes)
        for lag in range(1, min(FAN_OUT, len(band))):
            near = ((band[lag:] == band[:-lag]) & small[lag:]
                    & (np.bitwise_count(values[lag:] ^ values[:-lag]) <= distance))
            if near.any():
                yield pairs(values[lag:][near], values[:-lag][near])
        for a, n in zip(begin[sizes > FAN_OUT].tolist(), sizes[sizes > FAN_OUT].tolist()):
            index = GrayIndex(values[a : a + n])
            for start in range(0, n, 1024):
                queries = index.values[start : start + 1024]
                query, other = index.search(queries, distance)
                once = queries[query] < other
                if once.any():
                    yield pairs(queries[query][once], other[once])

    def pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    bands, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        bands = np.concatenate([bands, batch.column("band").to_numpy()])
        values = np.concatenate([values, batch.column("fingerprint").to_numpy().view(np.uint64)])
        if len(bands) and (cut := int(np.flatnonzero(np.append(True, bands[1:] != bands[:-1]))[-1])):
            yield from found(bands[:cut], values[:cut])
            bands, values = bands[cut:], values[cut:]
    if len(bands):
        yield from found(bands, values)


def _patterns(edges: list[int], bits: int) -> list[Column]:
    """A hash for each band of its ``bits`` leading positions; the band's number keeps equal patterns apart."""
    masks = [(1 << high) - (1 << max(low, high - bits)) for low, high in zip(edges[:-1], edges[1:])]
    return [F.xxhash64(F.lit(i), F.lit(bits), F.col("fingerprint").bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m)))
            for i, m in enumerate(masks)]


def _banded(values: DataFrame, distance: int, pattern_rows: int, large: int) -> DataFrame:
    """``(fingerprint, band)``: every fingerprint under one pattern of each band."""
    edges = np.linspace(0, 64, distance + 2).astype(int).tolist()
    bits = max(values.count() // pattern_rows, 1).bit_length() - 1
    both = [F.struct(short.alias("band"), whole.alias("whole")) for short, whole in zip(_patterns(edges, bits), _patterns(edges, 64))]
    banded = values.select("fingerprint", F.explode(F.array(*both)).alias("at")).select("fingerprint", "at.*")
    crowded = stored(banded.groupBy("band").count().where(F.col("count") > large).select("band", F.lit(True).alias("large")), "bands")
    if crowded.isEmpty():
        return banded.drop("whole")
    return banded.join(crowded, "band", "left").select("fingerprint", F.when(F.col("large"), F.col("whole")).otherwise(F.col("band")).alias("band"))


def link_fingerprints(values: DataFrame, distance: int = 2, group_rows: int = GROUP_ROWS, pattern_rows: int = PATTERN_ROWS,
                      large: int = LARGE_PATTERN) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``distance`` bits (at most 2)."""
    if not 0 <= distance <= 2:
        raise ValueError("the distance is 0, 1 or 2 bits")
    banded = _banded(values, distance, pattern_rows, large)
    hot = banded.groupBy("band").count().where(F.col("count") > group_rows).select("band", F.lit(True).alias("hot"))
    hot = stored(hot, "bands")
    crowded = not hot.isEmpty()
    cool = banded.join(hot, "band", "left_anti") if crowded else banded
    links = (cool.repartition("band").sortWithinPartitions("band")
             .mapInArrow(partial(_links, distance=distance), "a bigint, b bigint"))
    if crowded:
        flips = [0, *(1 << i for i in range(63)), -(2**63)]
        around = (banded.join(hot, "band", "left_semi").select("fingerprint").distinct()
                  .select("fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(f)) for f in flips]))
                          .alias("neighbour")))
        least = around.groupBy("neighbour").agg(F.min("fingerprint").alias("b"), F.collect_list("fingerprint").alias("all"))
        star = least.select(F.explode("all").alias("a"), "b").where("a != b").distinct()
        links = links.union(star.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance) if distance == 2
                            else around.alias("x").join(around.alias("y"), "neighbour")
                            .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
                            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).where("a < b"))
    return links


def group_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the fingerprint of each document and the least id it is linked to.

    Only ``doc_id`` and ``text`` are read.  A null text counts as empty; empty texts have fingerprint zero and
    are linked like all others.  A null ``doc_id`` takes part, but never names a group unless it has no other
    member.  An empty table gives an empty table.
    """
    bound_batches(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    marked = stored(docs.select("doc_id", "text").mapInArrow(partial(_fingerprints, shingle=shingle), schema), "fingerprints")
    values = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    named = components(link_fingerprints(values, distance, group_rows))
    named = values.join(named.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the least document id of its group of near copies."""
    groups = group_near_copies(read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
