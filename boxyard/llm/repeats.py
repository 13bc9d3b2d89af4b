"""Remove long passages that occur more than once in a corpus.

Every word covered by a window of 35 words whose sequence also starts elsewhere is removed.  The windows
are found with suffix trees split by prefix:

* Of the suffixes inside a window, the one whose 8-word prefix hashes lowest stands for the window, so equal
  windows meet at equal prefixes and only one suffix in about fourteen is kept.
* Suffixes are dealt out by prefix.  A prefix that occurs once has no inner node and is dropped before any
  text moves.  A prefix with more suffixes than a task should hold is lengthened to the full window, where
  counting settles the matter and no tree is needed.
* The suffixes of the remaining prefixes are sorted; the common prefix lengths of neighbours give the inner
  nodes of the subtree.  Suffixes below a node that also agree in the words before them form a repeat, and
  repeats of 35 words or more are marked.

Equal texts are analysed once under their digest, so a large group of copies costs as much as one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxyard.llm.texts import Texts, Words, bound_batches, gram_hashes, read, slices, stored, text_digest

PREFIX = 8
# Suffixes of one prefix that a task sorts in memory, at about 2 kB each.
GROUP_ROWS = 100_000


def suffix_groups(hashes: np.ndarray, first: np.ndarray, window: int, prefix: int):
    """The suffixes that stand for the windows of each text.

    Returns, per suffix: the word at which its first window starts, how many consecutive windows it stands
    for, the word at which the suffix itself starts, and the hash of its prefix.
    """
    count = len(hashes) - window + 1
    if count <= 0:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, np.zeros(0, np.uint64)
    grams = gram_hashes(hashes, prefix)
    least, where, width, span = grams, np.arange(len(grams)), 1, window - prefix + 1
    while width < span:
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        where = np.where(later, where[step:], where[:-step])
        width += step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[:count] == text[window - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (where[1:] != where[:-1]) | (text[1:count] != text[: count - 1])
    begin = np.flatnonzero(new)
    sizes = np.bincount((np.cumsum(new) - 1)[whole], minlength=len(begin))
    return begin, sizes, where[begin], grams[where[begin]]


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _prefixes(batches: Iterator[pa.RecordBatch], window: int, prefix: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words.of(Texts.of(batch.column("text")))
        begin, _, _, keys = suffix_groups(words.hashes(), words.first, window, prefix)
        bounds = np.searchsorted(begin, words.first)
        starts = begin - np.repeat(words.first[:-1], np.diff(bounds))
        yield pa.record_batch({"digest": batch.column("digest"), "id": batch.column("id"),
                               "starts": _lists(starts, bounds, pa.int64()),
                               "keys": _lists(keys.view(np.int64), bounds, pa.int64())})


def _segments(batches: Iterator[pa.RecordBatch], window: int, prefix: int, long: bool) -> Iterator[pa.RecordBatch]:
    """Text around each wanted suffix or, for lengthened prefixes, a digest of each of its windows."""
    for batch in slices(batches):
        words = Words.of(Texts.of(batch.column("text")))
        hashes = words.hashes()
        begin, sizes, anchors, keys = suffix_groups(hashes, words.first, window, prefix)
        wanted = batch.column("wanted")
        rows = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        at = np.searchsorted(begin, words.first[rows] + wanted.flatten().to_numpy())
        begin, sizes, anchors, keys = begin[at], sizes[at], anchors[at], keys[at]
        digests = batch.column("digest").take(pa.array(rows))
        starts = begin - words.first[rows]
        if long:
            each = np.repeat(np.arange(len(at)), sizes)
            shift = np.arange(len(each)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            one = gram_hashes(hashes, window)[begin[each] + shift]
            two = gram_hashes(hashes ^ np.uint64(0x5DEECE66D), window)[begin[each] + shift]
            yield pa.record_batch({"digest": digests.take(pa.array(each)), "start": pa.array(starts[each] + shift),
                                   "one": pa.array(one.view(np.int64)), "two": pa.array(two.view(np.int64))})
            continue
        last = begin + sizes + window - 2
        low, high = words.starts[begin], words.ends[last]
        length = high - low
        bounds = np.concatenate([[0], np.cumsum(length)])
        source = np.repeat(low - bounds[:-1], length) + np.arange(bounds[-1])
        text = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int64)),
                                                pa.py_buffer(words.data[source]))
        yield pa.record_batch({"digest": digests, "start": pa.array(starts), "windows": pa.array(sizes, pa.int32()),
                               "before": pa.array(anchors - begin, pa.int32()), "key": pa.array(keys.view(np.int64)),
                               "text": text.cast(pa.string())})


def repeated_windows(keys: np.ndarray, hashes: np.ndarray, first: np.ndarray, before: np.ndarray,
                     sizes: np.ndarray, window: int, prefix: int) -> np.ndarray:
    """For each suffix, a bit for each of its windows that another suffix of the same prefix also holds."""
    rows, span = len(keys), window - prefix + 1
    anchor, end = first[:-1] + before, first[1:]
    column = anchor[:, None] + np.arange(window)
    right = np.where(column < end[:, None], hashes[np.minimum(column, len(hashes) - 1)], np.uint64(0))
    material = np.ascontiguousarray(np.concatenate([keys[:, None], right], 1).astype(">u8"))
    order = np.argsort(material.view(f"V{material.shape[1] * 8}").ravel(), kind="stable")
    material = material[order]
    same = material[1:] == material[:-1]
    common = np.where(same.all(1), window, np.argmin(same, 1) - 1)
    bits = np.zeros(rows, np.int64)
    left = np.zeros(rows, np.uint64)
    before, sizes, anchor = before[order], sizes[order], anchor[order]
    for back in range(span):
        if back:
            word = hashes[np.maximum(anchor - back, 0)]
            left = (left + word) * np.uint64(0xD1342543DE82EF97)
        node = np.concatenate([[0], np.cumsum(common < window - back)])
        at = before - back
        held = np.flatnonzero((at >= 0) & (at < sizes))
        if len(held) < 2:
            continue
        held = held[np.lexsort((left[held], node[held]))]
        equal = (node[held[1:]] == node[held[:-1]]) & (left[held[1:]] == left[held[:-1]])
        twice = held[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])]
        bits[twice] |= np.int64(1) << at[twice]
    out = np.zeros(rows, np.int64)
    out[order] = bits
    return out


def _subtrees(batches: Iterator[pa.RecordBatch], window: int, prefix: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by prefix; a prefix that runs over the end of a batch waits for the next."""
    def marked(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        words = Words.of(Texts.of(table["text"].combine_chunks()))
        number = lambda name: table[name].to_numpy()
        bits = repeated_windows(number("key").view(np.uint64), words.hashes(), words.first,
                                number("before").astype(np.int64), number("windows").astype(np.int64), window, prefix)
        found = pa.array(bits != 0)
        kept = pa.table({"digest": table["digest"], "start": table["start"], "bits": pa.array(bits)}).filter(found)
        return kept.combine_chunks().to_batches()

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield from marked(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        elif waiting and waiting[-1].column("key")[0].as_py() != int(keys[0]):
            yield from marked(pa.Table.from_batches(waiting))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield from marked(pa.Table.from_batches(waiting))


def _without(texts: Texts, words: Words, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts without the removed words and the white space between two of them."""
    goes_on = np.append(removed[:-1] & removed[1:], False)
    inner = words.first[(words.first > 0) & (words.first < len(removed))]
    goes_on[inner - 1] = False
    first, last = removed.copy(), removed & ~goes_on
    first[1:] &= ~goes_on[:-1]
    change = np.zeros(len(texts.data) + 1, np.int8)
    change[words.starts[first]] += 1
    change[words.ends[last]] -= 1
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    return texts.data[kept], np.concatenate([[0], np.cumsum(kept)])[texts.bounds]


def _cleaned(batches: Iterator[pa.RecordBatch], names: list[str], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts.of(batch.column("text"))
        words = Words.of(texts)
        counts = words.counts
        marks = np.zeros(len(words.starts) + 1, np.int64)
        held = batch.column("marks")
        rows = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy()) if held.null_count == 0
                         else held.value_lengths().fill_null(0).to_numpy())
        flat = held.flatten()
        starts = words.first[rows] + flat.field("start").to_numpy()
        bits = flat.field("bits").to_numpy()
        for i in range(63):
            hit = starts[(bits >> i) & 1 == 1] + i
            np.add.at(marks, hit, 1)
            np.add.at(marks, hit + window, -1)
        removed = np.cumsum(marks)[:-1] > 0
        copied = batch.column("copied").fill_null(False).to_numpy(zero_copy_only=False) & (counts >= window)
        removed |= np.repeat(copied, counts)
        gone = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
        data, bounds = _without(texts, words, removed)
        text = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        columns = {n: batch.column(n) for n in names} | {
            "text": pc.if_else(batch.column("text").is_valid(), text.cast(pa.string()), pa.scalar(None, pa.string())),
            "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(gone, pa.int64())}
        yield pa.record_batch(columns)


def remove_repeats(docs: DataFrame, window: int = 35, prefix: int = PREFIX, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Documents with every word removed that a repeated window of ``window`` words covers.

    ``docs`` needs ``doc_id`` and ``text``.  All other columns pass through; ``n_words`` and ``n_removed`` are
    added (columns of those names are replaced).  A passage is cut from its first word to its last, and all
    around it stays as it was, line breaks and indentation too; a text that loses nothing is returned unchanged.
    A null text has no words; a text shorter than the window is never cut.  Repeated rows are copies of
    one another, so they lose every window.  An empty table gives an empty table.
    """
    if not prefix <= window <= prefix + 62:
        raise ValueError("a window takes at least the prefix and at most 62 words more")
    spark = docs.sparkSession
    bound_batches(spark)
    source = docs.select(text_digest().alias("digest"), F.col("doc_id").alias("id"), "text")
    size = {"window": window, "prefix": prefix}
    prefixes = stored(source.mapInArrow(partial(_prefixes, **size),
                                        "digest binary, id bigint, starts array<bigint>, keys array<bigint>"), "prefixes")
    texts = prefixes.groupBy("digest").agg(F.min("id").alias("id"), (F.count("*") > 1).alias("copied"))
    suffixes = (prefixes.where(F.size("keys") > 0).dropDuplicates(["digest"])
                .select("digest", F.explode(F.arrays_zip("starts", "keys")).alias("s"))
                .select("digest", F.col("s.starts").alias("start"), F.col("s.keys").alias("key")))
    # One prefix may hold a large part of all suffixes.  Joined from a table, its rows can be split over tasks.
    common = stored(suffixes.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "prefixes")
    shared = (suffixes.join(common, "key").groupBy("digest")
              .agg(F.collect_list(F.when(F.col("n") <= group_rows, F.col("start"))).alias("short"),
                   F.collect_list(F.when(F.col("n") > group_rows, F.col("start"))).alias("long")))
    shared = stored(shared.join(texts, "digest"), "suffixes")

    def segments(kind: str, schema: str) -> DataFrame:
        wanted = shared.where(F.size(kind) > 0).select("digest", "id", F.array_sort(kind).alias("wanted"))
        return (source.join(wanted.withColumnRenamed("id", "one"), "digest").where(F.col("id").eqNullSafe(F.col("one")))
                .select("digest", "text", "wanted").mapInArrow(partial(_segments, long=kind == "long", **size), schema))

    trees = segments("short", "digest binary, start bigint, windows int, before int, key bigint, text string")
    marks = (trees.repartition("key").sortWithinPartitions("key")
             .mapInArrow(partial(_subtrees, **size), "digest binary, start bigint, bits bigint"))
    if not shared.where(F.size("long") > 0).isEmpty():
        counted = segments("long", "digest binary, start bigint, one bigint, two bigint")
        twice = counted.groupBy("one", "two").count().where("count > 1").drop("count")
        marks = marks.union(counted.join(twice, ["one", "two"]).select("digest", "start", F.lit(1).cast("bigint")))
    found = marks.groupBy("digest").agg(F.collect_list(F.struct("start", "bits")).alias("marks"))
    found = stored(texts.where("copied").select("digest", "copied").join(found, "digest", "full"), "marks")

    names = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    schema = T.StructType([*[docs.schema[n] for n in names], T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    own = docs.select(F.struct(*names).alias("row"), text_digest().alias("digest"), "text")
    joined = own.join(found, "digest", "left").select("row.*", "text", "marks", "copied")
    return joined.mapInArrow(partial(_cleaned, names=names, window=window), schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in repeated 35-word passages, and a digest of the words left, joined by one space."""
    cleaned = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
