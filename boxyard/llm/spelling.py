"""Group spelling variants: words one inserted, deleted or replaced character apart, and the form each stands for.

Near words are joined on chunks.  A word is cut into two disjoint halves; one edit leaves one of them as it was, and
half of the other too.  So a word offers, for each of its quarters, all but that quarter, and another word offers the
positional grams that could match them: the same text around a gap that is as long as the quarter, or longer by one.
Grams after the gap are then shifted by one place at most.  Every pair that meets is verified.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.llm.texts import Texts, bound_batches, read, slices, stored

MIN_LENGTH = 6
MIN_COUNT = 5
# A form must be this many times as frequent as its variant.
FORM_TIMES = 5
_TYPO_RATE = 199
_QUARTERS = 4
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _checksums(ids: list, rows: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """crc32 of ``<id>:<word>`` for each word, from the checksums ``own`` of the words alone.

    Checksums are linear: that of two strings in a row is that of the first followed by zeros, that of the second,
    and that of the zeros alone, added without carry.  So they are only worked out once for each length in a text.
    """
    span = int(sizes.max(initial=0)) + 1
    keys, which = np.unique(rows * span + sizes, return_inverse=True)
    shifted = [zlib.crc32(bytes(key % span), zlib.crc32(f"{ids[key // span]}:".encode())) ^ zlib.crc32(bytes(key % span))
               for key in keys.tolist()]
    return np.array(shifted, np.int64)[which] ^ own


def _counted(batches: Iterator[pa.RecordBatch], typos: int) -> Iterator[pa.RecordBatch]:
    """Words of at least MIN_LENGTH characters with their occurrences in each run of texts."""
    for batch in slices(batches):
        texts = Texts.of(batch.column("text"))
        inside = _LETTER[texts.data] | (texts.data == 0xC3)  # U+00C0 to U+00FF are 0xC3 and one byte more
        inside[1:] |= texts.data[:-1] == 0xC3
        edge = np.zeros(len(inside) + 1, bool)
        edge[0] = True
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[texts.bounds] = True
        cuts = np.flatnonzero(edge)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(_LOWER[texts.data]))
        kept = inside[cuts[:-1]] if len(inside) else np.zeros(0, bool)
        coded = parts.filter(pa.array(kept)).dictionary_encode()
        words, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        counts = np.bincount(which, minlength=len(words))
        changed = []
        if typos and len(words):
            spelled = [w.encode() for w in words]
            own, sizes = np.array([zlib.crc32(w) for w in spelled], np.int64), np.array([len(w) for w in spelled])
            rows = np.searchsorted(texts.bounds, cuts[:-1][kept], "right") - 1
            sums = _checksums(batch.column("doc_id").to_pylist(), rows, sizes[which], own[which])
            for i in np.flatnonzero(sums % typos == 0).tolist():
                word = words[which[i]]
                counts[which[i]] -= 1
                at = int(sums[i]) % len(word)
                changed.append(word[:at] + word[at + 1 :])
        table = pa.table({"word": pa.array(words + changed, pa.string()), "n": np.concatenate([counts, np.ones(len(changed), np.int64)])})
        long = pa.compute.greater_equal(pa.compute.utf8_length(table["word"]), MIN_LENGTH)
        yield from table.filter(pa.compute.and_(long, pa.compute.greater(table["n"], 0))).combine_chunks().to_batches()


def count_words(docs: DataFrame, min_count: int = MIN_COUNT, typos: int = 0) -> DataFrame:
    """(word, n) of all words of six letters or more, A to Z in lower case, that occur at least ``min_count`` times.

    A word is a longest run of A to Z, a to z and U+00C0 to U+00FF.  ``typos`` plants slips of the pen, to see how
    variants are found: where it divides the crc32 of ``<doc_id>:<word>``, the occurrence loses the character whose
    number is that crc32 modulo the word's length.  A null text has no words, repeated rows count each time, a null
    id reads ``None``, other columns are left alone, and an empty table gives an empty table.
    """
    bound_batches(docs.sparkSession)
    counted = docs.select("doc_id", "text").mapInArrow(lambda b: _counted(b, typos), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _without_quarter(length: Column, gap: int) -> Column:
    """For each quarter of a word of ``length`` characters: that length, the quarter, and this word without it.

    The quarter is taken ``gap`` characters longer, which is how much longer this word is.
    """
    half = F.floor(length / 2)
    ends = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*[F.struct(length.alias("length"), F.lit(i).alias("quarter"), F.concat(
        F.substring("word", F.lit(1), ends[i].cast("int")),
        F.substring("word", (ends[i + 1] + gap + 1).cast("int"), F.char_length("word"))).alias("rest")) for i in range(_QUARTERS)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n), both ways, of all pairs of distinct ``word`` one edit apart."""
    size = F.char_length("word").cast("int")
    chunks = words.select("word", "n", F.explode(_without_quarter(size, 0)).alias("key")).select("word", "n", "key.*")
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(
        _without_quarter(size, 0), _without_quarter(size - 1, 1))).alias("key")).select("near", "near_n", "key.*")
    shorter = F.char_length("word") < F.char_length("near")
    met = chunks.join(grams, ["length", "quarter", "rest"]).where(
        (shorter | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "n", "near", "near_n").distinct()  # a pair may meet on several quarters
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("pair")).select("pair.*")


def group_variants(words: DataFrame, times: int = FORM_TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of distinct words with their counts ``n``.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them, the first in code-point order
    if several are, provided that it occurs at least ``times`` as often as the word.  ``root`` is where following the
    forms ends, the word itself if it has none.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    has_form = -F.col("best.less") >= times * F.col("n")
    out = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), "spelling_forms")
    # Each form is ``times`` as frequent as its variant, so chains are short; each round doubles the steps taken.
    roots = out.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents, some of them misspelt on purpose, with the form that it is a variant of."""
    return group_variants(stored(count_words(read(spark, folder, "documents"), typos=_TYPO_RATE), "spelling_words"))
