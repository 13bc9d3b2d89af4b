"""Find documents that contain items of a benchmark.

Each document is cut into overlapping passages, and each passage is a query against an inverted index of the
items.  Scores are BM25, divided by the score that an item gives itself, so 1 means that the passage holds all
of the item's words.  Terms are weighed by their frequency in all items, so scores don't depend on how many indexes
the items take.  The index keeps, for every term and block of items, the largest score the term can add
(block-max WAND): a passage looks into a block only if the bounds of the terms they share reach the threshold.
Frequent terms that together stay below the threshold can't bring an item over it alone, so they have no
postings of their own and count as one bound per block; most passages then touch no posting at all.

Every item that reaches the threshold is verified: the passage must hold most runs of five words of both the
item's question and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxyard.llm.texts import LOWER, Texts, Words, bound_batches, gram_hashes, read, slices, stored

# Text of the items in one index, which every executor holds; more items take more indexes, one pass each.
INDEX_BYTES = 16 << 20
BLOCK_ITEMS = 8
# Frequent terms share one bound per block as long as they stay below this part of the threshold.
COMMON = 0.5
FILTER_BITS = 20
K1, B = 1.2, 0.75

_PLAIN = LOWER.copy()
_PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


def plain_words(texts: Texts) -> Words:
    """Words without case and ASCII punctuation."""
    data = _PLAIN[texts.data]
    if len(data):
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
        data[accented] += 0x20  # capitals such as É in UTF-8
    return Words.of(Texts(data, texts.bounds))


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    return np.unique(gram_hashes(words, min(size, max(len(words), 1))))


@dataclass
class Statistics:
    """What scores need to know of all items, in whatever index they stand."""

    items: int
    mean_length: float
    longest: int
    # Only terms of more than one item are listed, in order.
    terms: np.ndarray
    counts: np.ndarray

    def frequency(self, terms: np.ndarray) -> np.ndarray:
        """In how many items each term stands."""
        out = np.ones(len(terms), np.int64)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            out = np.where(self.terms[at] == terms, self.counts[at], out)
        return out


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words and distinct terms of each item."""
    for batch in slices(batches, "question"):
        parts = [plain_words(Texts.of(batch.column(name))) for name in ("question", "answer")]
        hashes = [part.hashes() for part in parts]
        terms = [np.unique(np.concatenate([h[p.first[i] : p.first[i + 1]] for p, h in zip(parts, hashes)])).view(np.int64)
                 for i in range(batch.num_rows)]
        yield pa.record_batch({"length": pa.array(parts[0].counts + parts[1].counts, pa.int64()),
                               "terms": pa.array(terms, pa.list_(pa.int64()))})


def item_statistics(items: DataFrame) -> Statistics:
    """Counts over all items that have words."""
    terms = stored(items.select("question", "answer").mapInArrow(_terms, "length bigint, terms array<bigint>"), "terms")
    total = terms.where("length > 0").agg(F.count("*").alias("n"), F.avg("length").alias("mean"), F.max("length").alias("longest")).first()
    shared = (terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).where("n > 1")).toArrow()
    term, count = shared["term"].to_numpy().view(np.uint64), shared["n"].to_numpy()
    order = np.argsort(term)
    return Statistics(total.n, total.mean or 1.0, total.longest or 1, term[order], count[order])


class ItemIndex:
    """Benchmark items by term, with the bounds that let passages skip blocks of items."""

    def __init__(self, items: list[tuple[int, str, str]], threshold: float, known: Statistics):
        words = [[p.hashes() for p in (plain_words(Texts.of(pa.array([t], pa.string()))) for t in i[1:])] for i in items]
        held = [k for k, (q, a) in enumerate(words) if len(q) + len(a)]
        self.ids = [items[k][0] for k in held]
        self.question, self.answer = [words[k][0] for k in held], [words[k][1] for k in held]
        self.threshold = threshold
        whole = [np.concatenate([q, a]) for q, a in zip(self.question, self.answer)]
        self.longest = known.longest
        item = np.repeat(np.arange(len(whole)), [len(w) for w in whole])
        self.terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *whole]), return_inverse=True)
        # Postings by item, then by falling frequency of the term.
        key, often = np.unique(item * max(len(self.terms), 1) + term, return_counts=True)
        item, term = np.divmod(key, max(len(self.terms), 1))
        frequency = known.frequency(self.terms)
        order = np.lexsort((term, -frequency[term], item))
        item, term, often = item[order], term[order], often[order]
        length = np.array([len(w) for w in whole] or [1])
        rarity = np.log1p((known.items - frequency + 0.5) / (frequency + 0.5))[term]
        gain = rarity * often * (K1 + 1) / (often + K1 * (1 - B + B * length[item] / known.mean_length))
        self.gain = gain / np.bincount(item, gain, minlength=len(whole))[item] if len(gain) else gain
        self.term, self.first = term, np.searchsorted(item, np.arange(len(whole) + 1))
        total = np.cumsum(self.gain) - np.concatenate([[0], np.cumsum(self.gain)])[self.first[item]]
        lead = total >= COMMON * threshold
        block = item // BLOCK_ITEMS
        self.rest = np.zeros(len(whole) // BLOCK_ITEMS + 1)
        np.maximum.at(self.rest, block[~lead], total[~lead])
        pairs, at = np.unique(term[lead] * len(self.rest) + block[lead], return_inverse=True)
        self.most = np.zeros(len(pairs))
        np.maximum.at(self.most, at, self.gain[lead])
        owner, self.block = np.divmod(pairs, len(self.rest))
        self.posting = np.searchsorted(owner, np.arange(len(self.terms) + 1))
        leads = self.terms[np.unique(owner)]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[leads & np.uint64((1 << FILTER_BITS) - 1)] = True

    def search(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, start, end)`` for passages whose item reaches the threshold; word hashes come in."""
        step = max(64, self.longest)
        at = np.flatnonzero(self.maybe[words & np.uint64((1 << FILTER_BITS) - 1)])
        term = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        found = self.terms[term] == words[at]
        at, term = at[found], term[found]
        if not len(at):
            return
        text = np.searchsorted(first, at, "right") - 1
        # Passages take two steps and overlap by one; a number names the step at which a passage starts.
        begin = np.concatenate([[0], np.cumsum(np.diff(first) // step + 2)])
        passage = begin[text] + (at - first[text]) // step + 1
        seen = np.unique(np.concatenate([passage, passage - 1]) * len(self.terms) + np.tile(term, 2))
        passage, term = np.divmod(seen, len(self.terms))
        count = np.diff(self.posting)[term]
        ends = np.cumsum(count)
        entry = np.repeat(self.posting[term] - ends + count, count) + np.arange(ends[-1])
        pair, where = np.unique(np.repeat(passage, count) * len(self.rest) + self.block[entry], return_inverse=True)
        bound = np.bincount(where, self.most[entry], minlength=len(pair)) + self.rest[pair % len(self.rest)]
        for p, block in zip(*np.divmod(pair[bound >= self.threshold - 1e-9], len(self.rest))):
            text = int(np.searchsorted(begin, p, "right")) - 1
            start = int(first[text] + (p - begin[text] - 1) * step)
            low, high = max(start, int(first[text])), min(start + 2 * step, int(first[text + 1]))
            items = np.arange(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.ids)))
            a, b = self.first[items[0]], self.first[items[-1] + 1]
            present = np.isin(self.terms[self.term[a:b]], words[low:high])
            score = np.add.reduceat(self.gain[a:b] * present, self.first[items] - a)
            for i in np.flatnonzero(score >= self.threshold - 1e-9):
                yield text, int(items[i]), low, high, float(score[i])


def _found(batches: Iterator[pa.RecordBatch], index: Broadcast, shingle: int, overlap: float) -> Iterator[pa.RecordBatch]:
    items = index.value
    for batch in slices(batches):
        words = plain_words(Texts.of(batch.column("text")))
        hashes = words.hashes()
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for text, item, low, high, score in items.search(hashes, words.first):
            low, high = max(low - items.longest, words.first[text]), min(high + items.longest, words.first[text + 1])
            shares = []
            for part in (items.question[item], items.answer[item]):
                own = _grams(part, shingle)
                shares.append(float(np.isin(own, gram_hashes(hashes[low:high], min(shingle, max(len(part), 1)))).mean())
                              if len(part) else 1.0)
            if min(shares) >= overlap:
                best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (score, *shares))
        yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array([t for t, _ in best], pa.int64())),
                               "item_id": pa.array([items.ids[i] for _, i in best], pa.int64()),
                               **{name: pa.array([v[k] for v in best.values()], pa.float64())
                                  for k, name in enumerate(("score", "question_overlap", "answer_overlap"))}})


def _indexes(items: DataFrame, threshold: float) -> Iterator[ItemIndex]:
    known = item_statistics(items)
    held, size = [], 0
    for row in items.select(F.col("item_id").cast("bigint"), "question", "answer").toLocalIterator():
        held.append((row[0], row[1] or "", row[2] or ""))
        size += len(held[-1][1]) + len(held[-1][2])
        if size >= INDEX_BYTES:
            yield ItemIndex(held, threshold, known)
            held, size = [], 0
    yield ItemIndex(held, threshold, known)


def find_benchmark_items(docs: DataFrame, items: DataFrame, threshold: float = 0.7, shingle: int = 5,
                         overlap: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for every item found in a document.

    ``items`` has ``item_id``, ``question`` and ``answer``; a null or empty part needs no overlap, and an item
    without words is never found.  Null texts count as empty.  Repeated documents and items give a row each.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(
        "item_id bigint, score double, question_overlap double, answer_overlap double").fields])
    parts = [docs.select("doc_id", "text").mapInArrow(
        partial(_found, index=spark.sparkContext.broadcast(index), shingle=shingle, overlap=overlap), schema)
        for index in _indexes(items, threshold)]
    return reduce(DataFrame.union, parts)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items given as one text: the last sentence or line is the answer, all before it the question."""
    last = r"(?s)^(.*[.!?\n]\s*)(\S.*)$"
    split = F.regexp_extract("text", last, 1)
    return benchmark.select("item_id", F.when(split == "", F.col("text")).otherwise(split).alias("question"),
                            F.when(split == "", "").otherwise(F.regexp_extract("text", last, 2)).alias("answer"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the evidence."""
    return find_benchmark_items(read(spark, folder, "documents"), split_items(read(spark, folder, "benchmark")))
