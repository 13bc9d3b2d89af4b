"""Score document quality with a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of its neighbours; the chain ties the
labels of consecutive lines.  Forward-backward gives each line's probability of being good, and the document's
score is their mean weighted by line length, calibrated on the training documents.

Documents carry one label, not one for each line, so training gives every line its document's label.  The
model is small (some sixty weights) and is fitted on a bounded sample of whole documents.  Only if these have too
many lines do the longest give fewer, spread evenly from their first line to their last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxyard.llm.texts import Texts, Words, bound_batches, read, slices, stored

# Training takes at most so many labelled documents, chosen by a hash of their ids, and so many lines in all.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 256_000
# Training cuts longer documents into chains of so many lines, which are worked on side by side.
CHAIN_LINES = 64

_KINDS = 7
UPPER, LETTER, DIGIT, STOP, SYMBOL, SPACE, OTHER = range(_KINDS)
_KIND = np.full(256, SYMBOL, np.uint8)
_KIND[65:91] = UPPER
_KIND[97:123] = LETTER
_KIND[128:] = OTHER
_KIND[48:58] = DIGIT
_KIND[[ord(c) for c in ".,;:'\"()-"]] = STOP
_KIND[[9, 10, 11, 12, 13, 32]] = SPACE
OWN_FEATURES = 12


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line (with those of its neighbours), its length, and the first line of each text.

    A text has one line more than it has line feeds, so an empty text has one empty line.
    """
    data, bounds = texts.data, texts.bounds
    feeds = np.flatnonzero(data == 10)
    breaks = np.searchsorted(feeds, bounds)
    first = breaks + np.arange(len(bounds))
    lines = int(first[-1])
    begin = np.zeros(lines, np.int64)
    head = np.zeros(lines, bool)
    head[first[:-1]] = True
    begin[head] = bounds[:-1]
    begin[~head] = feeds + 1
    end = np.append(begin[1:], len(data))
    length = end - begin
    # One count for each kind of byte, from sums over the whole slice.
    kinds = _KIND[data]
    counts = np.empty((lines, _KINDS), np.float32)
    for kind in range(_KINDS):
        total = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
        counts[:, kind] = total[end] - total[begin]
    size = np.maximum(length, 1).astype(np.float32)
    letters = np.maximum(counts[:, UPPER] + counts[:, LETTER] + counts[:, OTHER], 1)
    words = Words.of(texts)
    hashes = words.hashes()
    line = np.searchsorted(begin, words.starts, "right") - 1
    held = np.maximum(np.bincount(line, minlength=lines), 1)
    again = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    order = np.lexsort((hashes, line))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (line[order[1:]] == line[order[:-1]])
    repeated = np.bincount(line[1:][again], minlength=lines) / held
    distinct = 1 - np.bincount(line[order[1:]][same], minlength=lines) / held
    own = np.stack([counts[:, UPPER] / letters, counts[:, OTHER] / size, counts[:, DIGIT] / size, counts[:, STOP] / size,
                    counts[:, SYMBOL] / size, np.sqrt(counts[:, SYMBOL] / size), counts[:, SPACE] / size,
                    np.log1p(length) / 8, repeated, np.sqrt(repeated), distinct, length / held / 20], 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1]
    before[head] = 0
    last = np.append(head[1:], True)
    after[:-1] = own[1:]
    after[last] = 0
    edge = np.stack([head, last, np.ones(lines, bool)], 1).astype(np.float32)
    return np.concatenate([own, before, after, edge], 1), length, first


def marginals(emission: np.ndarray, pair: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``emission`` has the scores of each line for both labels and ``pair`` those of label pairs.  Returns each
    line's label probabilities and the sum over chains of the expected label pairs.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    start = first[:-1][order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")  # chains longer than each step
    local = np.exp(emission - emission.max(1, keepdims=True))
    step = np.exp(pair - pair.max())
    forward = local / local.sum(1, keepdims=True)
    backward = np.ones_like(local)
    for t, n in enumerate(active[1:], 1):
        at = start[:n] + t
        value = (forward[at - 1] @ step) * local[at]
        forward[at] = value / value.sum(1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = start[: active[t]] + t
        value = (backward[at] * local[at]) @ step.T
        backward[at - 1] = value / value.sum(1, keepdims=True)
    chance = forward * backward
    chance /= chance.sum(1, keepdims=True)
    inner = np.ones(len(local), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    joint = forward[at - 1][:, :, None] * step * (local[at] * backward[at])[:, None, :]
    joint /= joint.sum((1, 2), keepdims=True)
    return chance, joint.sum(0)


@dataclass
class LineField:
    """The trained model; labels are 0 for bad and 1 for good lines."""

    weights: np.ndarray
    pair: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def share_good(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        emission = np.stack([np.zeros(len(features)), features @ self.weights], 1)
        good = marginals(emission, self.pair, first)[0][:, 1]
        weight = np.maximum(length, 1).astype(float)
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])

    def score(self, *lines: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.share_good(*lines) - 0.5) + self.offset, -30, 30)))


def _ascend(value: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Maximise by steps scaled to the size of recent gradients."""
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for i in range(1, steps + 1):
        g = gradient(value)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        value = value + rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return value


def fit(features: np.ndarray, length: np.ndarray, first: np.ndarray, good: np.ndarray, steps: int = 250) -> LineField:
    """Fit by likelihood; both classes weigh the same.  With one class only, every score leans to that class."""
    sizes = np.diff(first)
    share = np.clip(np.mean(good), 0.5 / (len(good) + 1), 1 - 0.5 / (len(good) + 1))
    each = np.where(good == 1, 0.5 / share, 0.5 / (1 - share)) / len(good)
    # A line counts by its length, as in the score, so that a stray short line teaches little.
    size = np.maximum(length, 1).astype(float)
    labels, weight = np.repeat(good, sizes), np.repeat(each / np.add.reduceat(size, first[:-1]), sizes) * size
    width = features.shape[1]
    chains = np.concatenate([*(np.arange(a, b, CHAIN_LINES) for a, b in zip(first[:-1], first[1:])), first[-1:]])
    moves = np.zeros((2, 2))
    for label in (0, 1):
        moves[label, label] = (each * (sizes - 1) / sizes)[good == label].sum()

    def gradient(value: np.ndarray) -> np.ndarray:
        pair = value[width:].reshape(2, 2)
        chance, joint = marginals(np.stack([np.zeros(len(features)), features @ value[:width]], 1), pair, chains)
        pairs = joint / max(joint.sum(), 1) * moves.sum()
        slope = np.concatenate([features.T @ (weight * (labels - chance[:, 1])), (moves - pairs).ravel()])
        return slope - decay * value

    # Every line of a document has the same label in training, so only this decay lets labels change on the way.
    decay = np.concatenate([np.full(width, 2e-4), np.full(4, 5e-2)])
    value = _ascend(np.zeros(width + 4), gradient, steps, 0.1)
    field = LineField(value[:width], value[width:].reshape(2, 2))
    part = field.share_good(features, length, first) - 0.5

    def calibration(value: np.ndarray) -> np.ndarray:
        miss = each * (good - 1 / (1 + np.exp(-np.clip(value[0] * part + value[1], -30, 30))))
        return np.array([miss @ part, miss.sum()]) - 1e-3 * value * [0.1, 1]

    field.slope, field.offset = map(float, _ascend(np.array([5.0, 0.0]), calibration, steps, 0.2))
    return field


def lines_each(counts: np.ndarray, total: int) -> int:
    """The most lines that each document may give so that all together give no more than ``total``."""
    counts = np.sort(counts)
    shares = (total - np.concatenate([[0], np.cumsum(counts)[:-1]])) // np.arange(len(counts), 0, -1)
    over = np.flatnonzero(counts > shares)
    return max(int(shares[over[0]]), 1) if len(over) else int(counts[-1])


def _sampled(batches: Iterator[pa.RecordBatch], lines: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        features, length, first = line_features(Texts.of(batch.column("text")))
        taken = [np.linspace(a, b - 1, min(b - a, lines)).round().astype(int) for a, b in zip(first[:-1], first[1:])]
        rows = [(features[at], length[at]) for at in taken]
        yield pa.record_batch({"quality": batch.column("quality"),
                               "features": pa.array([x.astype("<f4").tobytes() for x, _ in rows], pa.binary()),
                               "length": pa.array([x.astype("<i8").tobytes() for _, x in rows], pa.binary())})


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, lines: int = TRAINING_LINES) -> LineField:
    """Fit the model on at most ``documents`` rows of ``labels(doc_id, quality)`` and ``lines`` lines of their texts.

    Labels that are null or belong to no document are left out.  Without any label the model gives 0.5.
    """
    sample = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents))
    # The sample is bounded by its limit, so the documents needn't be shuffled to meet it.
    joined = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text"), "training")
    feeds = F.char_length("text") - F.char_length(F.translate("text", "\n", ""))
    counts = joined.select((F.coalesce(feeds, F.lit(0)) + 1).alias("lines")).toArrow()["lines"].to_numpy()
    if not len(counts):
        return LineField(np.zeros(3 * OWN_FEATURES + 3), np.zeros((2, 2)))
    each = lines_each(counts.astype(np.int64), lines)
    rows = joined.mapInArrow(partial(_sampled, lines=each), "quality int, features binary, length binary").collect()
    rows.sort()
    length = [np.frombuffer(r.length, "<i8") for r in rows]
    features = np.concatenate([np.frombuffer(r.features, "<f4") for r in rows]).reshape(-1, 3 * OWN_FEATURES + 3)
    first = np.concatenate([[0], np.cumsum([len(x) for x in length])])
    return fit(features.astype(float), np.concatenate(length), first, np.array([r.quality for r in rows]))


def _scored(batches: Iterator[pa.RecordBatch], model: LineField, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        score = model.score(*line_features(Texts.of(batch.column("text"))))
        yield pa.record_batch({n: batch.column(n) for n in names} | {"score": pa.array(score, pa.float64())})


def score_quality(docs: DataFrame, model: LineField) -> DataFrame:
    """All columns of ``docs`` and ``score``, from 0 for bad to 1 for good (a column of that name is replaced).

    Only ``text`` is read.  A null or empty text counts as one empty line.  Repeated rows are all scored.
    """
    bound_batches(docs.sparkSession)
    names = [c for c in docs.columns if c != "score"]
    schema = T.StructType([*[docs.schema[n] for n in names], T.StructField("score", T.DoubleType())])
    return docs.select("text", *[n for n in names if n != "text"]).mapInArrow(
        partial(_scored, model=model, names=names), schema)


def held_out(column: str = "doc_id"):
    """Whether a document belongs to the third that training never sees."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw a third of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
