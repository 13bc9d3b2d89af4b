"""Phrases whose words stand together more often than chance: counted with weighted acyclic automata.

Each run of texts lists, in order, the words that start at every place and go on to the end of their piece, five at
most.  Their common beginnings are merged into automata, one for each range of beginnings: arcs read words, and an
arc's weight is how often the phrase up to it occurs.  States are built from the last words back, and states of one
range with the same single way on are one.  The automata of a range from all runs are united by adding weights.  What
is frequent is composed with itself, phrase by phrase, to look up the counts of a phrase's parts.

A phrase can't be more frequent than the pairs and triples in it, nor those than their words.  So words are counted
first.  Then pairs and triples of frequent words are counted roughly: by hash, on spots that several may share, so that
a spot never has less than any phrase on it.  Only phrases whose pairs and triples all lie on frequent spots are counted
exactly.  Tasks know frequent words and spots by bit filters of bounded size; what they let through by mistake only costs
time.

Words are read as 64-bit codes.  A table of all words gives the texts back; should two words ever share a code, the
count is done again with other codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxyard.llm.texts import LOWER, Texts, Words, bound_batches, mix, read, slices, stored

LONGEST = 5
MIN_COUNT = 100
PER_LANG = 2000
NO_LANG = "und"
# Automata of so many beginnings are united at once.
RANGE_STARTS = 1_000_000
_SALTS = 64
_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_CLEAN = np.where(_STOP, np.uint8(32), LOWER)
# Bits for each frequent word in a filter, and the most that a filter has: 128 MB at any corpus size.
_FILTER_BITS = 16
_MOST_BITS = 1 << 30
_BLOCK_BITS = 1 << 16
# A spot gets at most this part of the least count that makes it frequent, on average.
_SPOT_LOAD = 0.25
# Spots, distinct phrases and slices of text that a task holds before it passes their counts on.
_HELD_SPOTS = 1 << 22
_HELD_PATHS = 1 << 19
_HELD_SLICES = 64
# Pairs are counted apart from longer phrases, which are dealt by their first three words: least and greatest length.
_LENGTHS = {2: 2, 3: LONGEST}
_FIELDS = {"size": pa.int32(), "label": pa.int64(), "weight": pa.int32(), "target": pa.int32()}


def _changes(paths: np.ndarray) -> np.ndarray:
    """For sorted paths, the first column in which each differs from the one before."""
    differs = np.ones(paths.shape, bool)
    differs[1:] = paths[1:] != paths[:-1]
    out = np.where(differs.any(1), differs.argmax(1), paths.shape[1])
    out[:1] = 0
    return out


@dataclass
class Automata:
    """Counts of phrases by weighted arcs, in one automaton for each of ``keys``, whose start is the state of that number.

    State ``s`` at depth ``d`` owns the next ``size[d][s]`` arcs after those of the states before it.  An arc reads
    ``label``, has counted ``weight`` phrases and leads to state ``target`` at the next depth.  ``states`` and ``arcs``
    tell where each automaton's own begin at each depth (with the end).
    """

    keys: np.ndarray
    size: list[np.ndarray]
    label: list[np.ndarray]
    weight: list[np.ndarray]
    target: list[np.ndarray]
    states: list[np.ndarray]
    arcs: list[np.ndarray]

    @classmethod
    def of(cls, paths: np.ndarray, counts: np.ndarray) -> Automata:
        """From distinct paths in ascending order with their counts: a key, then word codes, with 0 behind the last."""
        change, rows = _changes(paths), len(paths)
        total = np.concatenate([[0], np.cumsum(counts)])
        keys = paths[change == 0, 0]
        state, levels = np.zeros(rows, np.int64), []
        for d in reversed(range(1, paths.shape[1])):
            arcs = np.flatnonzero((change <= d) & (paths[:, d] != 0))
            ends = np.append(np.flatnonzero(change <= d), rows)
            ends = ends[np.searchsorted(ends, arcs, "right")]
            label, weight, target = paths[arcs, d], total[ends] - total[arcs], state[arcs]
            owners = np.flatnonzero(change < d)
            begin = np.searchsorted(arcs, np.append(owners, rows))
            size = np.diff(begin)
            # States of one automaton with no way on or the same single one are one state, that of the first of them.
            few = np.flatnonzero(size < 2)
            way = np.zeros((len(few), 4), np.uint64)
            way[:, 0] = paths[owners[few], 0]
            one = size[few] == 1
            for i, values in enumerate((label, weight, target), 1):
                way[one, i] = values[begin[few[one]]]
            order = np.lexsort(way.T)
            new = np.ones(len(few), bool)
            new[1:] = (way[order[1:]] != way[order[:-1]]).any(1)
            stands = np.arange(len(owners))
            stands[few[order]] = few[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
            kept = np.unique(stands)
            state = np.repeat(np.searchsorted(kept, stands), np.diff(np.append(owners, rows)))
            width = size[kept]
            source = np.repeat(begin[kept] - (np.cumsum(width) - width), width) + np.arange(width.sum())
            bounds = np.append(np.searchsorted(paths[owners[kept], 0], keys), len(kept))
            levels.append((width, label[source], weight[source], target[source], bounds, np.concatenate([[0], np.cumsum(width)])[bounds]))
        return cls(keys, *(list(x) for x in zip(*levels[::-1])))

    def phrases(self, least: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth the phrases counted ``least`` times or more, their counts, and the counts that end there."""
        state, paths = np.arange(len(self.keys)), self.keys.reshape(-1, 1)
        depth = len(self.size)
        begin = [np.concatenate([[0], np.cumsum(size)]) for size in self.size]
        for d in range(depth):
            size = self.size[d][state].astype(np.int64)
            arcs = np.repeat(begin[d][state] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            paths = np.column_stack([np.repeat(paths, size, axis=0), self.label[d][arcs]])
            weight, state = self.weight[d][arcs], self.target[d][arcs]
            ending = weight
            if d + 1 < depth:
                onward = np.concatenate([[0], np.cumsum(self.weight[d + 1])])
                ending = weight - (onward[begin[d + 1][state + 1]] - onward[begin[d + 1][state]])
            keep = weight >= least
            paths, state = paths[keep], state[keep]
            yield paths, weight[keep], ending[keep]

    def columns(self) -> dict[str, pa.Array]:
        """One row for each automaton, with its states numbered from 0."""
        out = {}
        for d in range(len(self.size)):
            target = self.target[d]
            if d + 1 < len(self.size):
                target = target - np.repeat(self.states[d + 1][:-1], np.diff(self.arcs[d]))
            for name, values, bounds in (("size", self.size[d], self.states[d]), ("label", self.label[d].view(np.int64), self.arcs[d]),
                                         ("weight", self.weight[d], self.arcs[d]), ("target", target, self.arcs[d])):
                out[f"{name}{d + 1}"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, _FIELDS[name]))
        return out

    @classmethod
    def read(cls, keys: np.ndarray, table: pa.Table, depth: int) -> Automata:
        """From rows of :meth:`columns`, each with the key that it is to have."""
        levels, base = [], None
        for d in reversed(range(depth)):
            held = {n: table[f"{n}{d + 1}"].combine_chunks() for n in _FIELDS}
            size, label, weight, target = (held[n].flatten().to_numpy() for n in _FIELDS)
            states, arcs = (np.concatenate([[0], np.cumsum(held[n].value_lengths().to_numpy())]).astype(np.int64) for n in ("size", "label"))
            if base is not None:
                target = target + np.repeat(base[:-1], np.diff(arcs))
            base = states
            levels.append((size, label.view(np.uint64), weight.astype(np.int64), target, states, arcs))
        return cls(keys, *(list(x) for x in zip(*levels[::-1])))

    def united(self) -> Automata:
        """One automaton for each distinct key, with the sum of all weights."""
        paths, counts = [], []
        for found, _, ending in self.phrases():
            some = ending > 0
            paths.append(np.pad(found[some], ((0, 0), (0, len(self.size) + 1 - found.shape[1]))))
            counts.append(ending[some])
        return Automata.of(*_sorted(np.concatenate(paths), np.concatenate(counts)))


def _squeezed(numbers: np.ndarray) -> bytes:
    """Mostly small numbers as compressed bytes: their high bytes take no space once they stand together."""
    return pa.compress(numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _restored(packed: pa.Scalar, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * count, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def pack(columns: dict[str, pa.Array]) -> dict[str, pa.Array]:
    """The lists of each automaton in little space: its distinct labels once, and all else as compressed small numbers."""
    rows = len(next(iter(columns.values())))
    held = [(n.startswith("label"), c.values.to_numpy(), c.offsets.to_numpy()) for n, c in columns.items()]
    codes, numbers, counts = [], [], []
    for i in range(rows):
        lists = [values[at[i] : at[i + 1]] for _, values, at in held]
        distinct, number = np.unique(np.concatenate([v for v, h in zip(lists, held) if h[0]]), return_inverse=True)
        ends = iter(np.split(number, np.cumsum([len(v) for v, h in zip(lists, held) if h[0]])))
        flat = np.concatenate([[len(v) for v in lists], *(next(ends) if h[0] else v for v, h in zip(lists, held))])
        codes.append(distinct)
        numbers.append(_squeezed(flat))
        counts.append(len(flat))
    bounds = np.concatenate([[0], np.cumsum([len(c) for c in codes])])
    return {"codes": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *codes]))),
            "numbers": pa.array(numbers, pa.binary()), "count": pa.array(counts, pa.int32())}


def unpack(table: pa.Table, depth: int) -> pa.Table:
    """The columns that :func:`pack` was given."""
    names = [f"{n}{d + 1}" for d in range(depth) for n in _FIELDS]
    lists = {n: [np.zeros(0, np.int64)] for n in names}
    codes = table["codes"].combine_chunks()
    words, at = codes.flatten().to_numpy(), np.concatenate([[0], np.cumsum(codes.value_lengths().to_numpy())]).astype(np.int64)
    for i, (packed, count) in enumerate(zip(table["numbers"], table["count"].to_pylist())):
        flat = _restored(packed, count)
        for name, values in zip(names, np.split(flat[len(names) :], np.cumsum(flat[: len(names) - 1]))):
            lists[name].append(words[at[i] + values] if name.startswith("label") else values)
    return pa.table({n: pa.ListArray.from_arrays(pa.array(np.cumsum([len(x) for x in v]), pa.int32()), pa.array(np.concatenate(v), _FIELDS[n[:-1]]))
                     for n, v in lists.items()})


def _sorted(paths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paths in ascending order with the sum of their counts."""
    order = np.lexsort(paths.T[::-1])
    paths = paths[order]
    begin = np.flatnonzero(_changes(paths) < paths.shape[1])
    return paths[begin], np.add.reduceat(counts[order], begin) if len(begin) else np.zeros(0, np.int64)


def _counted(columns: list[np.ndarray], bits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of small numbers, of which column ``i`` has ``bits[i]`` bits, in ascending order with their counts."""
    packed, held = [], []
    for column, width in zip(columns, bits):
        if not held or held[-1] + width > 64:
            packed.append(column.astype(np.uint64))
            held.append(width)
        else:
            packed[-1] = packed[-1] << np.uint64(width) | column.astype(np.uint64)
            held[-1] += width
    if len(packed) == 1:
        values, counts = np.unique(packed[0], return_counts=True)
        packed = [values]
    else:
        values, counts = _sorted(np.column_stack(packed), np.ones(len(packed[0]), np.int64))
        packed = list(values.T)
    out, at, left = [], len(packed) - 1, held[-1]
    for width in reversed(bits):
        if not left:
            at, left = at - 1, held[at - 1]
        out.append(packed[at] & np.uint64((1 << width) - 1))
        packed[at] = packed[at] >> np.uint64(width)
        left -= width
    return np.column_stack(out[::-1]), counts


def _words(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of some texts, the number of each word's text, and how many words follow it in its piece."""
    words = Words.of(Texts(_CLEAN[texts.data], texts.bounds))
    stops = np.concatenate([[0], np.cumsum(_STOP[texts.data])])
    row = np.repeat(np.arange(len(texts.bounds) - 1), words.counts)
    last = np.ones(len(row), bool)
    last[:-1] = (np.diff(stops[words.starts]) > 0) | (np.diff(row) > 0)
    ends = np.flatnonzero(last)
    return words, row, np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(row))


def _spelled(words: Words) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and the number of each word among them."""
    data, at = words.joined()
    coded = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
    return pa.compute.utf8_slice_codeunits(coded.dictionary, 0, -1).cast(pa.string()), coded.indices.to_numpy()


def _codes(words: Words, seed: int) -> np.ndarray:
    """A code other than 0 for every word.  With seed 0 it comes fast, but crafted words may share one."""
    if not seed:
        return np.maximum(words.hashes(), np.uint64(1))
    distinct, number = _spelled(words)
    return np.array([xxhash.xxh64_intdigest(w, seed) or 1 for w in distinct.to_pylist()], np.uint64)[number]


def _langs(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    coded = batch.column("lang").cast(pa.string()).fill_null(NO_LANG).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


def _word_counts(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        names, lang = _langs(batch)
        words, row, _ = _words(Texts.of(batch.column("text")))
        distinct, number = _spelled(words)
        code = np.zeros(len(distinct), np.uint64)
        code[number] = _codes(words, seed)
        keys, counts = np.unique(lang[row] * np.int64(len(distinct)) + number, return_counts=True)
        which = keys % max(len(distinct), 1)
        yield pa.record_batch({"lang": pa.array(names, pa.string()).take(pa.array(keys // max(len(distinct), 1))),
                               "word": distinct.take(pa.array(which)), "code": code[which].view(np.int64), "n": counts.astype(np.int64)})


def _spot(lang: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash of a language and the codes in each row."""
    return mix(sum((mix(codes[:, i] + np.uint64(i)) for i in range(codes.shape[1])), lang))


def _lang_codes(names: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(n) for n in names], np.uint64)


def _spots(lang: np.ndarray, word: np.ndarray, length: int, spots: int) -> np.ndarray:
    """The spot of the ``length`` words from each word on."""
    return _spot(lang, np.column_stack([word[i : len(lang) + i] for i in range(length)])) % np.uint64(spots)


def _passed(spot: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bits[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _all(good: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` values from each on are all true."""
    out = good.copy()
    for i in range(1, length):
        out[:-i] &= good[i:]
        out[-i:] = False
    return out


def _tally(spots: np.ndarray) -> pa.RecordBatch:
    """How often each spot occurs: for each block of the filter the gaps between its spots, then their counts."""
    spots, counts = np.unique(spots, return_counts=True)
    block = spots // _BLOCK_BITS
    bounds = [*np.flatnonzero(np.diff(block, prepend=-1)), len(spots)]
    numbers = [_squeezed(np.concatenate([np.diff(spots[a:b] % _BLOCK_BITS, prepend=0), counts[a:b]])) for a, b in zip(bounds, bounds[1:])]
    return pa.record_batch({"block": pa.array(block[bounds[:-1]], pa.int64()), "numbers": pa.array(numbers, pa.binary()),
                            "count": pa.array(np.diff(bounds), pa.int32())})


def _rough_counts(batches: Iterator[pa.RecordBatch], seed: int, blocks: int, frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """Counts of the spots of all pairs and triples whose words are in the filter ``frequent``."""
    bits, held = np.frombuffer(frequent.value, np.uint8), []
    for batch in slices(batches):
        names, lang = _langs(batch)
        words, row, behind = _words(Texts.of(batch.column("text")))
        lang, word = _lang_codes(names)[lang[row]], np.concatenate([_codes(words, seed), np.zeros(LONGEST, np.uint64)])
        good = _passed(_spots(lang, word, 1, 8 * len(bits)), bits)
        for length in _LENGTHS:
            at = _all(good, length) & (behind >= length - 1)
            held.append(_spots(lang, word, length, blocks * _BLOCK_BITS)[at].astype(np.int32))
        if sum(map(len, held)) >= _HELD_SPOTS:
            yield _tally(np.concatenate(held))
            held = []
    if held:
        yield _tally(np.concatenate(held))


def _frequent_spots(table: pa.Table, least: int) -> pa.Table:
    """The bits of one block of the filter: 1 for each spot with ``least`` counts or more."""
    total = np.zeros(_BLOCK_BITS, np.int64)
    for packed, count in zip(table["numbers"], table["count"].to_pylist()):
        gaps, counts = _restored(packed, 2 * count).reshape(2, -1)
        total[np.cumsum(gaps)] += counts
    return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(total >= least, bitorder="little").tobytes()], pa.binary())})


def _automata(batches: Iterator[pa.RecordBatch], seed: int, ranges: int, frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """The automata of phrases for each language, least length and range of beginnings of that length.

    ``frequent`` holds the bits of the frequent spots of pairs and triples.
    """
    bits = np.frombuffer(frequent.value, np.uint8)
    known, held = {}, {shortest: [] for shortest in _LENGTHS}
    for batch in slices(batches):
        names, lang = _langs(batch)
        words, row, behind = _words(Texts.of(batch.column("text")))
        count, lang = len(row), lang[row]
        word = np.concatenate([_codes(words, seed), np.zeros(LONGEST, np.uint64)])
        pair, triple = (_passed(_spots(_lang_codes(names)[lang], word, n, 8 * len(bits)), bits) & (behind >= n - 1) for n in _LENGTHS)
        triple &= _all(pair, 2)
        reach = 2 * pair + sum(_all(triple, n).astype(np.int64) for n in range(1, LONGEST - 1))  # words from here on
        lang = np.array([known.setdefault(n, len(known)) for n in names], np.int64)[lang]
        # Small numbers are sorted in place of codes, in an order that is as good.
        coded = pa.array(word[:count]).dictionary_encode()
        number = np.concatenate([coded.indices.to_numpy() + 1, np.zeros(LONGEST, np.int64)])
        width = len(coded.dictionary).bit_length()
        for shortest, longest in _LENGTHS.items():
            at = np.flatnonzero(reach >= shortest)
            paths, counts = _counted([lang[at], *(np.where(reach[at] > i, number[at + i], 0) for i in range(longest))],
                                     [len(known).bit_length(), *[width] * longest])
            paths[:, 1:] = np.concatenate([np.zeros(1, np.uint64), coded.dictionary.to_numpy()])[paths[:, 1:]]
            held[shortest].append((paths, counts))
            if len(held[shortest]) >= _HELD_SLICES or sum(len(counts) for _, counts in held[shortest]) >= _HELD_PATHS:
                yield _dealt(held[shortest], list(known), shortest, ranges)
                held[shortest] = []
    for shortest, found in held.items():
        if found:
            yield _dealt(found, list(known), shortest, ranges)


def _dealt(found: list[tuple[np.ndarray, np.ndarray]], names: list[str], shortest: int, ranges: int) -> pa.RecordBatch:
    """Counted paths, each of them with the number of its language first, as one automaton for each language and range."""
    paths, counts = found[0] if len(found) == 1 else _sorted(*(np.concatenate(x) for x in zip(*found)))
    part = (_spot(np.zeros(len(paths), np.uint64), paths[:, 1 : shortest + 1]) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    paths[:, 0] += part * np.uint64(len(names))
    order = np.argsort(paths[:, 0], kind="stable")
    automata = Automata.of(paths[order], counts[order])
    part, lang = np.divmod(automata.keys.astype(np.int64), max(len(names), 1))
    return pa.record_batch({"lang": pa.array(names, pa.string()).take(pa.array(lang)), "shortest": pa.array(np.full(len(part), shortest), pa.int32()),
                            "part": pa.array(part), **pack(automata.columns())})


def _frequent(table: pa.Table, least: int) -> pa.Table:
    """Phrases of one range that occur ``least`` times or more in a language."""
    coded = table["lang"].combine_chunks().dictionary_encode()
    shortest = table["shortest"][0].as_py()
    longest = _LENGTHS[shortest]
    total = Automata.read(coded.indices.to_numpy().astype(np.uint64), unpack(table, longest), longest).united()
    parts = []
    for paths, counts, _ in list(total.phrases(least))[shortest - 1 :]:
        lists = pa.FixedSizeListArray.from_arrays(pa.array(paths[:, 1:].view(np.int64).ravel() if len(paths) else [], pa.int64()), paths.shape[1] - 1)
        parts.append(pa.table({"lang": coded.dictionary.take(pa.array(paths[:, 0].astype(np.int64))),
                               "phrase": lists.cast(pa.list_(pa.int64())), "f": pa.array(counts, pa.int64())}))
    return pa.concat_tables(parts)


def _bits(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The filter's blocks in which this task's phrases (all of one length) set bits, and which."""
    for batch in batches:
        if batch.num_rows:
            names = batch.column("lang").dictionary_encode()
            codes = batch.column("phrase").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
            spot = np.unique(_spot(_lang_codes(names.dictionary.to_pylist())[names.indices.to_numpy()], codes) % np.uint64(bits)).astype(np.int64)
            yield pa.record_batch({"block": spot // _BLOCK_BITS, "bit": (spot % _BLOCK_BITS).astype(np.int32)})


def _block(table: pa.Table) -> pa.Table:
    out = np.zeros(_BLOCK_BITS, np.uint8)
    out[table["bit"].to_numpy()] = 1
    return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(out, bitorder="little").tobytes()], pa.binary())})


def _shared(held: DataFrame, blocks: int) -> Broadcast:
    """A filter put together from those of its ``blocks`` that have bits."""
    found = {r.block: bytes(r.bits) for r in held.toLocalIterator()}
    return held.sparkSession.sparkContext.broadcast(b"".join(found.get(i, bytes(_BLOCK_BITS // 8)) for i in range(blocks)))


def frequent_filter(phrases: DataFrame) -> Broadcast:
    """A bit for each (lang, phrase), all of one length; ``_MOST_BITS`` bits at most, however many there are."""
    blocks = min(1 + phrases.count() * _FILTER_BITS // _BLOCK_BITS, _MOST_BITS // _BLOCK_BITS)
    spots = phrases.mapInArrow(partial(_bits, bits=blocks * _BLOCK_BITS), "block bigint, bit int").distinct()
    return _shared(spots.groupBy("block").applyInArrow(_block, "block bigint, bits binary"), blocks)


def rough_filter(source: DataFrame, total: int, min_count: int, seed: int, frequent: Broadcast) -> Broadcast:
    """A bit for each spot on which pairs and triples of ``frequent`` words fall ``min_count`` times or more.

    ``total`` words are in the texts.
    """
    spots = int(len(_LENGTHS) * total / (_SPOT_LOAD * min_count))
    blocks = min(1 + spots // _BLOCK_BITS, _MOST_BITS // _BLOCK_BITS)
    counts = source.mapInArrow(partial(_rough_counts, seed=seed, blocks=blocks, frequent=frequent), "block bigint, numbers binary, count int")
    held = counts.groupBy("block").applyInArrow(lambda t: _frequent_spots(t, min_count), "block bigint, bits binary")
    return _shared(stored(held, "frequent_spots"), blocks)


def _runs(phrase: str, sizes: str) -> Column:
    """All runs of ``sizes`` consecutive words of a phrase."""
    return F.flatten(F.transform(F.expr(sizes), lambda n: F.transform(
        F.sequence(F.lit(1), F.size(phrase) - n + 1), lambda i: F.slice(phrase, i, n))))


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Words (lang, word, code, n), all of them, and phrases (lang, phrase, f) that occur ``min_count`` times or more.

    A phrase is a list of two to five codes.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    source, seed = docs.select("lang", "text"), 0
    while True:
        words = source.mapInArrow(partial(_word_counts, seed=seed), "lang string, word string, code bigint, n bigint")
        words = stored(words.groupBy("lang", "word", "code").agg(F.sum("n").alias("n")), "phrase_words")
        if words.groupBy("lang", "code").count().where("count > 1").isEmpty():
            break
        seed += 1
    total = words.agg(F.sum("n")).first()[0] or 0
    known = words.where(F.col("n") >= min_count).select("lang", F.array("code").alias("phrase"))
    frequent = rough_filter(source, total, min_count, seed, frequent_filter(known))
    automata = source.mapInArrow(partial(_automata, seed=seed, ranges=1 + total // RANGE_STARTS, frequent=frequent),
                                 "lang string, shortest int, part bigint, codes array<bigint>, numbers binary, count int")
    counted = automata.groupBy("shortest", "part").applyInArrow(lambda t: _frequent(t, min_count), "lang string, phrase array<bigint>, f bigint")
    return words, stored(counted, "frequent_phrases")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, per_lang: int = PER_LANG, share: int = 100) -> DataFrame:
    """The ``per_lang`` phrases of each language whose words attract each other most.

    Texts are split at ``.,;:!?`` and line ends into pieces and those into words at spaces and tabs, with A to Z in
    lower case.  A phrase has two to five words and occurs ``a >= min_count`` times.  Cut in two parts that occur
    ``l`` and ``r`` times among ``n`` words, it scores ``1000 * a * n / (l * r)`` rounded down; its lowest-scoring
    cut counts, the first if several are.  Phrases inside a longer one with at least ``share`` percent of their
    occurrences are left out.  Ranks follow score, then ``a``, both descending, then the phrase.

    A null ``lang`` counts as ``und``, a null text as empty; repeated rows count each time, other columns are left
    alone, and an empty table gives an empty table.
    """
    words, phrases = count_phrases(docs, min_count)
    known = stored(phrases.unionByName(words.where(F.col("n") >= min_count).select("lang", F.array("code").alias("phrase"), F.col("n").alias("f"))),
                   "phrase_parts")
    within = phrases.where(F.size("phrase") > 2).select(
        "lang", "f", F.explode(_runs("phrase", "sequence(2, size(phrase) - 1)")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = (phrases.join(within, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("around") < share * F.col("f"), F.lit(True))).select("lang", "phrase", F.col("f").alias("a")))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")).select(
        "*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    scored = cuts.join(totals, "lang").withColumns({"top": wide["a"] * (wide["n"] * 1000).cast("decimal(19,0)"), "under": wide["l"] * wide["r"]})
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("top div under").alias("score"), "k", "l", "r")).alias("best"))
    best = stored(best.select("lang", "phrase", "a", "n", "best.*"), "scored_phrases")
    spelled = (best.select("lang", "phrase", F.posexplode("phrase").alias("at", "code")).join(words.select("lang", "code", "word"), ["lang", "code"])
               .groupBy("lang", "phrase").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("text")))
    full = best.join(spelled, ["lang", "phrase"]).select("lang", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    first = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(_SALTS))).orderBy(*order)
    full = full.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= per_lang)
    ranked = full.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= per_lang).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return mine_phrases(read(spark, folder, "documents"))
