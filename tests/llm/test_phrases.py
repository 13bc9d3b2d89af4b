"""Phrase mining against plain Python, on texts that the tests make up."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from boxyard.llm import phrases
from boxyard.llm.phrases import Automata, mine_phrases, pack, unpack

rng = np.random.default_rng(11)


def counted(paths):
    out = Counter()
    for path in paths:
        for i in range(1, len(path) + 1):
            out[tuple(path[:i])] += 1
    return out


def automata(runs):
    """One automaton for each run of paths, with the run's number as its key."""
    counts = Counter((i, *p, *[0] * (5 - len(p))) for i, run in enumerate(runs) for p in run)
    array = np.array(sorted(counts), np.uint64).reshape(-1, 6)
    return Automata.of(array, np.array([counts[tuple(p)] for p in array.tolist()], np.int64))


def read_off(found, least=1):
    return {tuple(p): int(n) for paths, counts, _ in found.phrases(least) for p, n in zip(paths.tolist(), counts)}


def test_united_automata_hold_the_sums():
    runs = [[rng.integers(1, 5, rng.integers(1, 6)).tolist() for _ in range(n)] for n in (300, 1, 40)]
    apart = automata(runs)
    assert read_off(apart) == {(i, *p): n for i, run in enumerate(runs) for p, n in counted(run).items()}
    total = Automata.read(np.array([7, 7, 7], np.uint64), pa.table(apart.columns()), 5).united()
    want = {(7, *p): n for p, n in counted(sum(runs, [])).items()}
    assert read_off(total) == want
    assert read_off(total, 9) == {p: n for p, n in want.items() if n >= 9}


def test_states_with_the_same_way_on_are_shared():
    assert [len(x) for x in automata([[[i, 7, 8, 9] for i in range(1, 50)]] * 2).label] == [98, 2, 2, 2, 0]


def brute(rows, least, per_lang, share):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    good = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    inside = {(lang, p[i : i + k]) for (lang, p), a in good.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
              if 100 * a >= share * f[lang, p[i : i + k]]}
    out = []
    for (lang, p), a in good.items():
        if (lang, p) not in inside:
            score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            out.append((lang, -score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], n[lang]))
    ranked, seen = [], Counter()
    for lang, score, a, p, left, right, total in sorted(out):
        seen[lang] += 1
        if seen[lang] <= per_lang:
            ranked.append((lang, seen[lang], p.decode(), -a, left, right, total, -score))
    return ranked


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    vocabulary = ["the", "The", "red", "é", "fox", "fox,", "runs.\n", "日本", "\t", "on", "a!b", "  ", " ", "end\r\n", "hill"]
    rows = [(" ".join(rng.choice(vocabulary, rng.integers(0, 30))), [None, "en", "fr"][i % 3]) for i in range(900)]
    rows += [("new york city hall. " * 300, "en"), ("a a a a a a a " * 900, "und"), (None, "en"), ("", None), ("once", "xx")] + [("same words here", "de")] * 7
    docs = spark.createDataFrame([(t, l, 1) for t, l in rows], "text string, lang string, phrase int")
    for least, per_lang, share, size in ((5, 2000, 100, 1_000_000), (12, 7, 60, 500)):
        monkeypatch.setattr(phrases, "RANGE_STARTS", size)
        got = mine_phrases(docs, least, per_lang, share)
        assert sorted(map(tuple, got.collect())) == sorted(brute(rows, least, per_lang, share))
    assert mine_phrases(docs.limit(0)).count() == 0


def test_packed_automata_are_smaller_and_come_back_whole():
    rnd = np.random.default_rng(3)
    words = rnd.integers(1, 2**64, 60, np.uint64)
    paths = np.unique(np.column_stack([rnd.integers(0, 3, 3000).astype(np.uint64), words[rnd.integers(0, 60, (3000, 5))]]), axis=0)
    lists = pa.table(Automata.of(paths, np.ones(len(paths), np.int64)).columns())
    packed = pa.table(pack({n: lists[n].combine_chunks() for n in lists.column_names}))
    assert unpack(packed, 5).equals(lists) and 2 * packed.nbytes < lists.nbytes
    assert unpack(packed.slice(1), 5).equals(lists.slice(1)) and unpack(packed.slice(0, 0), 5).num_rows == 0


def test_rare_phrases_of_frequent_words_are_not_counted_exactly(spark, monkeypatch):
    vocabulary = [f"w{i}" for i in range(40)]
    rows = [(" ".join(rng.choice(vocabulary, 100)), "en") for _ in range(300)] + [("new york city", "en")] * 150 + [("", None), ("new york", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    every_word = spark.sparkContext.broadcast(b"\xff" * 8192)
    frequent = phrases.rough_filter(docs, 30_452, 100, 0, every_word)
    batches = [pa.record_batch({"text": [t for t, _ in part], "lang": pa.array([l for _, l in part], pa.string())})
               for part in (rows[:200], rows[200:350], rows[350:450], rows[450:451], rows[451:])]
    codes = {w: phrases._codes(phrases._words(phrases.Texts.of(pa.array([w])))[0], 0)[0] for w in ("new", "york", "city")}
    new, york, city = (int(codes[w]) for w in ("new", "york", "city"))
    for held, runs in ((1 << 19, 1), (1, 2)):
        monkeypatch.setattr(phrases, "_HELD_PATHS", held)
        found = Counter()
        tables = [pa.Table.from_batches([b]) for b in phrases._automata(iter(batches), 0, 1, frequent) if b.num_rows]
        for table in tables:
            shortest = table["shortest"][0].as_py()
            longest = phrases._LENGTHS[shortest]
            langs = [{"en": 1, "fr": 2}[x] for x in table["lang"].to_pylist()]
            read = Automata.read(np.array(langs, np.uint64), unpack(table, longest), longest)
            found.update({p: n for p, n in read_off(read).items() if len(p) > shortest})
        assert {p: n for p, n in found.items() if p[0] == 1} == {(1, new, york): 150, (1, york, city): 150, (1, new, york, city): 150}
        assert len(tables) >= 2 * runs
