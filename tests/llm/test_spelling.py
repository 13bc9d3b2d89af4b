"""Spelling variants against plain Python over all pairs, on words that the tests make up."""

import re
import zlib
from collections import Counter

import numpy as np

from boxyard.llm.spelling import count_words, group_variants, near_words

rng = np.random.default_rng(13)


def variants(word):
    letters = "abé"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def test_words_and_planted_slips_are_counted(documents):
    rows = [(1, None), (2, ""), (3, "Straßen STRASSEN straßen×÷ naïveté's don't"), (3, "Straßen"), (None, "Éclairs éclairs"),
            (-4, "x" * 30_000 + " ab1cdefgh 日本abcdefg")] + [(i, f"harbour lights Harbour {i} evening") for i in range(10, 300)]
    for typos in (0, 7, 199):
        want = Counter()
        for key, text in rows:
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
                h = zlib.crc32(f"{key}:{word}".encode())
                if typos and h % typos == 0:
                    word = word[: h % len(word)] + word[h % len(word) + 1 :]
                want[word] += 1
        got = {r.word: r.n for r in count_words(documents(rows), 1, typos).collect()}
        assert got == {w: n for w, n in want.items() if len(w) >= 6}
    assert count_words(documents([])).count() == 0


def test_forms_equal_a_search_of_all_pairs(spark):
    words = {"".join(rng.choice(list("abé"), rng.integers(6, 10))) for _ in range(1200)} | {"a" * 40, "a" * 41, "a" * 43}
    counts = {w: int(5 ** rng.integers(1, 6) + rng.integers(0, 2)) for w in sorted(words)}
    frame = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    near = {w: variants(w) & words for w in words}
    assert {(r.word, r.near) for r in near_words(frame).collect()} == {(w, v) for w in words for v in near[w]}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 5 * counts[w]}
    want = []
    for w in words:
        root = w
        while root in form:
            root = form[root]
        want.append((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    assert any(r[1] != r[2] for r in want if r[1])
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in group_variants(frame).collect())
    assert group_variants(frame.limit(0)).count() == 0
