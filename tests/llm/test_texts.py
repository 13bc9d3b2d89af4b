"""Text operators against plain Python, on rows that the tests make up."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from boxyard.llm import chunked_bpe, decontamination, near_copies, quality, repeats, token_files
from boxyard.llm.components import components
from boxyard.llm.decontamination import find_benchmark_items
from boxyard.llm.encoder import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = np.random.default_rng(7)


def prose(n):
    return " ".join(f"w{i}" for i in rng.integers(0, 5000, n))


SHARED = prose(60)
ODD = [(None, "no id"), (1, None), (2, ""), (3, " \n\t"), (4, "same same " * 200), (5, "x" * 30_000), (6, SHARED),
       (7, prose(40) + " " + SHARED + "\n" + prose(30)), (8, prose(300)), (9, prose(20) + "\r\n" + SHARED.replace(" ", "  ")),
       (10, "É don't <|endoftext|> é, Σας 12ab 'S ok!!!"), (11, "copy of a text"), (11, "copy of a text"), (12, prose(34))]


def without(text, gone):
    """The text without the words of these numbers and the white space between two of them."""
    spans = [m.span() for m in WORD.finditer(text or "")]
    for i in sorted(gone, reverse=True):
        text = text[: spans[i][0]] + text[spans[i + 1][0] if i + 1 in gone else spans[i][1] :]
    return text


@pytest.mark.parametrize("group_rows", [100_000, 1])
def test_words_in_repeated_windows_are_removed(documents, group_rows):
    rows = ODD + [(13, "def f():\n\n\treturn  1\r\n"), (14, f"\n  {prose(50)}\n\n    {SHARED}\n\t{prose(5)} \n")]
    words = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want, joined = [], []
    for (key, text), own in zip(rows, words):
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((key, without(text, gone), len(own), len(gone)))
        joined.append(" ".join(w for i, w in enumerate(own) if i not in gone))
    got = repeats.remove_repeats(documents(rows), group_rows=group_rows).select("doc_id", "text", "n_words", "n_removed").collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)
    assert sorted(joined) == sorted(" ".join(WORD.findall(r.text or "")) for r in got)
    assert repeats.remove_repeats(documents([])).count() == 0


def test_digests_of_kept_words_ignore_white_space(spark, documents, tmp_path):
    documents([(1, " a\tb\r\n\n c\u00a0d "), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.kept_sha256 for r in repeats.repeated_passages(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256("a b c\u00a0d".encode()).hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_share_a_component(documents):
    got = {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_copies.group_near_copies(documents(ODD)).collect()}
    assert {(i, f) for i, f, _ in got} == {(i, fingerprint(t)) for i, t in ODD}
    assert {i for i, _, c in got if c == 1} == {1, 2, 3}
    assert near_copies.group_near_copies(documents([])).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_index_and_hot_patterns_link_alike(spark, distance):
    values = {int(b) ^ sum(1 << int(i) for i in set(rng.integers(0, 63, rng.integers(0, 4))))
              for b in rng.integers(0, 2**62, 10) for _ in range(60)}
    array = np.array(sorted(values), np.uint64)
    query, found = near_copies.GrayIndex(array).search(array, distance)
    pairs = {(int(a), int(b)) for a in array for b in array[np.bitwise_count(a ^ array) <= distance]}
    assert set(zip(array[query].tolist(), found.tolist())) == pairs
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    least = {v: v for v in values}
    while moved := {a: least[b] for a, b in pairs if least[b] < least[a]}:
        least |= moved
    wanted = sorted((v, least[v]) for v in {a for a, b in pairs if a != b})
    # Index over short patterns, over whole bands, and neither, as too many share a band.
    for sizes in ({}, {"pattern_rows": 64, "large": 8}, {"group_rows": 4, "large": 8}):
        assert sorted(map(tuple, components(near_copies.link_fingerprints(frame, distance, **sizes)).collect())) == wanted


def test_ids_equal_those_of_whole_texts(documents):
    tool = Tokenizer.from_file(tokenizer_path())
    long = [(20 + i, prose(3000) + SHARED * 20) for i in range(3)]
    rows = ODD + long + [(30, long[0][1])]
    ids = [tool.encode(t or "", add_special_tokens=False).ids for _, t in rows]
    got = chunked_bpe.encode_documents(documents(rows), tokenizer_path()).select("doc_id", "ids", "decoded").collect()
    want = [(k, np.array(i, "<u4").tobytes(), tool.decode(i, skip_special_tokens=False)) for (k, _), i in zip(rows, ids)]
    assert sorted(map(str, want)) == sorted(str((r[0], bytes(r[1]), r[2])) for r in got)
    files = token_files.read_token_files(token_files.write_token_files(documents(rows), tokenizer_path(), end_id=1)).collect()
    assert Counter((k, zlib.crc32(np.array([*i, 1], "<u4").tobytes())) for (k, _), i in zip(rows, ids)) == Counter(
        (r.doc_id, zlib.crc32(r.ids)) for r in files)
    ends = 0
    for r in sorted(files, key=lambda r: r.start):
        assert r.start == ends
        ends += r.n_tokens


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = rng.integers(0, 2**bits, 1001, dtype=np.uint64).astype(np.uint32)
    data = token_files.pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (token_files.unpack(data, bits, 1001) == ids).all()


def test_ranges_of_a_token_file(tmp_path):
    ids = rng.integers(0, 50_000, 200_000).astype(np.uint32)
    writer = token_files.TokenWriter(str(tmp_path / "a.ids"), 16)
    writer.add(np.array([1]), np.array([1]), np.array([len(ids)]), ids)
    writer.close()
    reader = token_files.TokenReader(str(tmp_path / "a.ids"))
    for a, b in ((0, 5), (65_530, 65_540), (131_072, 200_000), (7, 7)):
        assert (reader.ids(a, b) == ids[a:b]).all()


def test_quality_is_learned_from_lines(spark, documents):
    good = [(i, "\n".join(prose(12).capitalize() + "." for _ in range(4))) for i in range(0, 120, 2)]
    bad = [(i, "\n".join(prose(12).replace(" ", "%%% ") for _ in range(4))) for i in range(1, 120, 2)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (999, 0)], "doc_id bigint, quality int")
    model = quality.train(documents(good + bad), labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(documents(good + bad), model).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(60, 120))
    odd = quality.score_quality(documents(ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 and r.n_words == "own" for r in odd)
    assert quality.score_quality(documents(ODD), quality.train(documents([]), labels)).first().score == 0.5


def test_quality_is_learned_from_whole_texts(spark, documents):
    start = "\n".join(prose(12) for _ in range(70))
    good, bad = ("\n".join(prose(12).replace(" ", mark) for _ in range(70)) for mark in (", ", "%%% "))
    docs = documents([(i, f"{start}\n{bad if i % 2 else good}") for i in range(40)])
    labels = spark.range(20).selectExpr("id as doc_id", "int(1 - id % 2) as quality")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(20, 40))
    assert [quality.lines_each(np.array([5, 100, 1]), n) for n in (200, 106, 26, 6, 2)] == [100, 100, 20, 2, 1]


def test_benchmark_items_are_found(spark, documents):
    items = [(i, prose(25), prose(6)) for i in range(40)] + [(50, None, ""), (51, "Why?", None)]
    frame = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    both = items[3][1].upper() + "\n" + items[3][2]
    docs = [(1, prose(700) + " " + both + ". " + prose(90)), (2, items[4][1]), (3, prose(400)), (4, both), (4, both)]
    got = [(r.doc_id, r.item_id) for r in find_benchmark_items(documents(docs + ODD), frame).collect()]
    assert sorted(got) == [(1, 3), (4, 3), (4, 3)]
    assert find_benchmark_items(documents(docs), frame.where("false")).count() == 0


def test_scores_do_not_depend_on_the_number_of_indexes(spark, documents, monkeypatch):
    common = prose(12)
    items = [(i, f"{common} {prose(10 + i)}" if i % 3 else prose(20 + 4 * i), prose(4)) for i in range(30)] + [(50, None, "")]
    frame = spark.createDataFrame(items, "item_id bigint, question string, answer string").coalesce(1)
    docs = documents([(i, f"{prose(100)} {' '.join(q.split()[2:])} {a} {prose(50)}") for i, q, a in items[:30]])
    found = []
    for size in (16 << 20, 500):
        monkeypatch.setattr(decontamination, "INDEX_BYTES", size)
        rows = find_benchmark_items(docs, frame, threshold=0.5, overlap=0.5).collect()
        found.append(sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in rows))
    assert found[0] == found[1] and len(found[0]) >= 30 and min(s for _, _, s in found[0]) < 1
