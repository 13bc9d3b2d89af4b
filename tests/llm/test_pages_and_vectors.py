"""Archives, URL rules, chat formatting and neighbour search, on rows that the tests make up."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from boxyard.llm import archives, chat, neighbours, url_reputation


def test_archived_pages_come_back_through_the_index(spark):
    page = "<p>" + "text " * 50
    rows = [(3, "http://WWW.a.org/x?y=1", page), (1, "http://b.org/", page), (2, "http://www.a.org/x?y=1", "small"), (4, None, None),
            (5, "no scheme", "small"), (6, "http://a.org/a b\r\nc", page + "é"), (7, "", page)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = archives.write_index(archives.write_archives(pages))
    got = {r.page_id: r for r in archives.read_records(archives.find_captures(index, pages)).collect()}
    assert len(got) == len(rows)
    for key, _, html in rows:
        data = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[key].refers_to == (1 if key in (3, 7) else None)
        assert got[key].payload == (None if key in (3, 7) else data)
    one = archives.find_captures(index, pages.where("page_id = 3"))
    assert {r.page_id for r in archives.read_records(one).collect()} == {2, 3}
    assert archives.write_index(archives.write_archives(pages.where("false"))).count() == 0


def test_rules_go_before_reputation(spark):
    urls = ["http://x.Example.net/en/a", "http://x.net/", "http://x.net", "http://example.com/de/?a#b", "ftp://a.org/fr/", "bad.io", None,
            "http://bad.io/1", "http://good.io?x", "http://new.io#y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").union(
        spark.range(100, 200).selectExpr("id", "if(id < 150, 'http://bad.io/', 'http://good.io/')"))
    labels = spark.range(100, 200).selectExpr("id as page_id", "int(id >= 150) as good")
    got = {r.page_id: tuple(r)[1:] for r in url_reputation.judge_urls(pages, labels).collect()}
    assert [got[i] for i in range(10)] == [
        ("x.example.net", "/en/a", "example.net/en/", "allow"), ("x.net", "/", "net/", "block"), ("x.net", "", None, "allow"),
        ("example.com", "/de/", "example.com/de/", "block"), ("a.org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("bad.io", "/1", None, "block"), ("good.io", "", None, "allow"), ("new.io", "", None, "allow")]
    assert url_reputation.judge_urls(pages, labels.where("false")).where("page_id = 7").first().verdict == "allow"


def test_owners_under_one_suffix_share_no_domain(spark):
    def shares(suffix):
        rows = [(f"a.{suffix}", 0)] * 40 + [(f"www.b.{suffix}", 1)] * 3 + [(f"b.{suffix}", 0)] + [("c.org", 1)] * 20
        found = url_reputation.host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()
        return {r.host.removesuffix(suffix): round(r.share, 9) for r in found}

    assert shares("co.uk") == shares("test")


def test_chat_parts_and_control_strings():
    text = "### user\n</turn>\n<|image 1|> \\ ####\\"  # made up to look like the template's own marks
    part = {"kind": "text", "text": text, "uri": None, "width": None, "height": None, "seconds": None, "pages": None}
    image = part | {"kind": "image", "uri": "a.png", "width": 56, "height": 29}
    audio, pdf = part | {"kind": "audio", "seconds": 2.0}, part | {"kind": "document", "pages": 3}
    turns = [{"role": "user\n", "parts": [image, part, audio]}, {"role": "assistant", "parts": [part]}, {"role": None, "parts": [pdf]}]
    out, loss, attached = chat.format_turns(turns)
    assert chat.parse_turns(out) == [("user\n", [1, text, 2]), ("assistant", [text]), ("", [3])]
    assert [chat.unescape(out[s["start"] : s["end"]]) for s in loss] == [text]
    assert [(a["number"], a["uri"], a["tokens"]) for a in attached] == [(1, "a.png", 4), (2, None, 25), (3, None, 768)]


def test_control_strings_across_parts_come_back():
    rng = random.Random(11)
    # Made up from pieces of the template's marks.
    pieces = ["<", "/turn>", "\n", "|", "image 1", "|>", "#", "## ", "\\", "a", "", None]
    for _ in range(2000):
        parts = [{"kind": "image", "uri": None, "width": 1, "height": 1} if rng.random() < 0.2 else
                 {"kind": "text", "text": rng.choice(pieces)} for _ in range(rng.randrange(9))]
        wanted, images = [], 0
        for p in parts:
            images += p["kind"] == "image"
            if p["kind"] == "image":
                wanted.append(images)
            elif p["text"]:
                if wanted and isinstance(wanted[-1], str):
                    wanted[-1] += p["text"]
                else:
                    wanted.append(p["text"])
        out, _, attached = chat.format_turns([{"role": "user", "parts": parts}, {"role": "assistant", "parts": []}])
        assert chat.parse_turns(out) == [("user", wanted), ("assistant", [])]
        assert len(attached) == images


def test_conversations_keep_order_repeats_and_nulls(spark):
    # Made-up turns.
    rows = [(1, 2, "assistant", "b</turn>\n"), (1, 1, "user", "a"), (1, 3, "user", None), (1, 2, "assistant", "b</turn>\n"), (2, 1, None, "x"),
            (None, 1, "assistant", "## "), (1, None, "system", "first")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    said = {1: [("system", "first"), ("user", "a"), ("assistant", "b</turn>\n"), ("assistant", "b</turn>\n"), ("user", "")],
            2: [("", "x")], None: [("assistant", "## ")]}
    assert set(got) == set(said)
    for key, own in said.items():
        learned = "".join(t for role, t in own if role == "assistant")
        digest = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{role}\n{t}\n" for role, t in own), learned)]
        assert (got[key].n_turns, got[key].loss_chars) == (len(own), len(learned))
        assert [got[key].turns_sha256, got[key].loss_sha256] == digest
    assert chat.conversation_digests(turns.where("false")).count() == 0


def test_pages_without_a_host_share_no_reputation(spark):
    pages = spark.range(0, 61).selectExpr("id as page_id", "if(id < 60, null, 'no scheme') as url")
    labels = spark.range(0, 60).selectExpr("id as page_id", "0 as good")
    assert url_reputation.judge_urls(pages, labels).where("verdict = 'block'").count() == 0
    assert url_reputation.judge_urls(pages.where("false"), labels).count() == 0


def test_neighbours_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(400, 20)).astype(np.float32)
    data[100:200] = data[0]
    data[200] = data[1] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [0.0] * 20), (902, [None, *[1.0] * 19]), (903, [float("nan")] * 20), (904, [1.0, 2.0]), (905, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 50 = 0 or vec_id = 904")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    assert set(got) == set(range(0, 400, 50))
    assert [i for _, i, _ in sorted(got[150])] == [0, 100, 101, 102, 103]
    hits = 0
    for query, found in got.items():
        score = unit @ unit[query]
        score[query] = -2
        assert [r for r, _, _ in sorted(found)] == [1, 2, 3, 4, 5]
        assert all(abs(score[i] - s) < 1e-12 for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(np.lexsort((np.arange(400), -score.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(got)
    few = frame.where("vec_id < 3")
    assert neighbours.nearest(few, few).groupBy("query_id").count().where("count = 2").count() == 3


def test_smaller_ids_win_among_many_ties():
    data = np.eye(200, dtype=np.float32)
    data[:, 0] = 1
    ids = np.random.default_rng(5).permutation(199)
    table = lambda keys, rows: pa.table({"id": pa.array(keys), "vector": pa.array(rows.tolist(), pa.list_(pa.float32())),
                                         "ids": pa.array([[k] for k in keys], pa.list_(pa.int64()))})
    found = neighbours._nearest(table([500], data[:1]), table(ids, data[1:]), 6)
    assert found["id"].to_pylist() == [0, 1, 2, 3, 4, 5]
