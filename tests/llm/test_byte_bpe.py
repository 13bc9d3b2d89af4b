"""Byte-level ids against the tiktoken library, on texts that the tests make up."""

import numpy as np
import pytest
import tiktoken

from boxyard.llm.byte_bpe import RANKS, SPLIT, decode_bytes, decoded_text, encode_bytes, read_ranks
from boxyard.llm.encoder import tokenizer_path

rng = np.random.default_rng(12)
PARTS = ["a", "the ", " Zoë", " ", " ", "  ", "\n", "\t\r\n", "'s", "'S", "12", "३", "的", "😀", "　", "x" * 40, "=-", "_", "\x00", "é", "é ", "  ", "<|endoftext|>", "ha", "ß."]
TEXTS = [None, "", " ", "x", "  two  spaces \n\n at the end  ", "word " * 3000, "y" * 200_000, " " * 50_000, "é" * 9_999 + " end", "tie tie"]
TEXTS += ["".join(rng.choice(PARTS, rng.integers(1, 60))) for _ in range(1500)]


@pytest.fixture(scope="module")
def exact():
    return tiktoken.Encoding("exact", pat_str=SPLIT, mergeable_ranks=read_ranks(tokenizer_path(RANKS)), special_tokens={})


def test_ids_bytes_and_offsets_are_exact(documents, exact):
    rows = [*enumerate(TEXTS), (9, "tie tie"), (None, "no id")]
    coded = encode_bytes(documents(rows), tokenizer_path(RANKS), offsets=True)
    assert coded.columns == ["doc_id", "lang", "n_words", "n_tokens", "ids", "starts", "ends"]
    got = decode_bytes(coded, tokenizer_path(RANKS)).collect()
    assert sorted(str((r.doc_id, bytes(r.decoded).decode())) for r in got) == sorted(str((i, t or "")) for i, t in rows)
    for r in got:
        text = bytes(r.decoded).decode()
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == exact.encode_ordinary(text) and r.n_tokens == len(ids)
        if len(text) > 1000:
            continue
        at = 0
        for number, start, end in zip(ids, r.starts, r.ends):
            size = len(exact.decode_single_token_bytes(number))
            assert len(text[:start].encode()) <= at < at + size <= len(text[:end].encode())
            assert at < len(text[: start + 1].encode()) and at + size > len(text[: end - 1].encode())
            at += size


def test_part_of_a_character_decodes_to_its_bytes(spark, exact):
    ids = exact.encode_ordinary("ok 🜚")  # a rare sign that takes several ids
    assert len(exact.decode_single_token_bytes(ids[-1])) < 4
    rows = [(1, np.array(ids[:-1], "<u4").tobytes()), (2, None), (3, b"")]
    out = decode_bytes(spark.createDataFrame(rows, "doc_id int, ids binary"), tokenizer_path(RANKS))
    got = {r.doc_id: (bytes(r.decoded), r.text) for r in out.withColumn("text", decoded_text("decoded")).collect()}
    assert got == {1: (exact.decode_bytes(ids[:-1]), "ok �"), 2: (b"", ""), 3: (b"", "")}


def test_empty_table_gives_an_empty_table(documents):
    assert decode_bytes(encode_bytes(documents([]), tokenizer_path(RANKS)), tokenizer_path(RANKS)).count() == 0
