"""Encode many texts with a tokenizer file, encoding each distinct word of a batch once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from boxyard.llm.texts import WHITE, Texts

WORD_BPE = "word_bpe_49k.json"
# Text encoded at once: the more, the more often a word is found again.
ENCODED_BYTES = 8 << 20
# Words handed to the tokenizer at once; it returns half a kilobyte for each.
_WORDS = 20_000
# Words whose ids a worker remembers, at about 200 bytes each.
_KNOWN = 300_000
_STOPS = ".,;:!?*#$%&"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def tokenizer_path(name: str = WORD_BPE) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on the driver."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content for all tasks; a vocabulary file has a few megabytes at any corpus size."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts, without special tokens, truncation or padding.

    A tokenizer that drops white space never looks past it, so such a text's ids are those of its words in
    turn.  Texts for other tokenizers are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = [self._ids(t) for t in ("One, two", "\tOne,  \n two ")]
        self.by_word = probe[0] == probe[1] == self._ids("One,") + self._ids("two")
        self.plain = self.by_word and self._passes_letters()
        self.known: dict[str, bytes] = {}
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.kind = "<u2" if self.bits <= 16 else "<u4"

    def _passes_letters(self) -> bool:
        """Whether runs of ASCII letters reach the model whole and in lower case, cut off from stops behind them."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normal is None or split is None or any(t.content.isalpha() for t in self.tokenizer.get_added_tokens_decoder().values()):
            return False
        pairs = "".join(a + b for a in _LETTERS for b in _LETTERS)
        return (normal.normalize_str(pairs) == normal.normalize_str(pairs.upper()) == pairs
                and [p for p, _ in split.pre_tokenize_str(pairs)] == [pairs]
                and all(len(split.pre_tokenize_str(a + b)) == 2 for a in _LETTERS for b in _STOPS))

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_each``, for words: plain ones go straight to the model, and known ones aren't encoded again."""
        known, out, rest = self.known, [], []
        if len(known) > _KNOWN:
            known.clear()
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            ids = known.get(word)
            if ids is None and self.plain:
                stem = word.rstrip(_STOPS)
                if stem.isascii() and stem.isalpha():
                    ids = known.get(stem := stem.lower())
                    if ids is None:
                        ids = known[stem] = array("I", [t.id for t in tokenize(stem)]).tobytes()
                    if len(stem) < len(word):
                        stop = word[len(stem) :]
                        if stop not in known:
                            known[stop] = array("I", self._ids(stop)).tobytes()
                        ids += known[stop]
            if ids is None:
                rest.append(len(out))
            out.append(ids)
        ids, at = self._each([words[i] for i in rest])
        for i, a, b in zip(rest, at[:-1].tolist(), at[1:].tolist()):
            out[i] = known[words[i]] = ids[a:b].tobytes()
        return np.frombuffer(b"".join(out), np.uint32), np.concatenate([[0], np.cumsum([len(x) // 4 for x in out], dtype=np.int64)])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _WORDS):
            part = [e.ids for e in self.tokenizer.encode_batch_fast(texts[start : start + _WORDS], add_special_tokens=False)]
            sizes += map(len, part)
            ids.append(np.fromiter(chain.from_iterable(part), np.uint32))
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start in it (with the end)."""
        if not self.by_word:
            raw = texts.data.tobytes()
            return self._each([raw[a:b].decode() for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())])
        white = WHITE[texts.data]
        begin = np.zeros(len(white) + 1, bool)
        begin[1:-1] = white[:-1] & ~white[1:]
        begin[texts.bounds] = True
        begin[-1] = True
        cuts = np.flatnonzero(begin)
        data = np.where(white, np.uint8(32), texts.data)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
        coded = words.dictionary_encode()
        ids, at = self._word_ids([w.rstrip(" ") for w in coded.dictionary.to_pylist()])
        which = coded.indices.to_numpy()
        sizes = np.diff(at)[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = ids[np.repeat(at[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        return out, ends[np.searchsorted(cuts, texts.bounds)]

    def encode_strings(self, strings: list[bytes]) -> list[np.ndarray]:
        if not strings:
            return []
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in strings], dtype=np.int64)])
        ids, at = self.encode(Texts(np.frombuffer(b"".join(strings), np.uint8), bounds))
        return np.split(ids, at[1:-1])
