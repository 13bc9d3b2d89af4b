"""Format conversations of typed content parts for training, and read the formatted text back.

A turn is ``### role``, a line feed, its content and ``</turn>``.  Content is a list of parts; a visitor turns
text into escaped text and every image, audio clip or document into a numbered placeholder such as
``<|image 2|>``, notes what it stands for, and counts the tokens that a model will put in its place.  A
backslash splits every control string that occurs in a text, so texts can say anything and come back unchanged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxyard.llm.texts import stored

PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURN_END = "</turn>\n"
# Tokens that a model spends on attachments.
PATCH_PIXELS, AUDIO_TOKENS_A_SECOND, PAGE_TOKENS = 28, 12.5, 256

_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("attachments", pa.list_(pa.struct([("number", pa.int32()), ("kind", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())])))])
_SPLIT = re.compile(r"##|</|<\|")
_PLACEHOLDER = re.compile(r"<\|(\w+) (\d+)\|>")


def escape(text: str) -> str:
    """Text in which no control string is left whole."""
    return _SPLIT.sub(lambda m: m[0][0] + "\\" + m[0][1], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class PartVisitor:
    """Flattens parts in order; a part of an unknown kind is an error, as it can't be left out silently."""

    attachments: list[dict] = field(default_factory=list)

    def flatten(self, parts: Iterable[dict | None]) -> str:
        """The content of a turn.  Neighbouring texts are escaped as one, as a control string may lie across them."""
        out = []
        for is_text, run in groupby((p for p in parts if p is not None), lambda p: p["kind"] == "text"):
            content = "".join(map(self.visit, run))
            out.append(escape(content) if is_text else content)
        return "".join(out)

    def visit(self, part: dict) -> str:
        visitor = getattr(self, f"visit_{part['kind']}", None)
        if visitor is None:
            raise ValueError(f"unknown kind of content: {part['kind']!r}")
        return visitor(part)

    def visit_text(self, part: dict) -> str:
        return part["text"] or ""

    def visit_image(self, part: dict) -> str:
        across, down = (max(1, math.ceil((part[side] or 0) / PATCH_PIXELS)) for side in ("width", "height"))
        return self.attach(part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self.attach(part, max(1, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_A_SECOND)))

    def visit_document(self, part: dict) -> str:
        return self.attach(part, max(1, part["pages"] or 0) * PAGE_TOKENS)

    def attach(self, part: dict, tokens: int) -> str:
        number = len(self.attachments) + 1
        self.attachments.append({"number": number, "kind": part["kind"], "uri": part["uri"], "tokens": tokens})
        return f"<|{part['kind']} {number}|>"


def format_turns(turns: list[dict]) -> tuple[str, list[dict], list[dict]]:
    """The formatted text, the spans of it that a model learns to write, and the attachments."""
    visitor, out, loss, size = PartVisitor(), [], [], 0
    for turn in turns:
        role = turn["role"] or ""
        head = "### " + escape(role).replace("\n", "\\\n") + "\n"
        body = visitor.flatten(turn["parts"] or ())
        if role == "assistant":
            loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
        out += [head, body, TURN_END]
        size += len(head) + len(body) + len(TURN_END)
    return "".join(out), loss, visitor.attachments


def parse_turns(formatted: str) -> list[tuple[str, list[str | int]]]:
    """Role and content of every turn: texts, and for each attachment between them its number."""
    out = []
    for turn in formatted.split(TURN_END)[:-1]:
        head = re.match(r"### ((?:\\.|[^\\\n])*)\n", turn, re.DOTALL)
        content, end = [], head.end()
        for mark in _PLACEHOLDER.finditer(turn, end):
            content += [unescape(turn[end : mark.start()]), int(mark[2])]
            end = mark.end()
        out.append((unescape(head[1]), [c for c in [*content, unescape(turn[end:])] if c != ""]))
    return out


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            rows = [format_turns(turns) for turns in part.column("turns").to_pylist()]
            yield pa.record_batch([part.column("conv_id"), *(pa.array([r[i] for r in rows], _FORMATTED.field(i + 1).type)
                                                            for i in range(3))], schema=_FORMATTED)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss, attachments)`` from ``turns(conv_id, turn, role, parts)``.

    ``loss`` holds the character spans of assistant content.  Turns follow ``turn``, nulls first, then role and
    content; repeated rows are repeated turns.  Null roles and texts count as empty, and rows without a
    ``conv_id`` form one conversation.  An empty table gives an empty one.  A conversation is one row, so it has to
    fit in memory as any text has.
    """
    each = F.struct(F.col("turn").cast("bigint").alias("turn"), F.col("role"), F.col("parts").cast(f"array<{PART}>").alias("parts"))
    grouped = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(each)).alias("turns"))
    return grouped.mapInArrow(_formatted, "conv_id bigint, formatted string, loss array<struct<start: bigint, end: bigint>>, "
                                          "attachments array<struct<number: int, kind: string, uri: string, tokens: bigint>>")


def text_parts(turns: DataFrame) -> DataFrame:
    """Plain rows ``(conv_id, turn, role, text)`` as turns of one text part."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), *[F.lit(None).cast(kind).alias(name) for name, kind in
                    (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))])
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("attachments", pa.list_(pa.int32()))]))
    for batch in batches:
        texts, spans = batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()
        yield pa.record_batch({
            "conv_id": batch.column("conv_id"),
            "turns": pa.array([[{"role": role, "text": "".join(c for c in content if isinstance(c, str)),
                                 "attachments": [c for c in content if isinstance(c, int)]} for role, content in parse_turns(x)]
                               for x in texts], kind),
            "learned": pa.array([[unescape(x[s["start"] : s["end"]]) for s in own] for x, own in zip(texts, spans)],
                                pa.list_(pa.string())),
            "formatted_chars": pa.array([len(x) for x in texts], pa.int64())})


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts, parsed from formatted conversations: ``(conv_id, turns, learned, formatted_chars)``.

    A turn has its role, its text without placeholders, and the numbers of its attachments.
    """
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        _read, "conv_id bigint, turns array<struct<role: string, text: string, attachments: array<int>>>, learned array<string>, "
               "formatted_chars bigint")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)``, store and reread the result, and sum up each conversation."""
    back = read_conversations(stored(format_conversations(text_parts(turns)), "conversations"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       "formatted_chars")
