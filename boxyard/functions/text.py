"""Text expressions: key rendering, folding, place normalisation, ISO dates."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Map each precomposed letter to the base letter of its canonical decomposition.

    The table is derived from the Unicode database, not written by hand, and
    feeds ``translate`` so folding stays a JVM-side expression.
    """
    src, dst = [], []
    for ch in map(chr, range(0xC0, sys.maxunicode + 1)):
        if unicodedata.decomposition(ch):
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def fold_case_accents(col: Column) -> Column:
    """Remove accents (canonical decomposition, marks dropped) and lower-case; no trimming."""
    src, dst = _fold_table()
    stripped = F.regexp_replace(F.translate(col, src, dst), r"\p{Mn}", "")
    return F.lower(stripped)


def normalize_place(col: Column) -> Column:
    """Trim surrounding white space, squeeze inner runs to one space, lower-case."""
    squeezed = F.regexp_replace(col, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))


def slot_key(shelf: Column, rack: Column) -> Column:
    """Text form ``shelf:rack`` of the composite slot key."""
    return F.concat_ws(":", shelf.cast("string"), rack.cast("string"))


def key_text(col: Column) -> Column:
    """A key part as text, with NULL written as ``NULL``."""
    return F.coalesce(col.cast("string"), F.lit("NULL"))


ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(col: Column) -> Column:
    """The date named by text written exactly ``yyyy-MM-dd``, else NULL.

    The pattern check rejects unpadded or foreign layouts that a lenient cast
    would accept; ``try_to_date`` then rejects impossible days such as 02-30.
    """
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


PLAIN_INT = r"\A[0-9]+\z"


def parse_plain_int(col: Column) -> Column:
    """A non-negative integer written as plain digits and fitting in 32 bits, else NULL."""
    return F.when(col.rlike(PLAIN_INT), col.try_cast("int"))


def slot_parts(key: Column) -> tuple[Column, Column, Column]:
    """Split ``shelf:rack`` text into (valid, shelf, rack); both parts non-negative integers."""
    ok = key.rlike(r"\A[0-9]+:[0-9]+\z")
    shelf = F.when(ok, F.split(key, ":").getItem(0).try_cast("int"))
    rack = F.when(ok, F.split(key, ":").getItem(1).try_cast("int"))
    return ok & shelf.isNotNull() & rack.isNotNull(), shelf, rack
