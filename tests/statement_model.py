"""Insert statements run one row at a time, as a brute-force reference for tests."""

from __future__ import annotations

import re

from tests.sequential_model import iso_date

LIMITS = {"worker": (15, 1), "box": (6, 30, None, None, None, None, 15, 15, 15), "product": (30, 30, None),
          "slot": (None, None), "box_product": (6, 30), "box_storage": (6, None, None)}


def _value(table, position, cell):
    """The typed value of a cell, or an error."""
    limit = LIMITS[table][position]
    if limit:
        assert len(cell) <= limit
        assert (table, position) != ("worker", 1) or cell in ("O", "R")
        return cell
    if (table, position) == ("box", 2):
        assert iso_date(cell)
        return iso_date(cell)
    assert re.fullmatch("[0-9]+", cell) and int(cell) < 2**31
    assert table != "product" or int(cell) <= 10
    return int(cell)


def _insert(tables, table, cells):
    assert table in LIMITS and len(cells) == len(LIMITS[table])
    row = tuple(None if (table, i) == ("box", 8) and c is None else _value(table, i, c or "" if c is not None else None)
                for i, c in enumerate(cells))
    keys = {t: {r[0] for r in rows} for t, rows in tables.items()}
    slots = set(tables["slot"])
    assert row not in slots if table == "slot" else row[0] not in keys[table]
    if table == "box":
        assert (row[6], "R") in tables["worker"] and (row[7], "O") in tables["worker"]
        assert row[8] is None or row[8] in keys["worker"] and row[8] not in {b[8] for b in tables["box"]}
        assert len(tables["box"]) < len(tables["worker"]) + len(tables["box_storage"])
    if table == "box_product":
        assert row[0] in keys["box"] and row[1] in keys["product"]
    if table == "box_storage":
        assert row[0] in keys["box"] and row[1:] in slots and row[1:] not in {s[1:] for s in tables["box_storage"]}
    tables[table].append(row)


def run_inserts(tables, rows):
    """Apply (row_id, statement_id, table, cells) rows to lists of tuples; gives {statement: inserted rows or None}."""
    statements = {}
    for row_id, statement, table, cells in {r[0]: r for r in rows}.values():
        statements.setdefault(statement, []).append((row_id, table, cells))
    out = {}
    for statement, members in sorted(statements.items()):
        sizes = {t: len(r) for t, r in tables.items()}
        try:
            for _, table, cells in sorted(members, key=lambda m: m[0]):
                _insert(tables, table, cells)
            out[statement] = len(members)
        except (AssertionError, TypeError):
            out[statement] = None
            for t, n in sizes.items():
                del tables[t][n:]
    return out
