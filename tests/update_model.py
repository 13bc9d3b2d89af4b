"""Row updates run one at a time on plain lists, as a brute-force reference for tests."""

from __future__ import annotations

from tests.statement_model import _value

COLUMNS = {"worker": ["name", "role"], "product": ["name", "origin", "intensity"], "slot": ["shelf", "rack"],
           "box": ["box_id", "found_place", "found_date", "depth", "height", "width", "collector", "organizer", "wearer"],
           "box_product": ["box_id", "product_name"], "box_storage": ["box_id", "shelf", "rack"]}
FOLLOWERS = {"worker": [("box", 6), ("box", 7), ("box", 8)], "box": [("box_product", 0), ("box_storage", 0)],
             "product": [("box_product", 1)], "slot": [("box_storage", 1)]}


def _key(table, row):
    return tuple(row[:2]) if table == "slot" else row[0]


def _update(tables, table, row_key, sets):
    rows = tables[table]
    found = [r for r in rows if (":".join(map(str, r)) if table == "slot" else r[0]) == row_key]
    assert len(found) == 1 and sets and len({s[0] for s in sets}) == len(sets)
    old, new = found[0], list(found[0])
    for column, text in sets:
        i = COLUMNS[table].index(column)
        new[i] = None if text is None and column == "wearer" else _value(table, i, text)
    changed = {COLUMNS[table].index(c) for c, _ in sets}
    others = [r for r in rows if r is not old]
    if changed & ({0, 1} if table == "slot" else {0}):
        assert _key(table, new) not in [_key(table, r) for r in others]
    names = {t: {_key(t, r) for r in rows} for t, rows in tables.items()}
    if table == "box":
        assert all(new[i] is None or new[i] in names["worker"] for i in changed & {6, 7, 8})
    if table in ("box_product", "box_storage") and 0 in changed:
        assert new[0] in names["box"]
    if table == "box_product" and 1 in changed:
        assert new[1] in names["product"]
    if table == "box_storage" and changed & {1, 2}:
        assert tuple(new[1:]) in names["slot"] and new[1:] not in [r[1:] for r in others]
    rows[next(i for i, r in enumerate(rows) if r is old)] = new
    if table == "box" and old[8] is None and new[8] is not None:
        tables["box_storage"] = [r for r in tables["box_storage"] if r[0] != old[0]]
    if _key(table, old) != _key(table, new):
        width = 2 if table == "slot" else 1
        for child, at in FOLLOWERS.get(table, []):
            for row in tables[child]:
                if row[at : at + width] == old[:width]:
                    row[at : at + width] = new[:width]
    return old, new


def run_updates(tables, updates):
    """Change ``tables`` (name -> rows) in place; returns update_id -> (old, new) as text, None if refused."""
    for name, rows in tables.items():
        tables[name] = [list(r) for r in dict.fromkeys(map(tuple, rows))]
    out = {}
    text = lambda row: [None if v is None else str(v) for v in row]
    for number, _, table, row_key, sets in sorted(updates, key=lambda u: (u[1], u[0])):
        if number not in out:
            try:
                old, new = _update(tables, table, row_key, sets)
                out[number] = text(old), text(new)
            except (AssertionError, ValueError, TypeError, KeyError):
                out[number] = None
    return out
