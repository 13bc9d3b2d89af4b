"""A row-at-a-time model of applying the box change feed, as a brute-force reference."""

from __future__ import annotations

import re
from datetime import date

BOX_COLUMNS = ["box_id", "found_place", "found_date", "depth", "height", "width", "collector", "organizer", "wearer"]
DIMS = {"depth", "height", "width"}
WORKERS = {"collector", "organizer", "wearer"}


def _typed(col, val):
    if val is None:
        return None
    if col in DIMS:
        return int(val) if re.fullmatch(r"[+-]?[0-9]+", val.strip()) and -2**31 <= int(val) < 2**31 else None
    if col == "found_date":
        try:
            return date.fromisoformat(val) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", val) else None
        except ValueError:
            return None
    return val


def apply_changes(boxes, changes, workers):
    """boxes: list of box dicts (distinct ids); changes: dicts one per change_id; workers: set of names."""
    state = {b["box_id"]: dict(b) for b in boxes}
    accepted = {}
    for ch in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        col, val, bid = ch["column_name"], ch["new_value"], ch["box_id"]
        ok = col in BOX_COLUMNS and bid in state and (val is not None or col == "wearer")
        if ok and col in DIMS:
            ok = bool(re.fullmatch(r"[0-9]+", val)) and int(val) < 2**31
        if ok and col == "found_place":
            ok = len(val) <= 30
        if ok and col in WORKERS and val is not None:
            ok = val in workers
        if ok and col == "box_id":
            ok = len(val) <= 6 and (val not in state or val == bid)
        accepted[ch["change_id"]] = ok
        if not ok:
            continue
        if col == "box_id":
            row = state.pop(bid)
            row["box_id"] = val
            state[val] = row
        else:
            state[bid][col] = _typed(col, val)
    return state, accepted
