"""Row-at-a-time models of the ordered jobs, used as brute-force references in tests."""

from __future__ import annotations

import re
from datetime import date

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def iso_date(text):
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        return date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def ordered_admission(batch, worker, box, stored_rows, free=None):
    """batch: list of dicts (one per seq); worker: list of (name, role); box: list of dicts.

    With ``free``, slots in the order in which they fill, unworn boxes need one; gives (accepted, slot) per seq.
    """
    shelving, free = free is not None, list(free or ())
    names = {n for n, _ in worker if n is not None}
    has_r = {n for n, r in worker if r == "R"}
    has_o = {n for n, r in worker if r == "O"}
    ids = {b["box_id"] for b in box}
    wearers = {b["wearer"] for b in box if b["wearer"] is not None}
    headroom = len(worker) + stored_rows - len(box)
    out, accepted = {}, 0
    for r in sorted(batch, key=lambda r: r["seq"]):
        req = ["seq", "box_id", "found_place", "found_date", "depth", "height", "width",
               "collector", "organizer", "received_at"]
        ok = all(r[c] is not None for c in req)
        ok = ok and len(r["box_id"]) <= 6 and len(r["found_place"]) <= 30
        ok = ok and all(r[c] is None or len(r[c]) <= 15 for c in ("collector", "organizer", "wearer"))
        ok = ok and iso_date(r["found_date"]) is not None
        ok = ok and all(r[c] >= 0 for c in ("depth", "height", "width"))
        ok = ok and r["collector"] in names and r["organizer"] in names
        ok = ok and (r["wearer"] is None or r["wearer"] in names)
        ok = ok and r["collector"] in has_r and r["organizer"] in has_o
        ok = ok and r["box_id"] not in ids and (r["wearer"] is None or r["wearer"] not in wearers)
        ok = ok and accepted < headroom
        shelve = shelving and r["wearer"] is None
        ok = ok and (not shelve or bool(free))
        slot = free.pop(0) if ok and shelve else None
        if ok:
            accepted += not shelve
            ids.add(r["box_id"])
            if r["wearer"] is not None:
                wearers.add(r["wearer"])
        out[r["seq"]] = (ok, slot) if shelving else ok
    return out
