"""Row-at-a-time models of key renames, used as brute-force references in tests."""

from __future__ import annotations

import re

SLOT = re.compile(r"[0-9]+:[0-9]+")
LIMITS = {"worker": 15, "box": 6, "product": 30}


def chain_resolution(requests):
    """requests: (request_id, requested_at, target, old, new) rows, one per request id."""
    out = {}
    for target in {r[2] for r in requests}:
        cur, hops = {}, {}
        for rid, at, tg, old, new in sorted((r for r in requests if r[2] == target), key=lambda r: (r[1], r[0])):
            here = [o for o, k in cur.items() if k == old]
            for o in here:
                cur[o] = new
                hops[o] += 1
            if not here:
                cur[old], hops[old] = new, 1
        for o in cur:
            out[(target, o)] = (cur[o], hops[o])
    return out


def key_renames(requests, keys):
    """keys: target -> set of current keys.  Returns request_id -> (accepted, final_key)."""
    keys = {k: set(v) for k, v in keys.items()}
    result, holder = {}, {}
    for rid, at, tg, old, new in sorted(requests, key=lambda r: (r[1], r[0])):
        ok = tg in LIMITS and len(new) <= LIMITS[tg] or tg == "slot" and SLOT.fullmatch(old) and SLOT.fullmatch(new)
        ks = keys.setdefault(tg, set())
        ok = bool(ok) and old in ks and new not in ks
        if ok:
            ks.discard(old)
            ks.add(new)
            row = holder.pop((tg, old), rid)
            holder[(tg, new)] = row
            result[rid] = [True, row]
        else:
            result[rid] = [False, None]
    final = {row: key for (tg, key), row in holder.items()}
    return {rid: (acc, final.get(row) if acc else None) for rid, (acc, row) in result.items()}
