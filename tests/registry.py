"""Job lookup by name across the plan modules (the tests never import the entry module)."""

from __future__ import annotations

from boxyard.plans import (
    box_changes, capacity, facts, feeds, intake, model, propagation, renames, reports, sales, sketches, storage,
)

MODULES = [reports, intake, propagation, feeds, sketches, storage, renames, box_changes, model,
           capacity, facts, sales]


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
