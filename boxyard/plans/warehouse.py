"""The warehouse's declared rules: keys, text limits, domains, references and checks.

This is the one place that names the six tables' constraints; the
validators and the change jobs read them from here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxyard.functions.text import slot_key
from boxyard.sources.schema import BOX_ID_LEN, SCHEMAS, TEXT_LEN, WAREHOUSE, WORKER_NAME_LEN

PRIMARY_KEYS = {
    "worker": ["name"], "box": ["box_id"], "product": ["name"],
    "slot": ["shelf", "rack"], "box_product": ["box_id"], "box_storage": ["box_id"],
}

# Columns that may hold NULL; every other warehouse column is required.
NULLABLE = {("box", "wearer")}

REQUIRED = {t: [f.name for f in SCHEMAS[t].fields if (t, f.name) not in NULLABLE] for t in WAREHOUSE}

TEXT_LIMITS = {
    "worker": {"name": WORKER_NAME_LEN},
    "box": {"box_id": BOX_ID_LEN, "found_place": TEXT_LEN, "collector": WORKER_NAME_LEN,
            "organizer": WORKER_NAME_LEN, "wearer": WORKER_NAME_LEN},
    "product": {"name": TEXT_LEN, "origin": TEXT_LEN},
    "box_product": {"box_id": BOX_ID_LEN, "product_name": TEXT_LEN},
    "box_storage": {"box_id": BOX_ID_LEN},
}

ROLES = ("O", "R")
COLLECTOR_ROLE, ORGANIZER_ROLE = "R", "O"

# (child table, child columns, parent table, parent columns, on delete)
FOREIGN_KEYS = [
    ("box", ["collector"], "worker", ["name"], "restrict"),
    ("box", ["organizer"], "worker", ["name"], "restrict"),
    ("box", ["wearer"], "worker", ["name"], "set_null"),
    ("box_product", ["box_id"], "box", ["box_id"], "cascade"),
    ("box_product", ["product_name"], "product", ["name"], "restrict"),
    ("box_storage", ["box_id"], "box", ["box_id"], "cascade"),
    ("box_storage", ["shelf", "rack"], "slot", ["shelf", "rack"], "restrict"),
]

UNIQUE = [("box_storage", ["shelf", "rack"])]


def range_rules() -> dict[str, list[tuple[str, Column]]]:
    """Per table, (column, condition that must not be false) of the value checks."""
    def nonneg(c):
        return (c, F.col(c) >= 0)

    return {
        "product": [("intensity", F.col("intensity").between(0, 10))],
        "slot": [nonneg("shelf"), nonneg("rack")],
        "box_storage": [nonneg("shelf"), nonneg("rack")],
        "box": [nonneg("depth"), nonneg("height"), nonneg("width")],
    }


def row_key(table: str) -> Column:
    """A row's key as text: ``shelf:rack`` for slots, the single key column elsewhere."""
    if table == "slot":
        return slot_key(F.col("shelf"), F.col("rack"))
    return F.col(PRIMARY_KEYS[table][0]).cast("string")
