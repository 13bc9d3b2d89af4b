"""Declared schemas of the warehouse tables and feeds.

Every column of the six warehouse tables is required except ``box.wearer``;
Spark does not enforce ``nullable=False`` on parquet, so the validators in
:mod:`boxyard.plans.validation` check it instead.  Feed timestamps are wall
clock values without a zone and are read as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SCHEMAS: dict[str, T.StructType] = {
    "worker": _struct(("name", S, False), ("role", S, False)),
    "box": _struct(
        ("box_id", S, False), ("found_place", S, False), ("found_date", D, False),
        ("depth", I, False), ("height", I, False), ("width", I, False),
        ("collector", S, False), ("organizer", S, False), ("wearer", S, True),
    ),
    "product": _struct(("name", S, False), ("origin", S, False), ("intensity", I, False)),
    "slot": _struct(("shelf", I, False), ("rack", I, False)),
    "box_product": _struct(("box_id", S, False), ("product_name", S, False)),
    "box_storage": _struct(("box_id", S, False), ("shelf", I, False), ("rack", I, False)),
    "box_batch": _struct(
        ("seq", L, False), ("box_id", S, False), ("found_place", S, False),
        ("found_date", S, False), ("depth", I, False), ("height", I, False),
        ("width", I, False), ("collector", S, False), ("organizer", S, False),
        ("wearer", S, True), ("received_at", TS, False),
    ),
    "box_change": _struct(
        ("change_id", L, False), ("changed_at", TS, False), ("box_id", S, False),
        ("column_name", S, False), ("new_value", S, True),
    ),
    "rename_request": _struct(
        ("request_id", L, False), ("requested_at", TS, False), ("target", S, False),
        ("old_key", S, False), ("new_key", S, False),
    ),
    "removal_request": _struct(
        ("request_id", L, False), ("requested_at", TS, False), ("target", S, False),
        ("key", S, False),
    ),
    "insert_row": _struct(("row_id", L, False), ("statement_id", L, False), ("table_name", S, False),
                          ("cells", T.ArrayType(S), False)),
    "update_row": _struct(("update_id", L, False), ("requested_at", TS, False), ("table_name", S, False), ("row_key", S, False),
                          ("sets", T.ArrayType(T.StructType([T.StructField("column_name", S), T.StructField("new_value", S)])), False)),
    "past_box": _struct(
        ("past_id", L, False), ("found_place", S, True), ("found_date", D, False), ("depth", I, False), ("height", I, False),
        ("width", I, False), ("collector", S, False), ("organizer", S, False), ("worn", T.BooleanType(), True),
    ),
}

# The six tables of the warehouse proper, parents first.
WAREHOUSE = ("worker", "box", "product", "slot", "box_product", "box_storage")
# The warehouse tables followed by the four feeds.
ALL_TABLES = WAREHOUSE + ("box_batch", "box_change", "rename_request", "removal_request")

BOX_COLUMNS = [f.name for f in SCHEMAS["box"].fields]

# Declared text limits, in characters.
BOX_ID_LEN, WORKER_NAME_LEN, TEXT_LEN = 6, 15, 30


def nullable_schema(name: str) -> T.StructType:
    """The declared schema with every field nullable, as Spark reads it from files."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in SCHEMAS[name].fields])
