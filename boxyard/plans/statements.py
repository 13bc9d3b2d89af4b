"""Multi-row insert statements into any warehouse table, applied in order, each whole or not at all."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxyard.functions.text import parse_iso_date, parse_plain_int, slot_key
from boxyard.operators.statements import ACCEPTED, settle_statements, statement_tokens
from boxyard.plans.reports import capacity_counts
from boxyard.plans.warehouse import COLLECTOR_ROLE, NULLABLE, ORGANIZER_ROLE, ROLES, TEXT_LIMITS
from boxyard.session import new_run_folder
from boxyard.sources.schema import SCHEMAS, WAREHOUSE
from boxyard.sources.snapshot import write_and_reload
from boxyard.sources.tables import load, table_path

BAD_ROW = "bad_row"
ROLE_TOKENS = {role: f"worker {role}" for role in ROLES}


def _token(kind: str, key: Column) -> Column:
    return F.concat(F.lit(f"{kind}:"), key)


def brought_tokens(table: str, col: Callable[[str], Column]) -> list[Column]:
    """The unique values that a row of a table takes, and the roles that it gives; NULL where it has none."""
    if table == "worker":
        return [_token("worker", col("name")), *[F.when(col("role") == r, _token(k, col("name"))) for r, k in ROLE_TOKENS.items()]]
    if table == "box":
        return [_token("box", col("box_id")), _token("wearer", col("wearer"))]
    if table == "product":
        return [_token("product", col("name"))]
    if table == "slot":
        return [_token("slot", slot_key(col("shelf"), col("rack")))]
    if table == "box_product":
        return [_token("box_product", col("box_id"))]
    return [_token("box_storage", col("box_id")), _token("used slot", slot_key(col("shelf"), col("rack")))]


def needed_tokens(table: str, col: Callable[[str], Column]) -> list[Column]:
    """The parents that a row of a table refers to, with the role that the reference asks for."""
    if table == "box":
        return [_token(ROLE_TOKENS[COLLECTOR_ROLE], col("collector")), _token(ROLE_TOKENS[ORGANIZER_ROLE], col("organizer")),
                _token("worker", col("wearer"))]
    if table == "box_product":
        return [_token("box", col("box_id")), _token("product", col("product_name"))]
    if table == "box_storage":
        return [_token("box", col("box_id")), _token("slot", slot_key(col("shelf"), col("rack")))]
    return []


def typed_cell(table: str, position: int) -> Column:
    """The value of a cell of an inserted row, see :func:`typed_value`."""
    return typed_value(table, position, F.get("cells", F.lit(position)))


def typed_value(table: str, position: int, cell: Column) -> Column:
    """Text as a value of a column's type, NULL if it isn't one or breaks the column's own rules."""
    field = SCHEMAS[table].fields[position]
    if isinstance(field.dataType, T.IntegerType):
        value = parse_plain_int(cell)
        return F.when(value <= 10, value) if field.name == "intensity" else value
    if isinstance(field.dataType, T.DateType):
        return parse_iso_date(cell)
    if field.name == "role":
        return F.when(cell.isin(*ROLES), cell)
    return F.when(F.char_length(cell) <= TEXT_LIMITS[table][field.name], cell)


def _row_is_good(table: str) -> Column:
    fields = SCHEMAS[table].fields
    good = F.size("cells") == len(fields)
    for i, f in enumerate(fields):
        optional = F.get("cells", F.lit(i)).isNull() if (table, f.name) in NULLABLE else F.lit(False)
        good = good & (typed_cell(table, i).isNotNull() | optional)
    return good


def _per_table(value: Callable[[str], Column]) -> Column:
    """One expression for rows of all tables, so that the statements are scanned once."""
    return reduce(lambda chain, t: chain.when(F.col("table_name") == t, value(t)), WAREHOUSE, F.when(F.lit(False), None))


def _cells_of(table: str) -> Callable[[str], Column]:
    names = SCHEMAS[table].fieldNames()
    return lambda name: typed_cell(table, names.index(name))


def _loads(rows: DataFrame) -> DataFrame:
    """Per statement: its rows, whether all are good, the boxes it adds over new capacity, and its peak of them."""
    step = F.when(F.col("table_name") == "box", 1).when(F.col("table_name").isin("worker", "box_storage"), -1).otherwise(0)
    earlier = Window.partitionBy("statement_id").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(step).over(earlier), F.lit(0))
    return (rows.withColumn("within", F.when(F.col("table_name") == "box", within)).groupBy("statement_id")
            .agg(F.count("*").alias("rows"), F.min("good").alias("good"), F.sum(step).alias("load"), F.max("within").alias("peak")))


def decide_inserts(rows: DataFrame, tables) -> DataFrame:
    """(statement_id, state, rows) of insert statements run in (statement_id, row_id) order against ``tables``.

    ``rows`` holds each row once.  ``state`` is ``accepted``, or ``bad_row`` (a table, cell count or value that
    can't be), ``taken``, ``no_parent`` or ``no_room``.
    """
    rows = rows.withColumn("good", F.coalesce(_per_table(_row_is_good), F.lit(False))).checkpoint(eager=True)
    loads = _loads(rows).checkpoint(eager=True)
    good = rows.join(loads.where("good").select("statement_id"), "statement_id", "left_semi")
    sides = [good.select("statement_id", "row_id", F.explode(_per_table(lambda t: F.array_compact(
        F.array(*side(t, _cells_of(t))).cast("array<string>")))).alias("token"), F.lit(brings).alias("brings"))
        for side, brings in ((brought_tokens, True), (needed_tokens, False))]
    present = reduce(DataFrame.unionByName, [
        tables[t].select(F.explode(F.array_compact(F.array(*brought_tokens(t, F.col)))).alias("token")) for t in WAREHOUSE])
    room = capacity_counts(tables["worker"], tables["box"], tables["box_storage"]).first()["headroom"]
    state = F.when(~F.col("good"), F.lit(BAD_ROW))
    settled = settle_statements(loads.select("statement_id", state.alias("state"), "load", "peak"),
                                statement_tokens(sides[0].unionByName(sides[1]), present), room)
    return settled.join(loads.select("statement_id", "rows"), "statement_id")


def insert_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Run the insert statements in order; report per statement whether it was accepted and the rows it inserted.

    Writes the six tables with the accepted rows appended, and the refused statements with their reason to a
    quarantine, all under a fresh run folder.
    """
    t = load(spark, folder)
    run = new_run_folder(spark, "insert_statements")
    rows = write_and_reload(spark, t.insert_row.dropDuplicates(["row_id"]), os.path.join(run, "rows"))
    decided = write_and_reload(spark, decide_inserts(rows, t), os.path.join(run, "decisions"))
    done = F.col("state") == ACCEPTED
    accepted = rows.join(decided.where(done), "statement_id", "left_semi")
    for name in WAREHOUSE:
        cells = [typed_cell(name, i).alias(f.name) for i, f in enumerate(SCHEMAS[name].fields)]
        new = accepted.where(F.col("table_name") == name).select(*cells)
        t[name].unionByName(new).write.parquet(table_path(run, name))
    decided.where(~done).select("statement_id", F.col("state").alias("reason")).write.parquet(os.path.join(run, "quarantine"))
    return decided.select("statement_id", done.alias("accepted"), F.when(done, F.col("rows")).otherwise(0).cast("bigint").alias("rows"))
