"""Jobs over the registration and change feeds: arrival order, resends, validity, history.

Feeds arrive out of order and with resent copies.  A registration is one row
per ``seq``; a change is one row per ``change_id`` and is ordered by
``(changed_at, change_id)`` whatever its arrival order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.functions.text import parse_iso_date, parse_plain_int
from boxyard.operators.relational import earliest_per_key, last_before, latest_per_key, min_after
from boxyard.session import new_run_folder
from boxyard.sources.schema import BOX_COLUMNS, BOX_ID_LEN, SCHEMAS, TEXT_LEN, WORKER_NAME_LEN
from boxyard.sources.snapshot import write_and_reload
from boxyard.sources.tables import load

DIMENSIONS = ("depth", "height", "width")
WORKER_COLUMNS = ("collector", "organizer", "wearer")
TYPES = {f.name: f.dataType.simpleString() for f in SCHEMAS["box"].fields}


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations that arrived after a registration with a higher seq, and by how much."""
    first = earliest_per_key(load(spark, folder).box_batch.select("seq", "received_at"), "seq", ["received_at"])
    rows = min_after(first, "seq", "received_at", "_earliest_later")
    late = rows.where(F.col("_earliest_later") < F.col("received_at"))
    lag = F.expr("timestampdiff(MICROSECOND, _earliest_later, received_at)")
    return late.select("seq", "received_at", lag.alias("lag_us"))


def resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Seqs delivered more than once, with first and last arrival and whether the copies agree."""
    b = load(spark, folder).box_batch
    content = F.struct(*[F.col(c) for c in b.columns if c not in ("seq", "received_at")])
    g = b.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_at"),
                             F.max("received_at").alias("last_at"),
                             (F.count_distinct(content) == 1).alias("same_content"))
    return g.where(F.col("copies") > 1)


def one_per_change(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(["change_id"])


def worker_names(worker: DataFrame) -> DataFrame:
    return worker.select("name").where(F.col("name").isNotNull()).distinct()


def change_reasons(changes: DataFrame, box: DataFrame, worker: DataFrame, worker_length: bool = True) -> DataFrame:
    """(change_id, reason) for changes that are invalid on their own, against the original tables.

    With ``worker_length`` a worker value over 15 characters is ``too_long``
    even when such a name exists in the (unclean) worker table.
    """
    ids = box.select(F.col("box_id").alias("_bid")).distinct().withColumn("_known_box", F.lit(True))
    names = worker_names(worker).select(F.col("name").alias("_wname"), F.lit(True).alias("_known_worker"))
    c = changes.join(ids, F.col("box_id") == F.col("_bid"), "left")
    is_worker_col = F.col("column_name").isin(*WORKER_COLUMNS) & F.col("new_value").isNotNull()
    c = c.join(names, is_worker_col & (F.col("new_value") == F.col("_wname")), "left")
    col, val = F.col("column_name"), F.col("new_value")
    reasons = {
        "unknown_column": ~col.isin(*BOX_COLUMNS),
        "unknown_box": F.col("_known_box").isNull(),
        "null_value": val.isNull() & (col != "wearer"),
        "bad_number": col.isin(*DIMENSIONS) & val.isNotNull() & parse_plain_int(val).isNull(),
        "too_long": ((col == "found_place") & (F.char_length(val) > TEXT_LEN))
                    | (F.lit(worker_length) & col.isin(*WORKER_COLUMNS) & (F.char_length(val) > WORKER_NAME_LEN))
                    | ((col == "box_id") & (F.char_length(val) > BOX_ID_LEN)),
        "unknown_worker": is_worker_col & F.col("_known_worker").isNull(),
    }
    hits = F.array_compact(F.array(*[F.when(F.coalesce(e, F.lit(False)), F.lit(n)) for n, e in reasons.items()]))
    return c.select("change_id", F.explode(hits).alias("reason"))


def change_feed_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine change rows invalid on their own, one row per (change_id, reason)."""
    t = load(spark, folder)
    return change_reasons(one_per_change(t.box_change), t.box, t.worker).distinct()


def change_feed_latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """The latest requested value per (box_id, column_name), by (changed_at, change_id)."""
    c = one_per_change(load(spark, folder).box_change)
    return latest_per_key(c, ["box_id", "column_name"], ["changed_at", "change_id"]).select(
        "box_id", "column_name", "new_value", "changed_at", "change_id")


def typed_value(column: str, text: Column) -> Column:
    """Change text converted to the box column's type; NULL if it does not convert."""
    kind = TYPES[column]
    if kind == "int":
        return text.try_cast("int")
    if kind == "date":
        return parse_iso_date(text)
    return text


def overlay_latest(box: DataFrame, latest: DataFrame) -> DataFrame:
    """Boxes with each column replaced by its latest change (NULL values included).

    ``latest`` holds one (box_id, column_name, new_value) row per changed
    column; a fixed-value pivot turns them into one row per box, which is
    then left-joined to the boxes on ``box_id``.
    """
    cols = [c for c in BOX_COLUMNS if c != "box_id"]
    wide = (latest.groupBy("box_id").pivot("column_name", cols)
            .agg(F.first(F.struct(F.lit(True).alias("set"), F.col("new_value").alias("v")))))
    wide = wide.select("box_id", *[F.col(c).alias(f"_c_{c}") for c in cols])
    joined = box.join(wide, "box_id", "left")
    return joined.select("box_id", *[
        F.when(F.col(f"_c_{c}.set"), typed_value(c, F.col(f"_c_{c}.v"))).otherwise(F.col(c)).alias(c)
        for c in cols]).select(*BOX_COLUMNS)


def box_state_as_of_of(box: DataFrame, changes: DataFrame, as_of: str) -> DataFrame:
    boxes = box.select(*BOX_COLUMNS).dropDuplicates(["box_id"])
    c = one_per_change(changes).where(F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    c = c.where(F.col("column_name").isin(*[x for x in BOX_COLUMNS if x != "box_id"]))
    c = c.join(boxes.select("box_id"), "box_id", "left_semi")
    latest = latest_per_key(c.select("box_id", "column_name", "new_value", "changed_at", "change_id"),
                            ["box_id", "column_name"], ["changed_at", "change_id"])
    return overlay_latest(boxes, latest)


DEFAULT_AS_OF = "2017-04-01 00:00:00"


def box_state_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The box table as it stood at ``as_of``: starting rows plus the latest change per column."""
    t = load(spark, folder)
    return box_state_as_of_of(t.box, t.box_change, as_of)


def wearer_events(box: DataFrame, changes: DataFrame) -> DataFrame:
    """(box_id, at, change_id, wearer): the starting wearer (at NULL) and each wearer change."""
    boxes = box.select("box_id", "wearer").dropDuplicates(["box_id"])
    start = boxes.select("box_id", F.lit(None).cast("timestamp_ntz").alias("at"),
                         F.lit(None).cast("long").alias("change_id"), "wearer")
    c = one_per_change(changes).where(F.col("column_name") == "wearer").join(boxes.select("box_id"), "box_id", "left_semi")
    moves = c.select("box_id", F.col("changed_at").alias("at"), "change_id", F.col("new_value").alias("wearer"))
    return start.unionByName(moves)


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _forward(ev: DataFrame) -> DataFrame:
    """Numeric order keys of wearer events: the starting wearer first, then (changed_at, change_id)."""
    start = F.lit(-(1 << 62))
    return (ev.withColumn("_t", F.coalesce(micros_since_epoch(F.col("at")), start))
            .withColumn("_c", F.coalesce(F.col("change_id"), F.lit(-1))))


def box_wearer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals during which each box was worn by each worker (valid_to NULL while open).

    Consecutive events with an unchanged wearer are merged, each kept event
    closes the previous interval, and zero-length intervals are dropped.  The
    previous and next events of a box come from range-partitioned scans, so a
    box with very many changes is spread over many tasks.
    """
    t = load(spark, folder)
    ev = _forward(wearer_events(t.box, t.box_change))
    ev = last_before(ev, ["box_id"], ["_t", "_c"], F.struct("wearer"), "_p")
    kept = ev.where(F.col("_p").isNull() | ~F.col("wearer").eqNullSafe(F.col("_p.wearer"))).drop("_p")
    kept = kept.withColumn("_rt", -F.col("_t")).withColumn("_rc", -F.col("_c"))
    kept = last_before(kept, ["box_id"], ["_rt", "_rc"], F.struct("at"), "_next")
    out = kept.where(F.col("wearer").isNotNull()).select(
        "box_id", "wearer", F.col("at").alias("valid_from"), F.col("_next.at").alias("valid_to"))
    return out.where(~F.col("valid_from").eqNullSafe(F.col("valid_to")) | F.col("valid_from").isNull())


def released_boxes(box: DataFrame, changes: DataFrame) -> DataFrame:
    """Boxes whose wearer goes from NULL to a value at some step of the wearer changes."""
    ev = last_before(_forward(wearer_events(box, changes)), ["box_id"], ["_t", "_c"], F.struct("wearer"), "_p")
    step = F.col("change_id").isNotNull() & F.col("_p.wearer").isNull() & F.col("wearer").isNotNull()
    return ev.where(step).select("box_id").distinct()


def release_slots_on_wear(spark: SparkSession, folder: str) -> DataFrame:
    """Storage rows left after freeing the slot of every box that starts being worn.

    The reduced box_storage table is written under a fresh run folder and returned from there.
    """
    t = load(spark, folder)
    kept = t.box_storage.distinct().join(released_boxes(t.box, t.box_change), "box_id", "left_anti")
    path = os.path.join(new_run_folder(spark, "release_slots_on_wear"), "box_storage.parquet")
    return write_and_reload(spark, kept, path)
