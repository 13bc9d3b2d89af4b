"""Apply the box change feed in time order to the box table.

Each change names a box by its id at that moment, so changes to ``box_id``
are key moves: they are replayed first, in rounds against the set of
current ids (a move onto an id held by another box is refused), and chains
of accepted moves give every original box its final id.  Every other change
is then matched, per id, to the last accepted move at that id before it: the
box it names is the one that move brought there, the starting box when no
move touched the id, and none when the last move left the id.  The valid
change with the greatest ``(changed_at, change_id)`` sets each column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.operators.chains import decide_moves, follow_to_end, predecessors
from boxyard.operators.propagation import rename_column
from boxyard.operators.relational import last_before, latest_per_key
from boxyard.plans.feeds import change_reasons, one_per_change, overlay_latest
from boxyard.session import new_run_folder
from boxyard.sources.schema import BOX_COLUMNS
from boxyard.sources.tables import load

ORDER = ["changed_at", "change_id"]


def _origins(moves: DataFrame) -> DataFrame:
    """(change_id, origin, final): the starting id of each accepted move's chain and its last id."""
    pred = predecessors(moves, [], ORDER, "change_id")
    nxt = pred.where(F.col("pred").isNotNull()).select(F.col("pred").alias("change_id"), F.col("change_id").alias("nxt"))
    ends = follow_to_end(moves.select("change_id").join(nxt, "change_id", "left"), "change_id", "nxt")
    starts = follow_to_end(pred, "change_id", "pred")
    start_key = moves.select(F.col("change_id").alias("start"), F.col("old_key").alias("origin"))
    end_key = moves.select(F.col("change_id").alias("end"), F.col("new_key").alias("final"))
    return (starts.select("change_id", F.col("end").alias("start")).join(start_key, "start")
            .join(ends.select("change_id", "end"), "change_id").join(end_key, "end")
            .select("change_id", "origin", "final"))


def resolve_changes(box: DataFrame, changes: DataFrame, worker: DataFrame, worker_length: bool = False):
    """Decide every change; returns (decisions, id mapping, valid non-id changes with their box).

    ``decisions`` has (change_id, accepted, reason); the mapping has
    (old_key, new_key) from each starting id to its final id; the valid
    changes carry ``origin``, the starting id of the box they apply to.
    """
    boxes = box.select(*BOX_COLUMNS).dropDuplicates(["box_id"])
    c = one_per_change(changes)
    static = (change_reasons(c, boxes, worker, worker_length=worker_length).where(F.col("reason") != "unknown_box")
              .groupBy("change_id").agg(F.min("reason").alias("static_reason")))
    c = c.join(static, "change_id", "left").withColumn("ok", F.col("static_reason").isNull())
    # The judged feed feeds every later step; materialise it once.
    c = c.checkpoint(eager=True)

    moves = c.where(F.col("column_name") == "box_id").select(
        *ORDER, F.col("box_id").alias("old_key"), F.col("new_value").alias("new_key"), "ok")
    present = boxes.select(F.col("box_id").alias("key"))
    decided = decide_moves(moves, present, [], ORDER, "change_id", "ok", self_ok=True)
    moves = moves.join(decided, "change_id")
    won = moves.where("accepted").checkpoint(eager=True)
    origins = _origins(won).checkpoint(eager=True)
    mapping = origins.select(F.col("origin").alias("old_key"), F.col("final").alias("new_key")).distinct()

    # The box each other change names: the last accepted move at its id before it.
    ev = won.join(origins, "change_id")
    leave = ev.select(F.col("old_key").alias("key"), *ORDER, F.lit(0).alias("_k"), F.struct(F.lit(False).alias("here"),
                      F.lit(None).cast("string").alias("origin")).alias("_ev"))
    arrive = ev.select(F.col("new_key").alias("key"), *ORDER, F.lit(1).alias("_k"), F.struct(F.lit(True).alias("here"),
                       F.col("origin")).alias("_ev"))
    others = c.where(F.col("column_name") != "box_id")
    probes = others.select(F.col("box_id").alias("key"), *ORDER, F.lit(2).alias("_k"), F.lit(None).cast("struct<here:boolean,origin:string>").alias("_ev"))
    timeline = leave.unionByName(arrive).unionByName(probes)
    timeline = last_before(timeline, ["key"], [*ORDER, "_k"], "_ev", "_last")
    located = timeline.where(F.col("_ev").isNull()).select("change_id", "key", "_last")
    located = located.join(boxes.select(F.col("box_id").alias("key"), F.lit(True).alias("_initial")), "key", "left")
    origin = F.when(F.col("_last").isNull(), F.when(F.col("_initial"), F.col("key"))) \
        .when(F.col("_last.here"), F.col("_last.origin"))
    located = located.select("change_id", origin.alias("origin"))
    others = others.join(located, "change_id")

    reason_other = F.when(~F.col("ok"), F.col("static_reason")).when(F.col("origin").isNull(), "no_box")
    other_dec = others.select("change_id", reason_other.alias("reason"))
    move_dec = moves.join(c.select("change_id", "static_reason"), "change_id").select(
        "change_id", F.when(~F.col("ok"), F.col("static_reason"))
        .when(~F.col("accepted"), "id_not_free_or_no_box").alias("reason"))
    decisions = other_dec.unionByName(move_dec).withColumn("accepted", F.col("reason").isNull())
    valid = others.where(F.col("ok") & F.col("origin").isNotNull()).select(
        "origin", "column_name", "new_value", *ORDER)
    return boxes, decisions, mapping, valid


def apply_box_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The new box table after the change feed; writes it with a quarantine and the child tables.

    Writes, under a fresh run folder: rejected change ids with a reason;
    box_product and box_storage with box ids carried over; box_storage
    without the rows of boxes whose wearer went from NULL to a worker; and
    the new box table, which is also returned.
    """
    t = load(spark, folder)
    boxes, decisions, mapping, valid = resolve_changes(t.box, t.box_change, t.worker)
    run = new_run_folder(spark, "apply_box_changes")
    decisions.where(~F.col("accepted")).select("change_id", "reason").write.parquet(os.path.join(run, "quarantine"))
    valid.write.parquet(os.path.join(run, "valid_changes"))
    mapping.write.parquet(os.path.join(run, "id_mapping"))
    valid = spark.read.parquet(os.path.join(run, "valid_changes"))
    mapping = spark.read.parquet(os.path.join(run, "id_mapping"))

    latest = latest_per_key(valid.withColumnRenamed("origin", "box_id"), ["box_id", "column_name"], ORDER)
    new_box = rename_column(overlay_latest(boxes, latest), "box_id", mapping)

    wear = valid.where(F.col("column_name") == "wearer").select(F.col("origin").alias("box_id"), *ORDER,
                                                                 F.col("new_value").alias("wearer"))
    start = boxes.select("box_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                         F.lit(None).cast("long").alias("change_id"), "wearer")
    steps = start.unionByName(wear).withColumn("_c", F.coalesce("change_id", F.lit(-1)))
    steps = last_before(steps, ["box_id"], ["changed_at", "_c"], F.struct("wearer"), "_p")
    released = steps.where(F.col("change_id").isNotNull() & F.col("_p.wearer").isNull() & F.col("wearer").isNotNull()) \
        .select("box_id").distinct()
    storage = rename_column(t.box_storage.join(released, "box_id", "left_anti"), "box_id", mapping)
    product = rename_column(t.box_product, "box_id", mapping)
    product.write.parquet(os.path.join(run, "box_product.parquet"))
    storage.write.parquet(os.path.join(run, "box_storage.parquet"))
    new_box.write.parquet(os.path.join(run, "box.parquet"))
    return spark.read.parquet(os.path.join(run, "box.parquet"))


def wearer_conflicts_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes of workers who wear two or more once the wearer and id changes of the feed are applied.

    Inserts test that a worker wears one box, updates don't.  ``boxes_before`` tells how many boxes the same
    worker wore at the start.
    """
    t = load(spark, folder)
    changes = t.box_change.where(F.col("column_name").isin("wearer", "box_id"))
    boxes, _, mapping, valid = resolve_changes(t.box, changes, t.worker, worker_length=True)
    latest = latest_per_key(valid, ["origin"], ORDER).select(F.col("origin").alias("box_id"), F.col("new_value").alias("_new"),
                                                             F.lit(True).alias("_changed"))
    end = boxes.select("box_id", "wearer").join(latest, "box_id", "left").select(
        "box_id", F.when(F.col("_changed"), F.col("_new")).otherwise(F.col("wearer")).alias("wearer")).where("wearer is not null")
    end = rename_column(end, "box_id", mapping).checkpoint()
    several = end.groupBy("wearer").agg(F.count("*").alias("boxes")).where("boxes > 1")
    before = boxes.where("wearer is not null").groupBy("wearer").agg(F.count("*").alias("boxes_before"))
    counts = several.join(before, "wearer", "left").fillna(0, ["boxes_before"])
    return end.join(counts, "wearer").select("wearer", "box_id", "boxes", "boxes_before")
