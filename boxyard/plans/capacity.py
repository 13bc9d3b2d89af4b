"""How registrations and changes use up the warehouse's room over time.

Room only shrinks: each admitted box takes one place, and so does each storage row that a newly worn box gives
up.  Places therefore go to events in order of time, and an event's position alone tells whether room was left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxyard.operators.admission import admit_in_order, first_n
from boxyard.operators.relational import with_global_index
from boxyard.plans.feeds import one_per_change
from boxyard.plans.intake import as_box_rows, broken_row_rules, one_per_seq
from boxyard.plans.reports import capacity_counts
from boxyard.session import new_run_folder
from boxyard.sources.snapshot import write_and_reload
from boxyard.sources.tables import load


def first_worn(box: DataFrame, changes: DataFrame) -> DataFrame:
    """(box_id, at): when each box first went from no wearer to some wearer, as (changed_at, change_id)."""
    boxes = box.groupBy("box_id").agg(F.max("wearer").isNotNull().alias("worn"))
    order = F.struct("changed_at", "change_id")
    wear = one_per_change(changes).where("column_name = 'wearer'").select("box_id", "new_value", order.alias("at"))
    free = wear.groupBy("box_id").agg(F.min(F.when(F.col("new_value").isNull(), F.col("at"))).alias("freed"))
    free = free.join(boxes, "box_id").select("box_id", "worn", "freed")
    taken = wear.where("new_value is not null").join(free, "box_id").where("not worn or at > freed")
    return taken.groupBy("box_id").agg(F.min("at").alias("at"))


def capacity_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the boxes admitted and refused for want of room, the storage rows released, and the room left.

    ``broken`` marks days that end with less than no room, which only changes to wearers can bring about.
    """
    t = load(spark, folder)
    released = t.box_storage.select("box_id").join(first_worn(t.box, t.box_change), "box_id").select(
        F.col("at.changed_at").alias("time"), F.lit(0).alias("kind"), F.col("at.change_id").alias("id"))
    arrived = t.box_batch.groupBy("seq").agg(F.min("received_at").alias("time")).select(
        "time", F.lit(1).alias("kind"), F.col("seq").alias("id"))
    room = capacity_counts(t.worker, t.box, t.box_storage).select("headroom")
    events = with_global_index(released.unionByName(arrived), ["time", "kind", "id"], "position")
    events = events.crossJoin(F.broadcast(room))
    fits = F.col("position") <= F.col("headroom")
    days = events.groupBy(F.to_date("time").alias("day"), F.col("headroom").alias("room")).agg(
        F.count_if((F.col("kind") == 1) & fits).alias("admitted"),
        F.count_if((F.col("kind") == 1) & ~fits).alias("refused"),
        F.count_if(F.col("kind") == 0).alias("released"))
    # One row per calendar day, so a single task can add them up.
    used = F.sum(F.col("admitted") + F.col("released")).over(Window.orderBy("day"))
    left = F.col("room") - used
    return days.select("day", "admitted", "refused", "released", left.alias("headroom"), (left < 0).alias("broken"))


def admission_with_shelving(spark: SparkSession, folder: str) -> DataFrame:
    """Admit registrations in ``seq`` order and give each admitted unworn box the next free slot.

    A shelved box brings its own storage row, so it leaves the room as it was; a worn box takes one place.
    Rows are first decided as if slots never ran out.  After the row that would take one slot too many, unworn
    boxes are refused, and the worn ones are decided again without them.  Writes box and box_storage with the
    new rows, and a quarantine of the refused seqs.
    """
    t = load(spark, folder)
    run = new_run_folder(spark, "admission_with_shelving")
    batch = one_per_seq(t.box_batch)
    worn = t.box.select("wearer").dropna().distinct()
    rows = broken_row_rules(batch, t.worker).where(F.size("rules") == 0).select("seq", "box_id", "wearer")
    rows = rows.join(t.box.select("box_id").distinct(), "box_id", "left_anti").join(worn, "wearer", "left_anti")
    rows = write_and_reload(spark, rows.select("seq", "box_id", "wearer"), os.path.join(run, "candidates"))

    free = t.slot.where("shelf >= 0 and rack >= 0").distinct().join(t.box_storage, ["shelf", "rack"], "left_anti")
    free = write_and_reload(spark, with_global_index(free.select("shelf", "rack"), ["rack", "shelf"], "position"),
                            os.path.join(run, "free_slots"))
    slots = free.agg(F.count("*").alias("slots"))
    admitted = rows.join(admit_in_order(rows, "seq", ["box_id", "wearer"]), "seq")
    admitted = write_and_reload(spark, admitted, os.path.join(run, "before_slots"))
    unshelved = first_n(admitted.where("wearer is null"), "seq", slots, "slots").where("not within")
    full_from = unshelved.agg(F.min("seq")).first()[0]
    if full_from is not None:
        early = admitted.where(F.col("seq") < full_from)
        late = rows.where((F.col("seq") > full_from) & F.col("wearer").isNotNull())
        late = late.join(early.select("box_id"), "box_id", "left_anti").join(early.select("wearer").dropna(), "wearer", "left_anti")
        late = late.select(*rows.columns)
        admitted = early.unionByName(late.join(admit_in_order(late, "seq", ["box_id", "wearer"]), "seq").select(*rows.columns))

    # Room runs out with the worn box that takes the last place; from then on every row is refused.
    room = capacity_counts(t.worker, t.box, t.box_storage).first()["headroom"]
    admitted = write_and_reload(spark, admitted, os.path.join(run, "with_slots"))
    if room <= 0:
        admitted = admitted.limit(0)
    else:
        last = with_global_index(admitted.where("wearer is not null").select("seq"), ["seq"], "n").where(F.col("n") == room).first()
        admitted = admitted.where(F.col("seq") <= last.seq) if last else admitted
    shelved = with_global_index(admitted.where("wearer is null"), ["seq"], "position").join(free, "position")
    out = (batch.select("seq").join(admitted.select("seq", F.lit(True).alias("admitted")), "seq", "left")
           .join(shelved.select("seq", "shelf", "rack"), "seq", "left")
           .select("seq", F.coalesce("admitted", F.lit(False)).alias("admitted"), "shelf", "rack"))
    out = write_and_reload(spark, out, os.path.join(run, "decisions"))
    new = batch.join(out.where("admitted").select("seq", "shelf", "rack"), "seq")
    t.box.unionByName(as_box_rows(new)).write.parquet(os.path.join(run, "tables", "box.parquet"))
    t.box_storage.unionByName(new.where("shelf is not null").select("box_id", "shelf", "rack")).write.parquet(
        os.path.join(run, "tables", "box_storage.parquet"))
    out.where("not admitted").select("seq").write.parquet(os.path.join(run, "quarantine"))
    return out
