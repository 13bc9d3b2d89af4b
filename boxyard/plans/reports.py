"""Warehouse reports: rankings, ties, non-participation and unassigned items.

Each job takes ``(spark, folder)``, reads the tables of that folder under the
declared schema and returns a DataFrame.  The ``*_of`` functions hold the plan
itself and take DataFrames, so they work on any snapshot.

Duplicate rows: box rows equal in ``box_id`` are whole copies, so the distinct
boxes are ``dropDuplicates(["box_id"])`` over just the columns a report needs.
That keeps the scan narrow and leaves the boxes hash-partitioned by
``box_id`` for the joins that follow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxyard.functions.text import fold_case_accents, normalize_place
from boxyard.operators.relational import (
    most_frequent, not_in, top_k_by_mean, unpivot_roles, with_global_index,
)
from boxyard.session import new_run_folder
from boxyard.sources.snapshot import write_and_reload
from boxyard.sources.tables import load


def distinct_boxes(box: DataFrame, *cols: str) -> DataFrame:
    """Distinct box rows projected to ``box_id`` and ``cols``."""
    return box.select("box_id", *cols).dropDuplicates(["box_id"])


def box_intensities(box: DataFrame, box_product: DataFrame, product: DataFrame, role: str) -> DataFrame:
    """(box_id, product_name, role, intensity) for boxes whose cheese is in the catalog.

    The catalog side is small and is broadcast by adaptive execution once its
    measured size is under the threshold; otherwise it is a shuffle join, and
    the hot cheese is split by skew-join handling.  Catalog names are unique,
    so the catalog needs no deduplication.  The cheese rows are partitioned
    by ``box_id`` once, which serves both their deduplication and the join
    with the boxes.
    """
    bp = box_product.select("box_id", "product_name").repartition("box_id").distinct()
    cat = product.select(F.col("name").alias("product_name"), "intensity")
    return bp.join(cat, "product_name").join(distinct_boxes(box, role), "box_id")


# --- the seven reports of the warehouse ---------------------------------------

def top_by_intensity_of(box, box_product, product, role: str, threshold: float = 5, k: int = 3) -> DataFrame:
    rows = box_intensities(box, box_product, product, role)
    return top_k_by_mean(rows, role, "intensity", threshold, k)


def top_collectors_by_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """The three collectors whose boxes held the strongest cheese on average (mean above 5).

    The report is written under a fresh run folder and returned from there.
    """
    t = load(spark, folder)
    report = top_by_intensity_of(t.box, t.box_product, t.product, "collector")
    return write_and_reload(spark, report, os.path.join(new_run_folder(spark, "top_collectors_by_intensity"), "report"))


def top_organizers_by_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """The three organizers whose boxes held the strongest cheese on average (mean above 5).

    The report is written under a fresh run folder and returned from there.
    """
    t = load(spark, folder)
    report = top_by_intensity_of(t.box, t.box_product, t.product, "organizer")
    return write_and_reload(spark, report, os.path.join(new_run_folder(spark, "top_organizers_by_intensity"), "report"))


def busiest_of(box: DataFrame, role: str) -> DataFrame:
    return most_frequent(distinct_boxes(box, role), role, "name", "box_count")


def busiest_organizers(spark: SparkSession, folder: str) -> DataFrame:
    """Organizers who recorded the most boxes, every tie kept."""
    return busiest_of(load(spark, folder).box, "organizer")


def busiest_collectors(spark: SparkSession, folder: str) -> DataFrame:
    """Collectors who found the most boxes, every tie kept."""
    return busiest_of(load(spark, folder).box, "collector")


def most_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cheeses named on the most boxes, every tie kept."""
    bp = load(spark, folder).box_product.distinct()
    return most_frequent(bp, "product_name", "name", "occurrences")


def role_names(box: DataFrame, roles=("collector", "organizer")) -> DataFrame:
    """Distinct non-null names appearing in any of the role columns.

    Partial aggregation collapses the hot collector's rows map-side, so the
    shuffle carries one row per name and partition.
    """
    return unpivot_roles(box, [], list(roles), value_name="name").select("name").distinct()


def idle_dressed_workers_of(worker: DataFrame, box: DataFrame) -> DataFrame:
    names = worker.select("name").where(F.col("name").isNotNull()).distinct()
    wearers = box.select(F.col("wearer").alias("name")).where(F.col("name").isNotNull()).distinct()
    return names.join(wearers, "name", "left_semi").join(role_names(box), "name", "left_anti")


def idle_dressed_workers(spark: SparkSession, folder: str) -> DataFrame:
    """Workers who wear a box but have neither collected nor organized any box."""
    t = load(spark, folder)
    return idle_dressed_workers_of(t.worker, t.box)


def unplaced_boxes_of(box: DataFrame, box_storage: DataFrame) -> DataFrame:
    unworn = box.where(F.col("wearer").isNull()).select("box_id").distinct()
    return unworn.join(box_storage.select("box_id"), "box_id", "left_anti")


def unplaced_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes that are neither worn nor stored."""
    t = load(spark, folder)
    return unplaced_boxes_of(t.box, t.box_storage)


# --- capacity and placement audits --------------------------------------------

def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def capacity_counts(worker: DataFrame, box: DataFrame, box_storage: DataFrame) -> DataFrame:
    """One row: workers, stored, boxes and headroom = workers + stored - boxes."""
    one = row_count(worker, "workers").crossJoin(row_count(box_storage, "stored")).crossJoin(row_count(box, "boxes"))
    return one.withColumn("headroom", F.col("workers") + F.col("stored") - F.col("boxes"))


def capacity_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """How many more boxes the capacity rule admits, and whether boxes < workers + stored."""
    t = load(spark, folder)
    c = capacity_counts(t.worker, t.box, t.box_storage)
    return c.withColumn("strict_ok", F.col("boxes") < F.col("workers") + F.col("stored"))


def placement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row: how many boxes are neither worn nor stored, and whether that is zero."""
    t = load(spark, folder)
    n = unplaced_boxes_of(t.box, t.box_storage).agg(F.count(F.lit(1)).alias("unplaced"))
    return n.withColumn("all_placed", F.col("unplaced") == 0)


def worn_and_stored_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes that are both worn and stored, breaking the worn-or-stored design."""
    t = load(spark, folder)
    worn = t.box.where(F.col("wearer").isNotNull()).select("box_id", "wearer")
    return worn.join(t.box_storage.select("box_id", "shelf", "rack"), "box_id").distinct()


def placement_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of finding: boxes worn only, stored only, both, or neither."""
    t = load(spark, folder)
    boxes = distinct_boxes(t.box, "found_date", "wearer")
    stored = t.box_storage.select("box_id").distinct().withColumn("stored", F.lit(True))
    rows = boxes.join(stored, "box_id", "left")
    worn = F.col("wearer").isNotNull()
    st = F.coalesce(F.col("stored"), F.lit(False))

    def n(cond):
        return F.count(F.when(cond, 1))

    return (rows.groupBy(F.trunc("found_date", "month").cast("date").alias("month"))
            .agg(n(worn & ~st).alias("worn_only"), n(~worn & st).alias("stored_only"),
                 n(worn & st).alias("both"), n(~worn & ~st).alias("neither")))


# --- participation --------------------------------------------------------------

def inactive_workers(spark: SparkSession, folder: str) -> DataFrame:
    """Workers who collect, organize and wear no box at all."""
    t = load(spark, folder)
    names = t.worker.select("name").where(F.col("name").isNotNull()).distinct()
    return names.join(role_names(t.box, ("collector", "organizer", "wearer")), "name", "left_anti")


def workers_not_wearing_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Workers whose name is NOT IN the list of wearers, with three-valued logic."""
    t = load(spark, folder)
    names = t.worker.select("name").distinct()
    return not_in(names, "name", t.box.select("wearer"), "wearer")


def worker_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per worker: boxes collected, organized and worn, and mean intensity of collected boxes."""
    t = load(spark, folder)
    workers = (t.worker.where(F.col("name").isNotNull()).groupBy("name")
               .agg(F.min("role").alias("role")))
    roles = unpivot_roles(distinct_boxes(t.box, "collector", "organizer", "wearer"), ["box_id"],
                          ["collector", "organizer", "wearer"], value_name="name")
    counts = roles.groupBy("name").agg(
        F.count(F.when(F.col("column_name") == "collector", 1)).alias("collected"),
        F.count(F.when(F.col("column_name") == "organizer", 1)).alias("organized"),
        F.count(F.when(F.col("column_name") == "wearer", 1)).alias("worn"))
    means = (box_intensities(t.box, t.box_product, t.product, "collector")
             .groupBy(F.col("collector").alias("name"))
             .agg(F.avg("intensity").alias("mean_intensity")))
    out = workers.join(counts, "name", "left").join(means, "name", "left")
    return out.select("name", "role",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("collected", "organized", "worn")],
                      "mean_intensity")


# --- products -------------------------------------------------------------------

def unused_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog cheeses that no box ever held."""
    t = load(spark, folder)
    used = t.box_product.select(F.col("product_name").alias("name"))
    return t.product.select("name", "origin", "intensity").join(used, "name", "left_anti")


def product_origin_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin: catalog cheeses, boxes that held one, mean intensity and unused cheeses.

    The cheese rows are read once: joined to the catalog (names are unique
    there), they give both the boxes per origin and the cheeses in use.
    """
    t = load(spark, folder)
    cat = t.product.select("name", "origin", "intensity")
    per_origin = cat.groupBy("origin").agg(F.count("name").alias("cheeses"), F.avg("intensity").alias("mean_intensity"))
    held = (t.box_product.select("box_id", F.col("product_name").alias("name"))
            .join(cat.select("name", "origin"), "name")
            .groupBy("origin").agg(F.countDistinct("box_id").alias("boxes"), F.countDistinct("name").alias("_used")))
    out = per_origin.join(held, "origin", "left")
    return out.select("origin", "cheeses", F.coalesce("boxes", F.lit(0)).alias("boxes"), "mean_intensity",
                      (F.col("cheeses") - F.coalesce("_used", F.lit(0))).alias("unused"))


def intensity_histogram_by_collector(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector and intensity, how many of their boxes held such a cheese."""
    t = load(spark, folder)
    rows = box_intensities(t.box, t.box_product, t.product, "collector")
    return rows.groupBy("collector", "intensity").agg(F.count(F.lit(1)).alias("boxes"))


# --- storage --------------------------------------------------------------------

def rack_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per rack: slots, slots holding a box, and the share occupied."""
    t = load(spark, folder)
    slots = t.slot.select("shelf", "rack").distinct()
    held = t.box_storage.select("shelf", "rack").distinct().withColumn("held", F.lit(1))
    per_rack = (slots.join(held, ["shelf", "rack"], "left").groupBy("rack")
                .agg(F.count(F.lit(1)).alias("slots"), F.count("held").alias("occupied")))
    return per_rack.withColumn("occupancy", F.col("occupied") / F.col("slots"))


def free_slot_assignment_of(box: DataFrame, box_storage: DataFrame, slot: DataFrame) -> DataFrame:
    """Pair the i-th unplaced box (by box_id) with the i-th free slot (by rack, shelf).

    Both sides are numbered with a range-partitioned global index and then
    equi-joined on the number, so no step holds all boxes or slots in one task.
    """
    boxes = with_global_index(unplaced_boxes_of(box, box_storage), ["box_id"], "i")
    free = (slot.where((F.col("shelf") >= 0) & (F.col("rack") >= 0)).select("shelf", "rack").distinct()
            .join(box_storage.select("shelf", "rack"), ["shelf", "rack"], "left_anti"))
    free = with_global_index(free, ["rack", "shelf"], "i")
    return boxes.join(free, "i").select("box_id", "shelf", "rack")


def free_slot_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """A shelving plan: each unplaced box paired with a free slot, in a fixed order.

    The plan is written, and box_storage with the plan's rows appended is
    written beside it, under a fresh run folder.
    """
    t = load(spark, folder)
    run = new_run_folder(spark, "free_slot_assignment")
    plan = write_and_reload(spark, free_slot_assignment_of(t.box, t.box_storage, t.slot), os.path.join(run, "plan"))
    t.box_storage.unionByName(plan).write.parquet(os.path.join(run, "box_storage.parquet"))
    return plan


# --- collectors, organizers and places ------------------------------------------

def daily_intake_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes found per day and place, places compared trimmed, squeezed and lower-cased."""
    boxes = distinct_boxes(load(spark, folder).box, "found_date", "found_place")
    boxes = boxes.where(F.col("found_place").isNotNull())
    return (boxes.groupBy("found_date", normalize_place(F.col("found_place")).alias("place"))
            .agg(F.count(F.lit(1)).alias("boxes")))


def collector_organizer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For each collector, the organizers who most often recorded their boxes, ties kept.

    The per-collector maximum is a grouped aggregate joined back, not a window,
    so the hot collector's pairs never have to sit in one window partition.
    """
    boxes = distinct_boxes(load(spark, folder).box, "collector", "organizer")
    pairs = boxes.groupBy("collector", "organizer").agg(F.count(F.lit(1)).alias("boxes"))
    best = pairs.groupBy("collector").agg(F.max("boxes").alias("boxes"))
    return pairs.join(best, ["collector", "boxes"]).select("collector", "organizer", "boxes")


def monthly_collector_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Collectors ranked within each month by boxes found (dense rank, 1 = most).

    The rank is computed over the distinct count values of a month, which are
    few, and joined back; the window never holds a month's collectors.
    """
    boxes = distinct_boxes(load(spark, folder).box, "found_date", "collector")
    counts = (boxes.groupBy(F.trunc("found_date", "month").cast("date").alias("month"), "collector")
              .agg(F.count(F.lit(1)).alias("boxes")))
    levels = counts.select("month", "boxes").distinct()
    levels = levels.withColumn("rank", F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("boxes").desc())))
    return counts.join(levels, ["month", "boxes"]).select("month", "collector", "boxes", F.col("rank").cast("int"))


def box_volume_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact p50, p90 and p99 of box volume per organizer (smallest v with share <= v at least p).

    Volumes are first counted per (organizer, volume), so the running sum runs
    over distinct volumes of an organizer, not over its boxes; the share test
    is done in integers (100 * running >= p * boxes) to stay exact.
    """
    boxes = distinct_boxes(load(spark, folder).box, "organizer", "depth", "height", "width")
    boxes = boxes.where((F.col("depth") >= 0) & (F.col("height") >= 0) & (F.col("width") >= 0))
    vol = F.col("depth").cast("long") * F.col("height").cast("long") * F.col("width").cast("long")
    per = boxes.groupBy("organizer", vol.alias("volume")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("organizer").orderBy("volume").rowsBetween(Window.unboundedPreceding, 0)
    run = per.withColumn("run", F.sum("n").over(w)).withColumn("boxes", F.sum("n").over(Window.partitionBy("organizer")))

    def pct(p):
        return F.min(F.when(F.col("run") * 100 >= F.col("boxes") * p, F.col("volume"))).alias(f"p{p}")

    return run.groupBy("organizer").agg(F.first("boxes").alias("boxes"), pct(50), pct(90), pct(99))


def busiest_collectors_collated(spark: SparkSession, folder: str) -> DataFrame:
    """Collectors who found the most boxes, names compared ignoring case and accents."""
    boxes = distinct_boxes(load(spark, folder).box, "collector")
    return most_frequent(boxes, fold_case_accents(F.col("collector")), "name", "box_count")


def collation_name_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Worker names that differ in bytes but are equal ignoring case and accents."""
    names = load(spark, folder).worker.select("name").where(F.col("name").isNotNull()).distinct()
    names = names.withColumn("folded", fold_case_accents(F.col("name")))
    shared = names.groupBy("folded").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
    return names.join(shared, "folded").select("name", "folded", "variants")


def table_row_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: raw rows and distinct whole rows (NULLs equal), from one grouping each."""
    parts = []
    for name, df in tables.items():
        g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(g.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                           F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct rows of every warehouse table and feed."""
    from boxyard.sources.schema import ALL_TABLES
    t = load(spark, folder)
    return table_row_counts_of({n: t[n] for n in ALL_TABLES})


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct rows and the number of repeated rows."""
    return table_row_counts(spark, folder).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))




# --- further reports ---------------------------------------------------------------

def worker_role_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Worker names listed with more than one role, which makes every role rule on them ambiguous.

    One row per name: its distinct non-null roles joined by ',' in order, and
    how many rows hold the name.  The role set per name is bounded by the
    roles in use, so collecting it is safe.
    """
    w = load(spark, folder).worker.where(F.col("name").isNotNull())
    g = w.groupBy("name").agg(F.array_join(F.array_sort(F.collect_set("role")), ",").alias("roles"),
                              F.count_distinct("role").alias("_n"), F.count(F.lit(1)).alias("rows"))
    return g.where(F.col("_n") > 1).select("name", "roles", "rows")


def cheese_intensity_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised place: boxes whose cheese is in the catalog, their mean and strongest intensity."""
    t = load(spark, folder)
    rows = box_intensities(t.box, t.box_product, t.product, "found_place").where(F.col("found_place").isNotNull())
    return (rows.groupBy(normalize_place(F.col("found_place")).alias("place"))
            .agg(F.count_distinct("box_id").alias("boxes"), F.avg("intensity").alias("mean_intensity"),
                 F.max("intensity").alias("max_intensity")))
