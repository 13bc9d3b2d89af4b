"""Box registration batches: row rules, cross-row guards, all-or-nothing and ordered insert.

A batch row is one registration in intended insert order ``seq``.  Re-sent
copies of a seq are one row (the earliest received).  Row rules look at a
row and the worker table only; cross-row rules look at the box table and at
earlier batch rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.functions.text import parse_iso_date
from boxyard.operators.admission import admit_in_order, first_n
from boxyard.operators.relational import earliest_per_key
from boxyard.plans.reports import capacity_counts
from boxyard.plans.warehouse import COLLECTOR_ROLE, ORGANIZER_ROLE
from boxyard.session import new_run_folder
from boxyard.sources.schema import BOX_COLUMNS, BOX_ID_LEN, TEXT_LEN, WORKER_NAME_LEN
from boxyard.sources.tables import load

REQUIRED_BATCH = ["seq", "box_id", "found_place", "found_date", "depth", "height", "width",
                  "collector", "organizer", "received_at"]
DIMENSIONS = ["depth", "height", "width"]
WORKER_COLS = ["collector", "organizer", "wearer"]
ROW_RULES = ["not_null", "too_long", "bad_date", "negative", "unknown_worker", "role"]


def one_per_seq(batch: DataFrame) -> DataFrame:
    """Re-sent copies collapsed: per seq, the copy received first."""
    return earliest_per_key(batch, "seq", ["received_at"])


def worker_facts(worker: DataFrame) -> DataFrame:
    """One row per worker name: whether some row of it has role R, and role O."""
    return (worker.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.max(F.col("role") == COLLECTOR_ROLE).alias("has_r"),
                 F.max(F.col("role") == ORGANIZER_ROLE).alias("has_o")))


def with_worker_facts(batch: DataFrame, worker: DataFrame) -> DataFrame:
    """Add known_*, and has_r / has_o for collector and organizer, by three equi-joins on name.

    Rows without a name (most have no wearer) join on a key of their own that no worker has, so that they
    don't meet in one task.  The facts are merged, not broadcast: there are as many as workers, and streams ask for
    them with each micro-batch.
    """
    facts = worker_facts(worker)
    out = batch
    nobody = F.concat(F.lit("\0"), F.xxhash64(*batch.columns).cast("string"))
    for c in WORKER_COLS:
        f = facts.select(F.col("name").alias("_name"), F.lit(True).alias(f"known_{c}"),
                         F.col("has_r").alias(f"{c}_has_r"), F.col("has_o").alias(f"{c}_has_o"))
        out = out.withColumn("_name", F.coalesce(c, nobody)).join(f.hint("merge"), "_name", "left").drop("_name")
    return out


def _any(conds):
    return reduce(lambda a, b: a | b, conds)


def row_rule_conditions(known: bool = True) -> dict[str, Column]:
    """Rule name to the condition that breaks it, over a batch row with worker facts."""
    def k(c):
        return F.coalesce(F.col(f"known_{c}"), F.lit(False))

    parsed = parse_iso_date(F.col("found_date"))
    return {
        "not_null": _any([F.col(c).isNull() for c in REQUIRED_BATCH]),
        "too_long": _any([F.char_length("box_id") > BOX_ID_LEN, F.char_length("found_place") > TEXT_LEN]
                         + [F.char_length(c) > WORKER_NAME_LEN for c in WORKER_COLS]),
        "bad_date": F.col("found_date").isNotNull() & parsed.isNull(),
        "negative": _any([F.col(c) < 0 for c in DIMENSIONS]),
        "unknown_worker": _any([F.col(c).isNotNull() & ~k(c) for c in WORKER_COLS]),
        "role": (k("collector") & ~F.coalesce(F.col("collector_has_r"), F.lit(False)))
                | (k("organizer") & ~F.coalesce(F.col("organizer_has_o"), F.lit(False))),
    }


def broken_row_rules(batch: DataFrame, worker: DataFrame) -> DataFrame:
    """The batch rows with ``rules``, the array of row rules each breaks (empty when clean)."""
    rows = with_worker_facts(batch, worker)
    conds = row_rule_conditions()
    hits = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in conds.items()]))
    return rows.withColumn("rules", hits).select(*batch.columns, "rules")


def as_box_rows(batch: DataFrame, keep=()) -> DataFrame:
    """Batch rows in the box table's shape, with found_date parsed (plus ``keep`` columns first)."""
    return batch.withColumn("found_date", parse_iso_date(F.col("found_date"))).select(*keep, *BOX_COLUMNS)


# --- guards -----------------------------------------------------------------------------

def batch_role_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows whose known collector has no role-R row or known organizer no role-O row."""
    from boxyard.operators.checks import missing_role
    t = load(spark, folder)
    rows = one_per_seq(t.box_batch).select("seq", "collector", "organizer")
    return missing_role(rows, ["seq"], {"collector": COLLECTOR_ROLE, "organizer": ORGANIZER_ROLE},
                        t.worker, "name", "role", known_only=True).distinct()


def _earlier_on(batch: DataFrame, col: str) -> DataFrame:
    """(seq, col) of rows whose non-null ``col`` also appears on a row with smaller seq."""
    rows = batch.select("seq", col).where(F.col(col).isNotNull())
    first = rows.groupBy(col).agg(F.min("seq").alias("_first"))
    return rows.join(first, col).where(F.col("seq") > F.col("_first")).select("seq", col)


def wearer_guard_of(batch: DataFrame, box: DataFrame) -> DataFrame:
    rows = batch.select("seq", "wearer").where(F.col("wearer").isNotNull())
    worn = box.select(F.col("wearer")).where(F.col("wearer").isNotNull()).distinct()
    in_table = rows.join(worn, "wearer", "left_semi").withColumn("reason", F.lit("in_table"))
    in_batch = (_earlier_on(batch, "wearer").join(worn, "wearer", "left_anti")
                .withColumn("reason", F.lit("in_batch")))
    return in_table.unionByName(in_batch).select("seq", "wearer", "reason")


def batch_wearer_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows whose wearer already wears a box, in the table or on an earlier batch row."""
    t = load(spark, folder)
    return wearer_guard_of(one_per_seq(t.box_batch), t.box)


def capacity_guard_of(batch: DataFrame, worker, box, box_storage) -> DataFrame:
    seqs = batch.select("seq").distinct()
    marked = first_n(seqs, "seq", capacity_counts(worker, box, box_storage), "headroom")
    return marked.select("seq", (~F.col("within")).alias("refused"))


def capacity_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Which batch rows the capacity rule refuses when inserted in seq order."""
    t = load(spark, folder)
    return capacity_guard_of(t.box_batch, t.worker, t.box, t.box_storage)


# --- all or nothing -------------------------------------------------------------------------

def batch_violations(batch: DataFrame, worker, box, box_storage) -> DataFrame:
    """(seq, rule) for every rule a deduplicated batch row breaks, row and cross-row rules."""
    rows = broken_row_rules(batch, worker)
    row_hits = rows.select("seq", F.explode("rules").alias("rule"))
    ids = box.select("box_id").distinct()
    dup_table = batch.select("seq", "box_id").join(ids, "box_id", "left_semi").select("seq")
    dup = dup_table.unionByName(_earlier_on(batch, "box_id").select("seq")).withColumn("rule", F.lit("duplicate_id"))
    taken = wearer_guard_of(batch, box).select("seq").withColumn("rule", F.lit("wearer_taken"))
    cap = capacity_guard_of(batch, worker, box, box_storage).where("refused").select("seq") \
        .withColumn("rule", F.lit("capacity"))
    return row_hits.unionByName(dup).unionByName(taken).unionByName(cap).distinct()


def batch_insert_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Append the registration batch to box only if no row breaks a rule; report offending rows.

    The report is written and read back; the new box table (old rows plus the
    batch) is written only when the report is empty.
    """
    t = load(spark, folder)
    batch = one_per_seq(t.box_batch)
    run = new_run_folder(spark, "batch_insert_all_or_nothing")
    path = os.path.join(run, "violations")
    batch_violations(batch, t.worker, t.box, t.box_storage).write.parquet(path)
    report = spark.read.parquet(path)
    if report.isEmpty():
        t.box.unionByName(as_box_rows(batch)).write.parquet(os.path.join(run, "box.parquet"))
    return report


# --- ordered admission --------------------------------------------------------------------

def ordered_admission_of(batch: DataFrame, worker, box, box_storage) -> DataFrame:
    """(seq, accepted) as if the batch were inserted one row at a time in seq order."""
    rows = broken_row_rules(batch, worker).where(F.size("rules") == 0).select("seq", "box_id", "wearer")
    rows = rows.join(box.select("box_id").distinct(), "box_id", "left_anti")
    worn = box.select("wearer").where(F.col("wearer").isNotNull()).distinct()
    rows = rows.join(worn, "wearer", "left_anti")
    admitted = admit_in_order(rows, "seq", ["box_id", "wearer"])
    within = first_n(admitted, "seq", capacity_counts(worker, box, box_storage), "headroom")
    accepted = within.where("within").select("seq", F.lit(True).alias("accepted"))
    seqs = batch.select("seq").distinct()
    return seqs.join(accepted, "seq", "left").select("seq", F.coalesce("accepted", F.lit(False)).alias("accepted"))


def ordered_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each batch row as a row-at-a-time insert in seq order would.

    Writes the accepted rows appended to box and the rejected seqs to a
    quarantine, both under a fresh run folder.
    """
    t = load(spark, folder)
    batch = one_per_seq(t.box_batch)
    run = new_run_folder(spark, "ordered_admission")
    decision_path = os.path.join(run, "decisions")
    ordered_admission_of(batch, t.worker, t.box, t.box_storage).write.parquet(decision_path)
    decisions = spark.read.parquet(decision_path)
    accepted = batch.join(decisions.where("accepted"), "seq", "left_semi")
    t.box.unionByName(as_box_rows(accepted)).write.parquet(os.path.join(run, "box.parquet"))
    decisions.where(~F.col("accepted")).select("seq").write.parquet(os.path.join(run, "quarantine"))
    return decisions
