"""Streaming jobs over the registration feed (box_batch) and the change feed (box_change).

All four read the feed as a file stream under its declared schema and keep
their progress and state in a checkpoint folder, so stopping and restarting
a job neither loses nor repeats input:

* ``ingest_registrations`` keeps each seq once (its earliest-received copy,
  held in streaming state) and splits rows into those passing every row
  rule and a quarantine;
* ``violation_counts`` counts those seqs per (hour of arrival, rule), and
  ``daily_collector_intake`` per (found date, collector), both by adding up
  what each micro-batch changes;
* ``upsert_changes`` keeps the latest change per (box, column) by
  ``(changed_at, change_id)`` in streaming state, whatever the arrival
  order, and overlays those values on the box table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxyard.functions.text import parse_iso_date
from boxyard.plans.feeds import overlay_latest
from boxyard.plans.intake import as_box_rows, broken_row_rules
from boxyard.sources.schema import BOX_COLUMNS, nullable_schema
from boxyard.streaming.common import batch_writer, read_feed_stream, run_available

EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _read(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, part))


def _standing(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    """Registrations in ``part``, without those whose place an earlier copy took."""
    return _read(spark, out_dir, part).join(_read(spark, out_dir, "withdrawn"), ["seq", "received_at"], "left_anti").drop("batch")


def quarantined_registrations(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(seq, received_at, rules)`` of the ingested registrations that break a row rule."""
    return _standing(spark, out_dir, "quarantine")


def _first_copies(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    """Per micro-batch, the copies that are now the earliest received of their ``seq``, packed as text in ``row``.

    ``replaces`` marks those that take the place of a copy from a former micro-batch.  Streams deliver in order of
    receipt but for latecomers, so nearly every seq gives one row, ever; a re-sent copy gives none.
    """
    stream = read_feed_stream(spark, source_dir, "box_batch", files_per_batch)
    packed = F.to_json(F.struct(*[c for c in stream.columns if c != "seq"]), EXACT_TIMES)
    copies = stream.select("seq", F.struct("received_at", F.current_timestamp().alias("arrived"), packed.alias("row")).alias("copy"))
    # All rows of a micro-batch arrive at one time, so a copy that arrived last came with the present one.
    first = copies.groupBy("seq").agg(F.min("copy").alias("first"), F.min("copy.arrived").alias("since"), F.max("copy.arrived").alias("last"))
    return first.where("first.arrived = last").select("seq", "first.received_at", "first.row", (F.col("since") < F.col("last")).alias("replaces"))


def _run_changes(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int,
                 split: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
    """Write what ``split`` makes of each micro-batch's changes to the registrations that count.

    ``change`` is 1 for a seq's copy that counts, -1 for one that no longer does.  The copies are kept in ``copies``,
    where a batch that replaces some looks up what it takes back.
    """
    fields = nullable_schema("box_batch")
    row = F.from_json("row", T.StructType([f for f in fields if f.name != "seq"]), EXACT_TIMES)
    schema = "seq bigint, received_at timestamp_ntz, row string, replaces boolean"
    folder = os.path.join(out_dir, "copies")

    def write(copies: DataFrame, batch_id: int) -> None:
        path = os.path.join(folder, f"batch={batch_id}")
        copies.write.mode("overwrite").parquet(path)
        new = spark.read.schema(schema).parquet(path)
        changes = new.select("seq", "row", F.lit(1).alias("change"))
        replaced = new.where("replaces").select(F.col("seq").alias("_seq"))
        if not replaced.isEmpty():
            former = spark.read.schema(schema + ", batch bigint").parquet(folder).where(F.col("batch") < batch_id)
            former = former.join(replaced, F.col("seq").eqNullSafe(F.col("_seq")), "left_semi")
            held = former.groupBy("seq").agg(F.min(F.struct("received_at", "row")).alias("held"))
            changes = changes.unionByName(held.select("seq", "held.row", F.lit(-1).alias("change")))
        write_parts(changes.select("seq", row.alias("row"), "change").select("seq", "row.*", "change"), batch_id)

    write_parts = batch_writer(out_dir, split)
    run_available(_first_copies(spark, source_dir, files_per_batch), checkpoint, write, output_mode="update")


def ingest_registrations(spark: SparkSession, source_dir: str, worker: DataFrame, out_dir: str,
                         checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Ingest registrations once per seq and return the accepted rows so far (``seq`` and the box columns).

    Each micro-batch appends its new rows to ``accepted`` or, with the rules they break, to ``quarantine``; copies
    that are sent again add nothing.  Should a copy arrive that was received before the one ingested, it takes
    its place, and the former one is listed in ``withdrawn``, which stays small and is taken off when reading.
    """
    def split(changes: DataFrame) -> dict[str, DataFrame]:
        rows = broken_row_rules(changes.where("change = 1"), worker)
        return {"accepted": as_box_rows(rows.where(F.size("rules") == 0), keep=("seq", "received_at")),
                "quarantine": rows.where(F.size("rules") > 0).select("seq", "received_at", "rules"),
                "withdrawn": changes.where("change = -1").select("seq", "received_at")}

    _run_changes(spark, source_dir, out_dir, checkpoint, files_per_batch, split)
    return _standing(spark, out_dir, "accepted").drop("received_at")


def violation_counts(spark: SparkSession, source_dir: str, worker: DataFrame, out_dir: str,
                     checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Distinct seqs breaking each row rule, per hour of the seq's earliest arrival.

    Each micro-batch writes by how much it changes the counts, so late rows reach the hour they belong to and
    the result adds up a few rows for each batch, never the registrations again.
    """
    def split(changes: DataFrame) -> dict[str, DataFrame]:
        hits = broken_row_rules(changes, worker).select(
            F.date_trunc("hour", "received_at").alias("hour"), F.explode("rules").alias("rule"), "change")
        return {"counts": hits.groupBy("hour", "rule").agg(F.sum("change").alias("rows"))}

    _run_changes(spark, source_dir, out_dir, checkpoint, files_per_batch, split)
    return _total(_read(spark, out_dir, "counts"), ["hour", "rule"], "rows")


def daily_collector_intake(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Count of distinct seqs per (found date, collector), valid ISO dates only, earliest copy per seq."""
    def split(changes: DataFrame) -> dict[str, DataFrame]:
        rows = changes.select(parse_iso_date(F.col("found_date")).alias("found_date"), "collector", "change")
        return {"counts": rows.where("found_date IS NOT NULL").groupBy("found_date", "collector").agg(F.sum("change").alias("boxes"))}

    _run_changes(spark, source_dir, out_dir, checkpoint, files_per_batch, split)
    return _total(_read(spark, out_dir, "counts"), ["found_date", "collector"], "boxes")


def _total(changes: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Counts from all their changes; those that came back to zero are left out."""
    return changes.groupBy(*keys).agg(F.sum(count).alias(count)).where(F.col(count) > 0)


def upsert_changes(spark: SparkSession, source_dir: str, box: DataFrame, out_dir: str, checkpoint: str,
                   files_per_batch: int = 1) -> DataFrame:
    """The box table with the latest change per (box, column) merged in, after the stream so far.

    Changes to ``box_id``, to unknown columns or to boxes absent from the
    table are ignored.  Copies of a change id carry equal rows and leave the
    maximum unchanged, so they need no separate deduplication.
    """
    boxes = box.select(*BOX_COLUMNS).dropDuplicates(["box_id"])
    cols = [c for c in BOX_COLUMNS if c != "box_id"]
    stream = read_feed_stream(spark, source_dir, "box_change", files_per_batch)
    stream = stream.where(F.col("column_name").isin(*cols))
    order = F.struct("changed_at", "change_id")
    latest = stream.groupBy("box_id", "column_name").agg(
        F.max_by(F.struct("new_value", "changed_at", "change_id"), order).alias("last"))
    run_available(latest, checkpoint,
                  batch_writer(out_dir, lambda df: {"latest": df.select("box_id", "column_name", "last.*")}),
                  output_mode="update")
    recs = _read(spark, out_dir, "latest")
    final = recs.groupBy("box_id", "column_name").agg(
        F.max_by("new_value", F.struct("changed_at", "change_id")).alias("new_value"))
    merged = overlay_latest(boxes, final)
    path = os.path.join(out_dir, "box", uuid.uuid4().hex)
    merged.write.parquet(path)
    return spark.read.parquet(path)
