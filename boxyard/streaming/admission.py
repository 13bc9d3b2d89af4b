"""Admit registrations as they arrive: one box for each worker, and no more boxes than there is room for.

Registrations are decided in the order of receipt, then ``seq``.  Each micro-batch writes its decisions and how many
boxes are admitted by then, so the next one, also after a restart, knows who wears a box and how much room is left.

Files may arrive in any order.  When a registration comes that was received before some already decided, those
are decided anew: a micro-batch decides everything from its earliest registration on, and what former batches
said about that time no longer stands.  In a feed that arrives in order this never reaches back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boxyard.operators.relational import with_global_index
from boxyard.streaming.common import read_feed_stream, run_available

ROW = "seq bigint, received_at timestamp_ntz, wearer string"
FOLDERS = {
    "arrived": ROW,
    "judged": ROW + ", fits boolean",
    "decisions": ROW + ", admitted boolean, reason string",
    "progress": "start struct<received_at: timestamp_ntz, seq: bigint>, admitted bigint",
}


def _moment():
    """Where a registration stands in the order of decisions."""
    return F.struct("received_at", "seq")


def _first_copies(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    """The copy received first of every ``seq`` in the stream, with ``new`` telling whether this batch brought it."""
    stream = read_feed_stream(spark, source_dir, "box_batch", files_per_batch).where("seq is not null and received_at is not null")
    copies = stream.select("seq", "received_at", "wearer", F.current_timestamp().alias("arrived"))
    first = copies.groupBy("seq").agg(F.min(F.struct("received_at", "wearer", "arrived")).alias("first"), F.max("arrived").alias("last"))
    return first.select("seq", "first.received_at", "first.wearer", (F.col("first.arrived") == F.col("last")).alias("new"))


class AdmissionLog:
    """What each micro-batch decided, in one folder for each batch; a repeated batch replaces its own."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        for name, schema in FOLDERS.items():
            # Batches look back at earlier ones; the first finds these empty tables.
            spark.createDataFrame([], schema).write.mode("ignore").parquet(self._path(name, -1))

    def _path(self, name: str, batch: int) -> str:
        return os.path.join(self.folder, name, f"batch={batch}")

    def write(self, name: str, batch: int, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(self._path(name, batch))
        return self.spark.read.schema(FOLDERS[name]).parquet(self._path(name, batch))

    def read(self, name: str, before: int | None = None) -> DataFrame:
        rows = self.spark.read.schema(FOLDERS[name] + ", batch bigint").parquet(os.path.join(self.folder, name))
        return rows if before is None else rows.where(F.col("batch") < before)

    def standing(self, before: int | None = None) -> DataFrame:
        """Decisions that no later batch took up again."""
        # One row for each batch, so one task can order them.
        later = Window.orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
        ends = self.read("progress", before).select("batch", F.min("start").over(later).alias("end"))
        return self.read("decisions", before).join(ends, "batch").where(F.col("end").isNull() | (_moment() < F.col("end"))).drop("end", "batch")


def _fitting(rows: DataFrame, holders: DataFrame) -> DataFrame:
    """Adds ``fits``: whether a row has no wearer, or is the first with a wearer who is not among the holders."""
    named = rows.where("wearer is not null")
    first = named.groupBy("wearer").agg(F.min(_moment()).alias("first"))
    taken = holders.join(first, "wearer", "left_semi").distinct()
    free = first.join(taken, "wearer", "left_anti")
    named = named.join(free, "wearer", "left").withColumn("fits", F.coalesce(_moment() == F.col("first"), F.lit(False))).drop("first")
    return named.unionByName(rows.where("wearer is null").withColumn("fits", F.lit(True)))


def _decide(log: AdmissionLog, batch: int, arrived: DataFrame, wearers: DataFrame, headroom: int) -> None:
    new = log.write("arrived", batch, arrived)
    start = new.agg(F.min(_moment()).alias("start")).first().start
    if start is None:
        return
    moment = F.struct(F.lit(start.received_at).cast("timestamp_ntz").alias("received_at"), F.lit(start.seq).cast("bigint").alias("seq"))
    past = log.standing(batch)
    # The first condition lets Parquet skip the files of former batches.
    later = past.where((F.col("received_at") >= moment.received_at) & (_moment() > moment))
    before = log.read("progress", batch).agg(F.max_by("admitted", "batch").alias("n")).first().n or 0
    used = before - later.where("admitted").count()
    rows = new.unionByName(later.select(new.columns).join(new.select("seq"), "seq", "left_anti"))

    room, admitted, full = headroom - used, 0, F.lit(True)
    if room > 0:
        holders = past.where(F.col("admitted") & F.col("wearer").isNotNull() & (_moment() < moment)).select("wearer")
        rows = log.write("judged", batch, _fitting(rows, holders.unionByName(wearers)))
        fitting = rows.where("fits").select("received_at", "seq")
        admitted, full = min(fitting.count(), room), F.lit(False)
        if admitted == room:
            last = with_global_index(fitting, ["received_at", "seq"]).where(F.col("position") == room).first()
            full = _moment() > F.struct(F.lit(last.received_at).cast("timestamp_ntz").alias("received_at"), F.lit(last.seq).cast("bigint").alias("seq"))
    else:
        rows = rows.withColumn("fits", F.lit(False))
    reason = F.when(full, "capacity").when(~F.col("fits"), "wearer")
    log.write("decisions", batch, rows.select("seq", "received_at", "wearer", reason.isNull().alias("admitted"), reason.alias("reason")))
    log.write("progress", batch, log.spark.range(1).select(moment.alias("start"), F.lit(used + admitted).cast("bigint").alias("admitted")))


def admit_arrivals(spark: SparkSession, source_dir: str, wearers: DataFrame, headroom: int, out_dir: str, checkpoint: str,
                   files_per_batch: int = 1) -> DataFrame:
    """``(seq, admitted, reason)`` of every registration so far, the same however the stream is cut or stopped.

    ``wearers(wearer)`` wear a box from the start, and ``headroom`` boxes may be admitted.  A registration is refused
    for ``capacity`` when no room is left, else for its ``wearer`` if that worker wears a box; refused ones take
    nothing.  Of rows with one ``seq`` the first received counts; rows without ``seq`` or time of receipt are no
    registrations.
    """
    log = AdmissionLog(spark, out_dir)
    wearers = wearers.select("wearer").where("wearer is not null")

    def write(copies: DataFrame, batch: int) -> None:
        _decide(log, batch, copies.where("new").drop("new"), wearers, headroom)

    run_available(_first_copies(spark, source_dir, files_per_batch), checkpoint, write, output_mode="update")
    return log.standing().select("seq", "admitted", "reason")
