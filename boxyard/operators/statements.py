"""Which of many ordered statements succeed when each is applied whole or not at all.

A statement brings tokens (keys and other unique values that must be new) and needs tokens (parents that must
exist).  Whether it succeeds depends only on the statements before it, so all are decided together in rounds:

1. a token's holder is the accepted statement that brought it, its first candidate the earliest open one;
2. an open statement is refused once something it brings has a holder, or something it needs has neither a
   holder nor a candidate before it; it is accepted once nothing before it can change its outcome;
3. repeat until no statement is open.

Every round decides at least the earliest open statement, and all others whose predecessors are settled, so the
rounds follow the longest chain of statements that hang on each other, not their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TAKEN, NO_PARENT, NO_ROOM, ACCEPTED = "taken", "no_parent", "no_room", "accepted"


def statement_tokens(tokens: DataFrame, present: DataFrame) -> DataFrame:
    """One row per (statement_id, token) with ``brings``, and ``clash`` where the statement can't succeed.

    ``tokens`` holds statement_id, row_id, token and brings; ``present`` the tokens that exist already.  A row sees
    the rows before it in its own statement.  Needs that are met from the start are left out.
    """
    brought = F.min(F.when(F.col("brings"), F.col("row_id")))
    needed = F.min(F.when(~F.col("brings"), F.col("row_id")))
    per = tokens.groupBy("statement_id", "token").agg(
        brought.alias("brought"), needed.alias("needed"), F.count_if("brings").alias("times"))
    per = per.withColumn("needs", F.col("needed").isNotNull() & (F.col("brought").isNull() | (F.col("needed") < F.col("brought"))))
    # The statements' tokens are few beside all that exist, so those are looked up in a hash table and never sorted.
    asked = per.select("token").distinct().hint("shuffle_hash")
    known = present.join(asked, "token", "left_semi").distinct().withColumn("exists", F.lit(True))
    per = per.join(known, "token", "left").withColumn("exists", F.col("exists").isNotNull()).withColumn("brings", F.col("times") > 0)
    clash = F.col("brings") & (F.col("exists") | F.col("needs") | (F.col("times") > 1))
    return per.where(F.col("brings") | ~F.col("exists")).select("statement_id", "token", "brings", clash.alias("clash"))


def _before(value: Column, offset: str) -> Column:
    """Sum of ``value`` over earlier statements: those of the same range here, and the earlier ranges' total."""
    earlier = Window.partitionBy("part").orderBy("statement_id").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0)) + F.coalesce(F.col(offset), F.lit(0))


def _with_load_bounds(statements: DataFrame) -> DataFrame:
    """Add ``low`` and ``high``: the least and most that earlier statements may add to the load."""
    is_open = F.col("state").isNull()
    settled = F.when(F.col("state") == ACCEPTED, F.col("load")).otherwise(0)
    low = F.when(is_open, F.least("load", F.lit(0))).otherwise(settled)
    high = F.when(is_open, F.greatest("load", F.lit(0))).otherwise(settled)
    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (statements.groupBy("part").agg(F.sum(low).alias("l"), F.sum(high).alias("h"))
               .select("part", F.sum("l").over(parts).alias("low_before"), F.sum("h").over(parts).alias("high_before")))
    out = statements.join(F.broadcast(offsets), "part")
    return (out.withColumn("low", _before(low, "low_before")).withColumn("high", _before(high, "high_before"))
            .drop("low_before", "high_before"))


def settle_statements(statements: DataFrame, tokens: DataFrame, room: int) -> DataFrame:
    """(statement_id, state): ``accepted``, or the reason why the statement is refused.

    ``statements`` holds statement_id (unique), ``state`` (a reason known beforehand, else NULL), ``load`` (what it
    adds to a shared load) and ``peak`` (the load within the statement that must still be below ``room``, NULL if
    it needs no room); ``tokens`` comes from :func:`statement_tokens`.
    """
    parts = int(statements.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tokens = tokens.checkpoint(eager=True)
    clashes = tokens.where("clash").select("statement_id").distinct().withColumn("clash", F.lit(True))
    first = statements.join(clashes, "statement_id", "left")
    state = F.coalesce("state", F.when(F.col("clash"), F.lit(TAKEN)))
    current = (first.select("statement_id", state.alias("state"), "load", "peak").repartitionByRange(parts, "statement_id")
               .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))
    tokens = tokens.drop("clash")
    while not current.where("state IS NULL").isEmpty():
        live = tokens.join(current.where(f"state IS NULL OR state = '{ACCEPTED}'").select("statement_id", "state"), "statement_id")
        live = live.where("brings OR state IS NULL").checkpoint(eager=True)
        tokens = live.drop("state")
        sides = live.where("brings").groupBy("token").agg(
            F.min(F.when(F.col("state").isNotNull(), F.col("statement_id"))).alias("holder"),
            F.min(F.when(F.col("state").isNull(), F.col("statement_id"))).alias("candidate"))
        held = F.coalesce(F.col("holder") < F.col("statement_id"), F.lit(False))
        awaited = F.coalesce(F.col("candidate") < F.col("statement_id"), F.lit(False))
        judged = live.where("state IS NULL").join(sides, "token", "left").groupBy("statement_id").agg(
            F.max(F.col("brings") & held).alias("taken"),
            F.max(~F.col("brings") & ~held & ~awaited).alias("orphan"),
            F.max(~held & awaited).alias("waits"))
        known = _with_load_bounds(current).join(judged, "statement_id", "left")
        verdict = (F.when(F.col("state").isNotNull(), F.col("state")).when(F.col("taken"), F.lit(TAKEN))
                   .when(F.col("orphan"), F.lit(NO_PARENT)).when(F.col("low") + F.col("peak") >= room, F.lit(NO_ROOM))
                   .when(F.coalesce("waits", F.lit(False)) | F.coalesce(F.col("high") + F.col("peak") >= room, F.lit(False)), F.lit(None))
                   .otherwise(F.lit(ACCEPTED)))
        current = known.select("statement_id", verdict.alias("state"), "load", "peak", "part").checkpoint(eager=True)
    return current.select("statement_id", "state")
