"""Relational building blocks over any tables: ranking, role unpivots, null-aware anti-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ties_for_max(counts: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals its maximum, every tie kept; none when empty.

    The maximum is a one-row scalar subquery, so the filter needs no window
    over the whole table and the grouped input is computed once (reused
    exchange).
    """
    return counts.where(F.col(measure) == counts.select(F.max(measure)).scalar())


def most_frequent(df: DataFrame, key: Column | str, name: str, count_name: str) -> DataFrame:
    """Values of ``key`` found on the most rows, with their count, every tie kept."""
    counts = df.groupBy(F.col(key) if isinstance(key, str) else key).agg(F.count(F.lit(1)).alias(count_name))
    counts = counts.toDF(name, count_name)
    return ties_for_max(counts, count_name)


def mean_4dp(col: Column) -> Column:
    """Mean of an integer column as a four-decimal value rounded half up.

    Averaging an exact decimal gives ``decimal(p+4, 4)`` rounded half up, so
    ties near a threshold compare on the rounded value, not on a double.
    """
    return F.avg(col.cast("decimal(20,0)"))


def top_k_by_mean(df: DataFrame, key: str, measure: str, threshold: float, k: int,
                  name: str = "name", mean_name: str = "avg_intensity") -> DataFrame:
    """The k groups with the highest mean above ``threshold``; ties cut by name ascending.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged once, never a full sort.
    """
    means = df.groupBy(key).agg(mean_4dp(F.col(measure)).alias(mean_name))
    best = (means.where(F.col(mean_name) > F.lit(threshold))
            .orderBy(F.col(mean_name).desc(), F.col(key).asc()).limit(k))
    return best.select(F.col(key).alias(name), F.col(mean_name).cast("double").alias(mean_name))


def unpivot_roles(df: DataFrame, id_cols: Sequence[str], role_cols: Sequence[str],
                  role_name: str = "column_name", value_name: str = "value",
                  drop_nulls: bool = True) -> DataFrame:
    """One row per (ids, role column, value): the ``a = x OR b = x`` join as an equi-join.

    Exploding the role columns lets the following join hash on the value
    instead of falling back to a nested-loop join on a disjunction.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias(role_name), F.col(c).alias(value_name)) for c in role_cols])
    out = df.select(*id_cols, F.inline(pairs))
    return out.where(F.col(value_name).isNotNull()) if drop_nulls else out


def not_in(df: DataFrame, col: str, values: DataFrame, value_col: str) -> DataFrame:
    """Rows of ``df`` for which ``col NOT IN (values)`` is true, in three-valued logic.

    One NULL among the values makes the predicate unknown for every row, so
    the result is empty; otherwise it is an anti-join on the non-null values.
    Written as a hash anti-join plus a one-row null test instead of Spark's
    null-aware anti-join, which must broadcast the whole value list.
    """
    has_null = values.select(F.max(F.col(value_col).isNull().cast("int")).alias("_has_null"))
    kept = df.where(F.col(col).isNotNull()).crossJoin(F.broadcast(has_null))
    kept = kept.where(F.coalesce(F.col("_has_null"), F.lit(0)) == 0).drop("_has_null")
    present = values.where(F.col(value_col).isNotNull()).select(F.col(value_col).alias("_v")).distinct()
    return kept.join(present, F.col(col) == F.col("_v"), "left_anti")


def earliest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one smallest in ``order_cols`` then in its other columns.

    A grouped ``min`` over a struct is a two-phase aggregate, so repeats of a
    hot key are combined map-side before the shuffle.
    """
    others = [c for c in df.columns if c != key and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others])
    first = df.groupBy(key).agg(F.min(packed).alias("_r"))
    return first.select(key, *[F.col(f"_r.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one greatest in ``order_cols`` (two-phase ``max_by``)."""
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_cols])
    packed = F.struct(*[F.col(c) for c in others])
    last = df.groupBy(*keys).agg(F.max_by(packed, order).alias("_r"))
    return last.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*df.columns)


def with_global_index(df: DataFrame, order_cols: Sequence[str], index_col: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order_cols`` order without gathering them in one task.

    Rows are range-partitioned and sorted within each partition; each row's
    position is the count of rows in earlier partitions (a table with one row
    per partition, small by construction) plus its offset in its own
    partition.  The sorted, tagged rows are checkpointed first so that a
    recomputation after a lost executor cannot reorder them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(index_col, F.col("_off") + local + F.lit(1))
            .drop("_pid", "_mono", "_off"))


def min_after(df: DataFrame, order_col: str, value_col: str, out_col: str,
              partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the minimum of ``value_col`` over rows with a larger ``order_col``.

    A suffix minimum without an unpartitioned window: rows are range
    partitioned on ``order_col``; within a partition a window over that
    partition's rows gives the local suffix minimum, and a table with one row
    per partition supplies the minimum of all later partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    later_rows = Window.partitionBy("_pid").orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_in", F.min(value_col).over(later_rows))
    per_part = tagged.groupBy("_pid").agg(F.min(value_col).alias("_pmin"))
    later_parts = Window.orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select("_pid", F.min("_pmin").over(later_parts).alias("_parts"))
    out = local.join(F.broadcast(per_part), "_pid")
    return out.withColumn(out_col, F.least("_in", "_parts")).drop("_pid", "_in", "_parts")


def last_before(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: Column | str,
                out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the last non-null ``value`` among earlier rows of the same key, in order.

    Wrap a value in a struct to get the plain previous row (``lag``).  Rows
    are range-partitioned on (keys, order), so one key with a third of all
    rows spreads over many tasks.  Within a partition a window over that
    partition's rows of the key gives the local answer; rows whose answer lies
    in earlier partitions take it from a table with one row per (partition,
    key), whose own window per key spans at most the number of partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value) if isinstance(value, str) else value
    tagged = (df.withColumn("_v", v).repartitionByRange(n, *keys, *order_cols)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.partitionBy("_pid", *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_in", F.last("_v", ignorenulls=True).over(before))
    order = F.struct(*[F.col(c) for c in order_cols])
    per = tagged.groupBy("_pid", *keys).agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), order)).alias("_plast"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("_pid", *keys, F.last("_plast", ignorenulls=True).over(earlier).alias("_carry"))
    out = local.join(per, ["_pid", *keys])
    return out.withColumn(out_col, F.coalesce("_in", "_carry")).drop("_pid", "_v", "_in", "_carry")
