"""Ordered admission: which rows a row-at-a-time insert in key order would accept.

A database trigger sees the rows inserted before it, so a rejected row must
not use up a unique value.  A single ``row_number`` pass gets this wrong;
instead rows are decided in rounds:

1. among undecided rows, accept every row that comes first on *all* of its
   non-null unique columns;
2. reject undecided rows sharing a value with a row accepted in step 1 (they
   come later, so the insert would refuse them);
3. repeat until nothing is undecided.

Each round accepts at least the earliest undecided row, and each round's
state is checkpointed to the shared checkpoint folder so lineage stays short
and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxyard.operators.relational import with_global_index


def admit_in_order(rows: DataFrame, order_col: str, unique_cols: Sequence[str]) -> DataFrame:
    """``order_col`` values of the rows a sequential insert would accept (order_col unique)."""
    undecided = rows.select(order_col, *unique_cols).checkpoint(eager=True)
    accepted: list[DataFrame] = []
    while not undecided.isEmpty():
        marked = undecided
        first = F.lit(True)
        for c in unique_cols:
            earliest = (undecided.where(F.col(c).isNotNull()).groupBy(c)
                        .agg(F.min(order_col).alias(f"_first_{c}")))
            # Rows without a value skip the join, which would send them all to one task.
            known = marked.where(F.col(c).isNotNull()).join(earliest, c, "left")
            marked = known.unionByName(marked.where(F.col(c).isNull()), allowMissingColumns=True)
            first = first & (F.col(c).isNull() | (F.col(order_col) == F.col(f"_first_{c}")))
        marked = marked.withColumn("_accept", first).select(order_col, *unique_cols, "_accept")
        marked = marked.checkpoint(eager=True)
        won = marked.where("_accept").drop("_accept")
        accepted.append(won.select(order_col))
        rest = marked.where(~F.col("_accept")).drop("_accept")
        for c in unique_cols:
            free = rest.where(F.col(c).isNotNull()).join(won.select(c).where(F.col(c).isNotNull()), c, "left_anti")
            rest = free.unionByName(rest.where(F.col(c).isNull()))
        undecided = rest.checkpoint(eager=True)
    out = accepted[0] if accepted else rows.select(order_col).limit(0)
    for a in accepted[1:]:
        out = out.unionByName(a)
    return out


def first_n(keys: DataFrame, order_col: str, limit: DataFrame, limit_col: str) -> DataFrame:
    """Mark each row with ``within``: whether its 1-based position in order is at most the limit.

    ``limit`` is a one-row DataFrame; positions come from a range-partitioned
    global index, so the cut needs no single-task sort.
    """
    indexed = with_global_index(keys, [order_col], "_pos")
    return (indexed.crossJoin(F.broadcast(limit.select(F.col(limit_col).alias("_lim"))))
            .withColumn("within", F.col("_pos") <= F.col("_lim")).drop("_lim"))
