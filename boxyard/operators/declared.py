"""Rules and deletes for any set of related tables, from a declaration of their keys and references."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CASCADE, RESTRICT = "cascade", "restrict"


@dataclass(frozen=True)
class Reference:
    """``columns`` of ``table`` name a row of ``parent`` by ``parent_columns``; deletes go down to it or stop at it."""

    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str = RESTRICT


@dataclass(frozen=True)
class Spec:
    """What is declared of some tables: primary keys, required columns, and references between them."""

    keys: Mapping[str, tuple[str, ...]]
    required: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()

    def rules(self) -> list[tuple[str, str]]:
        """(table, rule) of all that is declared, with rules written ``kind:column,column``."""
        return ([(t, f"not_null:{c}") for t, cols in self.required.items() for c in cols]
                + [(t, f"primary_key:{','.join(cols)}") for t, cols in self.keys.items()]
                + [(r.table, f"foreign_key:{','.join(r.columns)}") for r in self.references])

    def below(self, table: str) -> list[Reference]:
        """The references that deletes in ``table`` follow, from the top down; each table must be reached once."""
        out = [r for r in self.references if r.parent == table and r.on_delete == CASCADE]
        return out + [deeper for r in out for deeper in self.below(r.table)]


def _all(columns: tuple[str, ...], test) -> Column:
    return reduce(lambda a, b: a & b, [test(F.col(c)) for c in columns])


def breaking_rows(tables: Mapping[str, DataFrame], spec: Spec, table: str) -> DataFrame:
    """The rows of ``table`` that break a declared rule, with the list of those rules as ``broken_rules``.

    Keys that hold a null are left to the rules on required columns, and a reference with a null names nothing.
    Whole-row repeats are rows like any other.
    """
    rows, broken = tables[table], [F.when(F.col(c).isNull(), f"not_null:{c}") for c in spec.required.get(table, ())]
    columns = rows.columns
    if table in spec.keys:
        key = spec.keys[table]
        repeated = rows.where(_all(key, Column.isNotNull)).groupBy(*key).count().where("count > 1").select(*key, F.lit(True).alias("_repeated"))
        rows = rows.join(repeated, list(key), "left")
        broken.append(F.when(F.col("_repeated"), f"primary_key:{','.join(key)}"))
    for i, ref in enumerate(r for r in spec.references if r.table == table):
        known = tables[ref.parent].select(*[F.col(p).alias(c) for p, c in zip(ref.parent_columns, ref.columns)]).where(
            _all(ref.columns, Column.isNotNull)).distinct().withColumn(f"_known{i}", F.lit(True))
        rows = rows.join(known, list(ref.columns), "left")
        broken.append(F.when(_all(ref.columns, Column.isNotNull) & F.col(f"_known{i}").isNull(), f"foreign_key:{','.join(ref.columns)}"))
    return rows.select(*columns, F.array_compact(F.array(*broken)).alias("broken_rules")).where(F.size("broken_rules") > 0)


def delete_whole(tables: Mapping[str, DataFrame], spec: Spec, table: str, keep: Mapping[str, Column]) -> DataFrame:
    """Judge for each key of ``table`` whether its row and all that hangs on it may be deleted together.

    Deletes follow the references declared ``cascade`` over any number of levels.  Rows for which the condition that
    ``keep`` gives for their table is true may not go, and then nothing of their key does.  Returns the key, the
    number of rows of each table below it under that table's name, ``blocking``, the rows that may not go, and
    ``erased``.  Each level is counted by the keys of the one above, so only counts travel upwards; below a repeated
    key they count once for each of its rows.
    """
    def counted(rows: DataFrame, name: str, at: tuple[str, ...]) -> DataFrame:
        """Per value of ``at``: the rows of ``name`` and of the tables below it, and those that may not go."""
        refs = [r for r in spec.references if r.parent == name and r.on_delete == CASCADE]
        blocked = F.coalesce(keep[name], F.lit(False)).cast("bigint") if name in keep else F.lit(0).cast("bigint")
        rows, found = rows.withColumn("_own", blocked), []
        for ref in refs:
            below = counted(tables[ref.table], ref.table, ref.columns)
            names = [c for c in below.columns if c not in ref.columns]
            found += [c for c in names if c != "blocking"]
            below = below.select(*[F.col(c).alias(p) for c, p in zip(ref.columns, ref.parent_columns)], *names)
            rows = rows.join(below, list(ref.parent_columns), "left").withColumn("_own", F.col("_own") + F.coalesce("blocking", F.lit(0))).drop("blocking")
        return rows.where(_all(at, Column.isNotNull)).groupBy(*at).agg(
            F.count("*").alias(name), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in found], F.sum("_own").alias("blocking"))

    return counted(tables[table], table, spec.keys[table]).drop(table).withColumn("erased", F.col("blocking") == 0)


def without_deleted(tables: Mapping[str, DataFrame], spec: Spec, table: str, keys: DataFrame) -> dict[str, DataFrame]:
    """``table`` without the rows of ``keys``, and each table below it without what hung on them."""
    gone = {table: keys}
    out = {table: tables[table].join(keys, list(spec.keys[table]), "left_anti").select(*tables[table].columns)}
    for ref in spec.below(table):
        parent = tables[ref.parent].join(gone[ref.parent], gone[ref.parent].columns, "left_semi")
        named = parent.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_columns, ref.columns)]).distinct()
        gone[ref.table] = named
        out[ref.table] = tables[ref.table].join(named, list(ref.columns), "left_anti").select(*tables[ref.table].columns)
    return out
