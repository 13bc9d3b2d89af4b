"""Data-quality validators over any table: each returns the offending rows.

The rules a database would enforce on load (not-null, length, enumerations,
keys, references, value checks) are written as DataFrame queries.  Row rules
of one table are evaluated in a single scan that emits one row per broken
rule (``inline`` over an array of optional structs), and key rules are
grouped aggregates or anti-joins, so every check is a distributed plan with
at most one shuffle per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxyard.functions.text import key_text

VIOLATION_COLUMNS = ["table_name", "rule", "row_key", "message"]


def composite_key(cols: Sequence[str]) -> Column:
    """Key text: parts joined by ':' with NULL written as 'NULL'."""
    if len(cols) == 1:
        return key_text(F.col(cols[0]))
    return F.concat_ws(":", *[key_text(F.col(c)) for c in cols])


def row_rules(df: DataFrame, key: Column, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """(row_key, rule, detail) for every (row, rule) whose ``broken`` condition is true.

    ``rules`` holds (rule name, broken condition, detail text).  A NULL
    condition is unknown and passes, as with SQL check constraints.
    """
    hits = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("rule"), detail.cast("string").alias("detail")))
                     for name, cond, detail in rules])
    return df.select(key.alias("row_key"), F.inline(F.filter(hits, lambda x: x.isNotNull())))


def not_null_rules(cols: Sequence[str]) -> list[tuple[str, Column, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull(), F.lit(f"{c} is null")) for c in cols]


def length_rules(limits: Mapping[str, int]) -> list[tuple[str, Column, Column]]:
    """Text longer than its limit in characters (code points), no trimming."""
    return [(f"too_long:{c}", F.char_length(F.col(c)) > n,
             F.format_string(f"{c} has %d characters, limit {n}", F.char_length(F.col(c))))
            for c, n in limits.items()]


def enum_rule(col: str, allowed: Sequence[str]) -> tuple[str, Column, Column]:
    return (f"enum:{col}", ~F.col(col).isin(*allowed),
            F.format_string(f"{col} %s not in {{{', '.join(allowed)}}}", F.col(col)))


def duplicate_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(key_value, rows) of keys held by more than one row or containing a NULL."""
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return g.where((F.col("rows") > 1) | any_null).select(composite_key(cols).alias("key_value"), "rows")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(cols, rows) of the values without a NULL and how many rows hold each.

    Repeats and references are both judged on this grouping.  Those that keep ``rows`` share it: Spark then groups the
    columns once in a query, however many rules ask for them.
    """
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def repeated_values(df: DataFrame, cols: Sequence[str], count_distinct_of: str | None = None) -> DataFrame:
    """(value, rows) of non-null values held by several rows, or by several distinct ``count_distinct_of``."""
    if count_distinct_of:
        df = df.dropna(subset=list(cols)).select(*cols, count_distinct_of).distinct()
    return value_counts(df, cols).where(F.col("rows") > 1).select(*cols, composite_key(cols).alias("value"), "rows")


def orphans(child: DataFrame, cols: Sequence[str], parent: DataFrame, parent_cols: Sequence[str],
            each_once: bool = False) -> DataFrame:
    """Child rows whose non-null reference has no parent row of equal value.

    References containing a NULL pass.  The distinct references are tested
    first (partial aggregation collapses a hot value map-side), and only the
    missing ones are joined back to the child rows.  With ``each_once`` they
    are returned themselves, as (cols, rows), and the child is read only once.
    """
    # The counts lie by these columns already, so a merge join only moves the parents' keys.  A broadcast would be chosen
    # by the size of their files, and sorted keys take far more room in memory.
    keys = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)]).hint("merge")
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_p{i}") for i, c in enumerate(cols)])
    missing = value_counts(child, cols).join(keys, same, "left").where(F.col("_p0").isNull()).select(*cols, "rows")
    return missing if each_once else child.join(missing, list(cols), "left_semi").select(*child.columns)


def orphans_in_columns(child: DataFrame, id_cols: Sequence[str], cols: Sequence[str], parent: DataFrame,
                       parent_col: str) -> DataFrame:
    """(ids, column_name, value) for references in any of ``cols`` with no parent row.

    Several columns referring to the same parent are tested in one scan of the
    child: the columns are unpivoted, the distinct values judged once against
    the parent keys, and the missing ones joined back.  Without ``id_cols``
    nothing is joined back: each missing value comes once per column, with the
    number of ``rows`` that hold it.
    """
    if not id_cols:
        lost = [orphans(child, [c], parent, [parent_col], each_once=True).select(F.lit(c).alias("column_name"), F.col(c).alias("value"), "rows") for c in cols]
        return reduce(DataFrame.unionByName, lost)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    rows = child.select(*id_cols, F.inline(pairs)).where(F.col("value").isNotNull())
    keys = parent.select(F.col(parent_col).alias("value")).distinct()
    missing = rows.select("value").distinct().join(keys, "value", "left_anti")
    return rows.join(missing, "value", "left_semi").select(*id_cols, "column_name", "value")


def missing_role(df: DataFrame, id_cols: Sequence[str], checks: Mapping[str, str], dim: DataFrame,
                 key: str, attr: str, known_only: bool) -> DataFrame:
    """(ids, column_name, value) where the named dimension row lacks the expected attribute.

    ``checks`` maps a column to the attribute value its dimension row must
    have.  With ``known_only`` a name absent from the dimension passes (it is
    a reference fault); otherwise it fails too.  The distinct (name, wanted
    attribute) pairs are judged first and joined back, so a hot name is
    combined map-side rather than shuffled row by row against the dimension.
    Without ``id_cols`` nothing is joined back: each such name comes once per
    column, with the number of ``rows`` that hold it.
    """
    if not id_cols:
        bad = []
        for c, wanted in checks.items():
            fits = dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(F.max(F.col(attr).eqNullSafe(wanted)).alias("_fits"))
            judged = value_counts(df, [c]).join(fits, F.col(c) == F.col("_k"), "inner" if known_only else "left")
            bad.append(judged.where(~F.coalesce("_fits", F.lit(False))).select(F.lit(c).alias("column_name"), F.col(c).alias("value"), "rows"))
        return reduce(DataFrame.unionByName, bad)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(v).alias("_want"))
                      for c, v in checks.items()])
    rows = df.select(*id_cols, F.inline(pairs)).where(F.col("value").isNotNull())
    having = dim.select(F.col(key).alias("_k"), F.col(attr).alias("_a")).distinct()
    wanted = rows.select("value", "_want").distinct()
    bad = wanted.join(having, (F.col("value") == F.col("_k")) & (F.col("_want") == F.col("_a")), "left_anti")
    if known_only:
        names = dim.select(F.col(key).alias("_k")).distinct()
        bad = bad.join(names, F.col("value") == F.col("_k"), "left_semi")
    return rows.join(bad, ["value", "_want"], "left_semi").select(*id_cols, "column_name", "value")
