"""Compare a Spark result with a DuckDB statement over the same parquet folder."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("worker", "box", "product", "slot", "box_product", "box_storage",
          "box_batch", "box_change", "rename_request", "removal_request",
          "customer", "orders", "lineitem", "nation", "part", "supplier")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    df = df[list(cols)].astype(object).where(pd.notna(df[list(cols)]), None)
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)), key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    for f in spark_df.schema.fields:
        if f.dataType.typeName() == "date":
            expected[f.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in expected[f.name]]
            got[f.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in got[f.name]]
    g, e = rows_of(got, cols), rows_of(expected, cols)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(f"{len(g)} vs {len(e)} rows; only spark: {sorted(gs - es, key=repr)[:5]}; "
                             f"only duckdb: {sorted(es - gs, key=repr)[:5]}")
