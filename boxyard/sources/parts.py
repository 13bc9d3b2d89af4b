"""Tables saved in parts, one for each value of a column, of which only those that change are written anew.

Each save writes a numbered folder with its parts and a list of all parts of the table and the folder that holds each.
The last complete list says what the table is.  So nothing is overwritten, readers never see half a change, and the
files of other parts stay as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_parts(df: DataFrame, column: str, path: str) -> DataFrame:
    """Save a new table below ``path`` in one part per value of ``column``, which has no nulls; returns its parts."""
    return _save(df, column, path, 0, None)


def replace_parts(df: DataFrame, column: str, path: str, parts: DataFrame, values: DataFrame) -> DataFrame:
    """Give the parts of ``values`` the rows of ``df``, which has no others; a part without rows is gone.

    ``parts`` is what the last save returned; returns the parts after this one.
    """
    number = parts.agg(F.max("folder")).first()[0] + 1
    return _save(df, column, path, number, parts.join(values, column, "left_anti"))


def read_parts(spark: SparkSession, schema, column: str, path: str, parts: DataFrame) -> DataFrame:
    """The rows of the given parts; others are not read."""
    out = spark.createDataFrame([], schema)
    for row in parts.select("folder").distinct().collect():  # one for each save that still holds a part
        held = spark.read.schema(schema).parquet(os.path.join(path, str(row.folder), "rows"))
        wanted = parts.where(F.col("folder") == row.folder).select(column)
        out = out.unionByName(held.join(wanted, column, "left_semi").select(*out.columns))
    return out


def _save(df: DataFrame, column: str, path: str, number: int, others: DataFrame | None) -> DataFrame:
    spark, folder = df.sparkSession, os.path.join(path, str(number))
    # Rebalancing gives small parts one file each and splits large ones.
    df.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(os.path.join(folder, "rows"))
    rows = spark.read.schema(df.schema).parquet(os.path.join(folder, "rows"))
    listed = rows.select(column).distinct().withColumn("folder", F.lit(number))
    listed = listed if others is None else others.unionByName(listed)
    listed.write.parquet(os.path.join(folder, "parts"))
    return spark.read.schema(listed.schema).parquet(os.path.join(folder, "parts"))
