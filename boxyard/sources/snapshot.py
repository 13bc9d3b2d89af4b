"""Persist tables to a folder without overwriting, and read them back typed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.session import new_run_folder
from boxyard.sources.tables import read_table, table_path


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a whole table stands at ``path``; a write that ended before its commit left none.

    Spark marks a whole table with ``_SUCCESS``; other writers leave data files and no ``_temporary`` folder.
    Data files beside that folder come from a commit that was cut, of which nobody can say what is missing.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(p):
        return False
    if not system.getFileStatus(p).isDirectory():
        return True
    names = {f.getPath().getName() for f in system.listStatus(p)}
    has_data = any(not n.startswith(("_", ".")) for n in names)
    if has_data and "_temporary" in names and "_SUCCESS" not in names:
        raise RuntimeError(f"the table at {path} was written in part; remove it first")
    return has_data or "_SUCCESS" in names


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, bool]:
    """Write each table as ``<folder>/<name>.parquet`` unless one already exists.

    An existing table stays untouched, as with ``CREATE TABLE IF NOT EXISTS``; a folder in which a write ended
    before its commit holds no table yet.  Returns, per table, whether this call wrote it.
    """
    written = {}
    for name, df in tables.items():
        path = table_path(folder, name)
        if df.sparkSession and _exists(df.sparkSession, path):
            written[name] = False
            continue
        df.write.mode("append").parquet(path)
        written[name] = True
    return written


def save_and_reload(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Save missing tables, read all back under the declared schema, and count rows read."""
    written = write_tables(tables, folder)
    parts = [read_table(spark, folder, n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows", F.lit(written[n]).alias("written"))
             for n in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to a new ``path`` and return it read back from there."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage.

    Unlike a checkpoint, the result has the size of its files.  After many rounds of joins, Spark's estimates for
    checkpoints grow so large that planning takes longer than the work.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
