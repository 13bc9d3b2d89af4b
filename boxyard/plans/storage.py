"""Snapshot persistence job: save the six tables without overwriting, read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxyard.session import new_run_folder
from boxyard.sources.schema import WAREHOUSE
from boxyard.sources.snapshot import save_and_reload
from boxyard.sources.tables import load


def snapshot_save_reload(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each of the six tables under ``target`` unless already there; count rows read back.

    Without a ``target`` a fresh folder under the checkpoint root is used, so
    every table is written by this run.
    """
    t = load(spark, folder)
    target = target or new_run_folder(spark, "snapshot_save_reload")
    return save_and_reload(spark, {n: t[n] for n in WAREHOUSE}, target)
