"""Typed scans: read each table under its declared column names and types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from boxyard.sources.schema import SCHEMAS, nullable_schema


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema; nothing is inferred.

    The explicit schema lets the parquet scan prune columns and push filters
    while refusing files whose types differ from the declaration.
    """
    return spark.read.schema(nullable_schema(name)).parquet(table_path(folder, name))


class Tables:
    """Lazily opened tables of one warehouse folder, by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def load(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
