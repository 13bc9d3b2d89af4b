"""Jobs on the sales tables: customers, their orders, and the lines of these."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.operators.declared import CASCADE, Reference, Spec, breaking_rows, delete_whole, without_deleted
from boxyard.session import new_run_folder
from boxyard.sources.snapshot import write_and_reload
from boxyard.sources.tables import table_path

SALES = ("customer", "orders", "lineitem")
KEEP_FROM = "2001-10-01 00:00:00"


def _open(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(table_path(folder, n)) for n in names}


def sales_spec(tables: dict[str, DataFrame]) -> Spec:
    """Keys and references of the sales tables; every column is required.  Deletes go from customers down to lines."""
    return Spec(
        keys={"customer": ("c_custkey",), "orders": ("o_orderkey",), "lineitem": ("l_orderkey", "l_linenumber")},
        required={t: tuple(tables[t].columns) for t in SALES},
        references=(
            Reference("customer", ("c_nationkey",), "nation", ("n_nationkey",)),
            Reference("orders", ("o_custkey",), "customer", ("c_custkey",), CASCADE),
            Reference("lineitem", ("l_orderkey",), "orders", ("o_orderkey",), CASCADE),
            Reference("lineitem", ("l_partkey",), "part", ("p_partkey",)),
            Reference("lineitem", ("l_suppkey",), "supplier", ("s_suppkey",))))


def sales_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales table and declared rule the number of rows that break it, 0 included.

    Writes the breaking rows, each with all rules that it breaks, to a quarantine under a fresh run folder.
    """
    tables = _open(spark, folder, *SALES, "nation", "part", "supplier")
    spec, run = sales_spec(tables), new_run_folder(spark, "sales_rule_report")
    found = []
    for name in SALES:
        broken = write_and_reload(spark, breaking_rows(tables, spec, name), table_path(os.path.join(run, "quarantine"), name))
        found.append(broken.select(F.lit(name).alias("table_name"), F.explode("broken_rules").alias("rule")))
    counts = reduce(DataFrame.unionByName, found).groupBy("table_name", "rule").agg(F.count("*").alias("breaking"))
    rules = spark.createDataFrame(spec.rules(), "table_name string, rule string")
    return rules.join(counts, ["table_name", "rule"], "left").fillna(0, ["breaking"])


def erase_customers(spark: SparkSession, folder: str, keep_from: str = KEEP_FROM) -> DataFrame:
    """Erase each customer with all orders and lines, or not at all if a line was shipped at or after ``keep_from``.

    Writes the three tables without the erased rows under a fresh run folder.
    """
    tables = _open(spark, folder, *SALES)
    spec, run = sales_spec(tables), new_run_folder(spark, "erase_customers")
    recent = {"lineitem": F.col("l_shipdate") >= F.lit(keep_from).cast("timestamp_ntz")}
    judged = write_and_reload(spark, delete_whole(tables, spec, "customer", recent), os.path.join(run, "verdicts"))
    for name, left in without_deleted(tables, spec, "customer", judged.where("erased").select("c_custkey")).items():
        left.write.parquet(table_path(run, name))
    return judged.select("c_custkey", "erased", "orders", F.col("lineitem").alias("lines"), "blocking")
