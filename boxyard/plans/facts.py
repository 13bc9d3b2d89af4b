"""Wide tables that reporting tools read, and what a change of text comparison would do to the keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.functions.text import fold_case_accents
from boxyard.plans.warehouse import FOREIGN_KEYS, PRIMARY_KEYS
from boxyard.session import new_run_folder
from boxyard.sources.schema import BOX_COLUMNS
from boxyard.sources.snapshot import write_and_reload
from boxyard.sources.tables import load


def strongest_cheese(t) -> DataFrame:
    """Per box_id its cheese of the highest intensity, ties by name; without a catalog cheese the least name alone."""
    held = t.box_product.join(t.product.withColumnRenamed("name", "product_name"), "product_name", "left")
    order = F.struct(F.col("intensity").isNull(), -F.col("intensity"), "product_name")
    best = held.groupBy("box_id").agg(F.min_by(F.struct("product_name", "origin", "intensity"), order).alias("cheese"))
    return best.select("box_id", "cheese.*")


def box_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each box with its crew, place in storage, status and strongest cheese; also written to a run folder."""
    t = load(spark, folder)
    stored = t.box_storage.dropDuplicates(["box_id"]).withColumn("_stored", F.lit(True))
    wide = t.box.dropDuplicates(["box_id"]).join(stored, "box_id", "left").join(strongest_cheese(t), "box_id", "left")
    worn, kept = F.col("wearer").isNotNull(), F.col("_stored").isNotNull()
    status = F.when(worn & kept, "both").when(worn, "worn").when(kept, "stored").otherwise("neither")
    wide = wide.select(*BOX_COLUMNS, status.alias("status"), "shelf", "rack", "product_name", "origin", "intensity")
    return write_and_reload(spark, wide, new_run_folder(spark, "box_facts"))


def verdicts_ignoring_case(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that would clash, and references that would find a parent, if case and accents did not count."""
    t, found = load(spark, folder), []
    text_keys = {n: cols[0] for n, cols in PRIMARY_KEYS.items() if len(cols) == 1}
    counted = {}
    for name, column in text_keys.items():
        values = t[name].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        values = values.withColumn("folded", fold_case_accents(F.col("value")))
        counted[name] = values.groupBy("folded").agg(F.count("*").alias("alike"))
        clashes = values.where("n = 1").join(counted[name].where("alike > 1"), "folded")
        found.append(clashes.select(F.lit("key").alias("kind"), F.lit(f"{name}.{column}").alias("column_name"), "value", (F.col("alike") - 1).alias("matches")))
    for child, columns, parent, _, _ in FOREIGN_KEYS:
        if parent in text_keys:
            named = t[child].select(F.col(columns[0]).alias("value")).where("value IS NOT NULL").distinct()
            orphans = named.join(t[parent].select(F.col(text_keys[parent]).alias("value")), "value", "left_anti")
            matched = orphans.withColumn("folded", fold_case_accents(F.col("value"))).join(counted[parent], "folded")
            found.append(matched.select(F.lit("reference").alias("kind"), F.lit(f"{child}.{columns[0]}").alias("column_name"), "value", F.col("alike").alias("matches")))
    return reduce(DataFrame.unionByName, found)
