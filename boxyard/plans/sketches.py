"""Approximate aggregates with stated error bounds, merged map-side.

Each sketch is a partial aggregate: every task summarises its rows, and only
the small summaries cross the shuffle, so a place, collector or cheese that
holds a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.sources.tables import load

# log2 of the HLL register count: 2^14 registers give about 0.8% relative
# standard error, and the sketch keeps exact coupon lists for small sets.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_collectors_per_place(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct collectors per place (found_place trimmed and lower-cased).

    A DataSketches HLL sketch per place: within a few tenths of a percent at
    high counts, and in its list mode exact for small sets.
    """
    box = load(spark, folder).box
    rows = box.where(F.col("found_place").isNotNull()).select(
        F.lower(F.trim(F.col("found_place"))).alias("place"), "collector")
    sk = rows.groupBy("place").agg(F.hll_sketch_agg("collector", HLL_LG_K).alias("_sk"))
    return sk.select("place", F.round(F.hll_sketch_estimate("_sk")).cast("long").alias("collectors"))


def volumes(box: DataFrame) -> DataFrame:
    ok = (F.col("depth") >= 0) & (F.col("height") >= 0) & (F.col("width") >= 0)
    vol = F.col("depth").cast("long") * F.col("height").cast("long") * F.col("width").cast("long")
    return box.where(ok).select("collector", "organizer", vol.alias("volume"))


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of box volume per collector (rank error under 0.01%)."""
    v = volumes(load(spark, folder).box)
    q = F.percentile_approx("volume", [0.5, 0.9], QUANTILE_ACCURACY)
    g = v.groupBy("collector").agg(F.count(F.lit(1)).alias("boxes"), q.alias("_q"))
    return g.select("collector", "boxes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitter_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Cheeses named on at least ``share`` of box_product rows, with their counts.

    The count per name is a two-phase grouped aggregate (exact, so well inside
    the allowed error); the threshold is a one-row scalar subquery on the
    total, so nothing is collected to the driver.
    """
    bp = load(spark, folder).box_product
    counts = bp.groupBy(F.col("product_name").alias("name")).agg(F.count(F.lit(1)).alias("occurrences"))
    total = bp.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("occurrences") >= F.lit(share) * total)
