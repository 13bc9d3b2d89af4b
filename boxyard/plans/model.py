"""Wear outcome model: will a newly registered box be worn rather than stored?

Boxes of earlier years, whose outcome is known, are the training rows.  Features are the dimensions, the volume, the
normalised place and the crew (collector, organizer), hashed into a fixed
width vector so the feature space does not grow with the number of workers
or places.  A class-weighted logistic regression is trained with Spark ML,
which fits by distributed gradient passes over the partitions; the model then
scores the registration batch.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxyard.functions.text import normalize_place
from boxyard.plans.intake import one_per_seq
from boxyard.sources.tables import load

# Slots for places and crew; dimensions have features of their own.  Fitting time grows with the width.
NUM_FEATURES = 1 << 14
CATEGORICAL = ["place", "collector", "organizer"]
NUMERIC = ["depth", "height", "width", "log_volume"]


def box_features(df: DataFrame) -> DataFrame:
    """Model inputs from box-shaped rows (dimensions clipped at 0, text normalised)."""
    dims = {c: F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double") for c in ("depth", "height", "width")}
    vol = dims["depth"] * dims["height"] * dims["width"]
    return df.select(*[c for c in df.columns if c not in dims],
                     *[v.alias(c) for c, v in dims.items()],
                     F.log1p(vol).alias("log_volume"),
                     F.coalesce(normalize_place(F.col("found_place")), F.lit("")).alias("place"))


def training_rows(past_box: DataFrame) -> DataFrame:
    """Past boxes with ``label`` 1.0 when worn, 0.0 when stored, and balancing weights; unknown outcomes are left out."""
    rows = box_features(past_box.where(F.col("worn").isNotNull()).dropDuplicates(["past_id"]))
    rows = rows.withColumn("label", F.col("worn").cast("double"))
    share = rows.agg(F.avg("label").alias("_p"))
    rows = rows.crossJoin(F.broadcast(share))
    w = F.when(F.col("label") == 1.0, 0.5 / F.col("_p")).otherwise(0.5 / (1 - F.col("_p")))
    return rows.withColumn("weight", w).drop("_p")


def fit(train: DataFrame) -> PipelineModel:
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="hashed", numFeatures=NUM_FEATURES, categoricalCols=CATEGORICAL)
    together = VectorAssembler(inputCols=["hashed", *NUMERIC], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=20, regParam=0.05, elasticNetParam=0.0)
    return Pipeline(stages=[hasher, together, lr]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(box_features(rows))
    return out.withColumn("p_worn", vector_to_array("probability")[1])


def wear_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per registration seq: the predicted probability that the box ends up worn, and the call."""
    t = load(spark, folder)
    model = fit(training_rows(t.past_box))
    batch = one_per_seq(t.box_batch).select("seq", "box_id", "found_place", "depth", "height", "width",
                                             "collector", "organizer")
    scored = score(model, batch)
    return scored.select("seq", "box_id", "p_worn", (F.col("p_worn") >= 0.5).alias("predicted_worn"))
