"""Correcting stated confidence by how often forecasts of that confidence came true."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.functions.labels import finite


def recalibrate(log: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Forecasts with ``calibrated_confidence``, from 0 to 1.

    The correction is the curve that never falls and lies closest to the outcomes in the accuracy ``log``, with straight
    lines between logged confidences.  Repeated log rows count once.  It is null for a forecast whose confidence is
    missing or not finite, and for all if the log has no usable row.

    Outcomes are summed per confidence first.  The curve has at most about n^(2/3) steps for n log rows, so it stays small.
    """
    hit = F.coalesce(F.col("correct"), F.lit(False)).cast("double")
    outcomes = log.distinct().where(finite("confidence").isNotNull()).groupBy("confidence").agg(
        F.avg(hit).alias("hit_rate"), F.count("*").cast("double").alias("logged"))
    if outcomes.isEmpty():
        return forecasts.withColumn("calibrated_confidence", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="confidence", labelCol="hit_rate", weightCol="logged", predictionCol="_expected").fit(outcomes)
    usable = finite("confidence")
    asked = forecasts.withColumn("_asked", F.coalesce(usable, F.lit(0.0)))
    # Rounding keeps the last bits of the straight lines from putting a higher confidence below a lower one.
    share = F.least(F.greatest(F.round("_expected", 12), F.lit(0.0)), F.lit(1.0))
    return curve.setFeaturesCol("_asked").transform(asked).withColumn(
        "calibrated_confidence", F.when(usable.isNotNull(), share)).drop("_asked", "_expected")
