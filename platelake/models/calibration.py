"""Calibrate plate confidence scores to the probability of a correct read."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from platelake.functions.detection import attribute
from platelake.runtime import materialized
from platelake.sources.partitioned import save


def calibrate_confidence(reviews: DataFrame, output_path: str) -> DataFrame:
    """Fit the probability of a correct read as a non-decreasing function of confidence.

    Reviews are pre-aggregated by confidence, so the isotonic regression gets one weighted row per
    value. Writes the `mapping` and the `model` under `output_path` and returns the mapping. The
    model also interpolates between the reviewed confidence values.
    """
    counts = (
        reviews.filter("true_text IS NOT NULL")
        .groupBy(attribute("plate_confidence").alias("confidence"))
        .agg(
            count("*").alias("reviews"),
            expr("count_if(plate.text = true_text) AS correct"),
        )
        .filter("confidence BETWEEN 0 AND 100")
    )
    estimator = IsotonicRegression(
        featuresCol="confidence",
        labelCol="rate",
        weightCol="reviews",
        predictionCol="calibrated",
    )
    with materialized(counts) as points:
        model = estimator.fit(points.withColumn("rate", expr("correct / reviews")))
        model.write().overwrite().save(f"{output_path}/model")
        return save(model.transform(points), f"{output_path}/mapping")
