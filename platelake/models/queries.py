"""Run the models on a dataset directory, writing outputs to the shared work directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platelake.models import (
    body_style,
    calibration,
    camera_clusters,
    forecast,
    misreads,
)
from platelake.runtime import work_dir
from platelake.sources.datasets import load_cameras, load_frames, load_reviews

TEST_FROM = date(2025, 1, 1)


def misread_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train the misread model, score all detections and return the scored reviews."""
    reviews = load_reviews(spark, data_dir)
    frames = load_frames(spark, data_dir)
    return misreads.misread_model(
        reviews, frames, work_dir(spark, "misreads"), test_from
    )


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated probability of a correct read for each plate confidence."""
    reviews = load_reviews(spark, data_dir)
    return calibration.calibrate_confidence(reviews, work_dir(spark, "calibration"))


def predict_body_style(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train the body style model, impute missing styles and return reviews with predictions."""
    reviews = load_reviews(spark, data_dir)
    frames = load_frames(spark, data_dir)
    return body_style.predict_body_style(
        reviews, frames, work_dir(spark, "styles"), test_from
    )


def cluster_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cameras into three clusters by daily traffic profile."""
    return camera_clusters.cluster_cameras(
        load_frames(spark, data_dir), work_dir(spark, "centres")
    )


def forecast_traffic(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2024, 11, 18),
    week_start: date = date(2025, 1, 6),
) -> DataFrame:
    """Forecast one week of hourly frame counts per site from the preceding weeks."""
    frames = load_frames(spark, data_dir)
    cameras = load_cameras(spark, data_dir)
    return forecast.forecast_traffic(frames, cameras, train_from, week_start)
