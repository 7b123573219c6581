"""Dashboard queries over a dataset directory. Outputs go to the shared working directory."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from platelake.analytics import accuracy, confidence, mix, rollup, sketches, traffic
from platelake.functions.times import PERIODS, period_bounds
from platelake.runtime import work_dir
from platelake.sources.datasets import (
    load_as_stored,
    load_cameras,
    load_frames,
    load_reviews,
)
from platelake.sources.partitioned import save
from platelake.sources.staging import write_by_day


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily, weekly and monthly dashboard tables and read them back."""
    root = work_dir(spark, "dashboard")
    rollup.refresh_dashboard(
        load_frames(spark, data_dir, rollup.DIMENSIONS.values()), root
    )
    return rollup.read_dashboard(spark, root)


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 2),
    last_day: date = date(2025, 1, 7),
) -> DataFrame:
    """Build the dashboard as of `first_day`, refresh the range from all frames, and return it."""
    frames = load_frames(spark, data_dir, rollup.DIMENSIONS.values())
    staging = work_dir(spark, "staging")
    root = work_dir(spark, "dashboard")
    before_cutoff = col("received_at") < datetime.combine(
        first_day, time(), timezone.utc
    )
    rollup.refresh_dashboard(frames.filter(before_cutoff), root)
    write_by_day(frames, staging)
    rollup.refresh_days(spark, staging, root, first_day, last_day)

    period_starts = [
        when(col("period") == period, period_bounds(first_day, period)[0])
        for period in PERIODS
    ]
    is_refreshed = col("period_start").between(coalesce(*period_starts), last_day)
    return rollup.read_dashboard(spark, root).withColumn("refreshed", is_refreshed)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames, detections and distinct plates per site and hour."""
    return traffic.hourly_traffic(
        load_frames(spark, data_dir), load_cameras(spark, data_dir)
    )


def surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's daily count of received frames with its baseline."""
    return traffic.surge_days(
        load_frames(spark, data_dir), load_cameras(spark, data_dir)
    )


def lane_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed statistics per camera and lane from the v2 recognizer logs."""
    return traffic.lane_speeds(load_as_stored(spark, data_dir, "frame_logs_v2"))


def top_make_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common models per month and issuing country."""
    attributes = ("plate_text", "country_code", "make", "model")
    return mix.top_make_models(load_frames(spark, data_dir, attributes))


def country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issuing country's weekly share of a site's traffic."""
    frames = load_frames(spark, data_dir, ["country_code"])
    return mix.country_mix(frames, load_cameras(spark, data_dir))


def vehicle_mix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by body style, colour and make, with all subtotals."""
    attributes = ("plate_text", "body_style", "color", "make")
    return mix.vehicle_mix_totals(load_frames(spark, data_dir, attributes))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each of the recognizer's six confidence measures."""
    frames = load_frames(spark, data_dir, confidence.CONFIDENCE_COLUMNS.values())
    return confidence.confidence_histogram(frames)


def confidence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week plate confidence drift per camera."""
    return confidence.confidence_drift(load_frames(spark, data_dir))


def candidate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the first candidate does not have the highest confidence."""
    return confidence.candidate_order_audit(load_frames(spark, data_dir))


def box_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plate and car bounding box statistics per camera."""
    return confidence.box_geometry(load_frames(spark, data_dir))


def recognition_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accuracy per camera, correcting for oversampling of low-confidence reads."""
    frames = load_frames(spark, data_dir, ["plate_confidence"])
    return accuracy.recognition_accuracy(frames, load_reviews(spark, data_dir))


def character_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recognizer's character confusion counts and rates."""
    return accuracy.character_confusions(load_reviews(spark, data_dir))


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per site and day, then merge them to estimate distinct plates per period."""
    frames = load_frames(spark, data_dir)
    cameras = load_cameras(spark, data_dir)
    daily_sketches = sketches.daily_plate_sketches(frames, cameras)
    return sketches.approx_distinct_plates(
        save(daily_sketches, work_dir(spark, "plate-sketches"))
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate plate confidence quantiles per camera."""
    return sketches.approx_confidence_quantiles(load_frames(spark, data_dir))


def frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent plate texts (heavy hitters) per camera."""
    return sketches.frequent_plates(load_frames(spark, data_dir))
