"""Entry points that run the vehicle analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from platelake.sources.datasets import load_cameras, load_frames
from platelake.vehicles import identities, movement, profiles, tracks, variants


def vehicle_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits for each plate and camera, with their durations."""
    return movement.vehicle_visits(load_frames(spark, data_dir))


def vehicle_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's color, body style and make by majority vote."""
    return profiles.vehicle_profiles(
        load_frames(spark, data_dir, ["plate_text", *profiles.APPEARANCE_COLUMNS])
    )


def camera_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hop counts and travel time quantiles between cameras."""
    return movement.camera_travel_times(load_frames(spark, data_dir))


def returning_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention, grouping plates by the week they were first seen."""
    return movement.returning_vehicles(load_frames(spark, data_dir))


def implausible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates seen at two distant cameras too quickly for one vehicle."""
    return movement.implausible_travel(
        load_frames(spark, data_dir), load_cameras(spark, data_dir)
    )


def plate_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each plate text to the most likely correct text in its cluster of variants."""
    return variants.plate_variant_clusters(load_frames(spark, data_dir))


def track_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track of overlapping car bounding boxes."""
    return tracks.track_vehicles(load_frames(spark, data_dir))


def resolve_vehicle_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every detection to a physical vehicle."""
    frames = load_frames(spark, data_dir)
    cameras = load_cameras(spark, data_dir)
    return identities.resolve_vehicle_identities(frames, cameras)
