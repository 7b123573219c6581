"""Data quality queries for a dataset directory. Outputs go to the shared working directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platelake.dictionary import (
    CAR_BODY_STYLE,
    EVENT_TIME,
    KEYED_TABLES,
    PER_DETECTION_TABLES,
    TABLES,
)
from platelake.operators import joins
from platelake.quality import frames, integrity, profile, schema, validation
from platelake.runtime import work_dir
from platelake.sources.datasets import (
    load_as_stored,
    load_cameras,
    load_files,
    load_frames,
)
from platelake.sources.lake import read_lake


def _read_lake_by_export_name(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        TABLES[name].export_name: df for name, df in read_lake(spark, data_dir).items()
    }


def validate_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lake's column counts, that no table is empty and that each car has a body style."""
    return validation.validate_lake(spark, data_dir)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored lake table."""
    return validation.row_counts(read_lake(spark, data_dir))


def daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every day of the stored lake, and record the results and alerts."""
    return validation.record_daily_quality(
        read_lake(spark, data_dir), work_dir(spark, "quality")
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every leaf field in the stored schemas of the staged and lake tables."""
    staged_names = ("frame_logs", "frame_logs_v2")
    staged = {name: load_as_stored(spark, data_dir, name) for name in staged_names}
    return schema.schema_report(
        {**staged, **_read_lake_by_export_name(spark, data_dir)}
    )


def dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored lake's columns with the data dictionary."""
    return schema.dictionary_check(read_lake(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars that have no body style row with a matching name and time."""
    lake = read_lake(spark, data_dir, ["car", "bodyStyle"])
    orphans = joins.orphan_rows(lake["car"], lake["bodyStyle"], CAR_BODY_STYLE.on)
    return orphans.select(
        "car_id", "frame_id", "bodyStyle", "plateText", EVENT_TIME, "only_by_null"
    )


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for all four relations between the stored tables."""
    return integrity.integrity_check(read_lake(spark, data_dir))


def reconcile_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames whose row counts differ across the four per-detection tables."""
    return integrity.reconcile_lake_tables(
        read_lake(spark, data_dir, PER_DETECTION_TABLES)
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the stored car and plate tables."""
    return integrity.duplicate_key_check(read_lake(spark, data_dir, KEYED_TABLES))


def join_cars_and_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored cars and plates, keeping unmatched rows from both tables."""
    lake = read_lake(spark, data_dir, KEYED_TABLES)
    return integrity.join_cars_and_plates(lake["car"], lake["plate"])


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored lake column: nulls, distinct values, ranges and string lengths."""
    return profile.column_profile(_read_lake_by_export_name(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw timestamp with its format and parsed event time."""
    return frames.classify_timestamp_formats(load_frames(spark, data_dir))


def log_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the frames that violate a validation rule, and count them per camera and rule."""
    return frames.log_value_check(
        load_frames(spark, data_dir), work_dir(spark, "failing-frames")
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize log arrival delays per camera."""
    return frames.arrival_delays(load_frames(spark, data_dir))


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of clock skew, when a camera's event times are far from their arrival times."""
    return frames.clock_faults(load_frames(spark, data_dir))


def camera_outages(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 18),
    last_day: date = date(2025, 1, 12),
) -> DataFrame:
    """Find consecutive days when a registered camera had no logs."""
    staged = load_frames(spark, data_dir)
    cameras = load_cameras(spark, data_dir)
    return frames.camera_outages(staged, cameras, first_day, last_day)
