"""Readers for a dataset: a directory with one Parquet table per input, named `<table>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from platelake import schemas
from platelake.functions.detection import frame_schema
from platelake.sources.partitioned import read_as_stored, read_parquet


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{name}.parquet"


def load_frames(
    spark: SparkSession, data_dir: str, attributes: Iterable[str] = ()
) -> DataFrame:
    """Load the staged logs, optionally pruned to the fields needed for detection `attributes`."""
    return read_parquet(
        spark, table_path(data_dir, "frame_logs"), frame_schema(attributes)
    )


def load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log files awaiting ingestion."""
    return read_parquet(spark, table_path(data_dir, "log_files"), schemas.LOG_FILE)


def load_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the camera registry."""
    return read_parquet(spark, table_path(data_dir, "cameras"), schemas.CAMERA)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup service's request log."""
    return read_parquet(
        spark, table_path(data_dir, "lookup_requests"), schemas.LOOKUP_REQUEST
    )


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually reviewed detections."""
    return read_parquet(
        spark, table_path(data_dir, "plate_reviews"), schemas.PLATE_REVIEW
    )


def load_erasures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data erasure requests from plate owners."""
    return read_parquet(
        spark, table_path(data_dir, "erasure_requests"), schemas.ERASURE_REQUEST
    )


def load_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table by name, using the schema stored in its files."""
    return read_as_stored(spark, table_path(data_dir, name))
