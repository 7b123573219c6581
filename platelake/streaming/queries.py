"""Streaming job entry points that replay a dataset directory and write to the shared work dir."""

from pyspark.sql import DataFrame, SparkSession

from platelake.dictionary import TABLES
from platelake.plans.incremental import read_merged
from platelake.quality.validation import daily_id_counts
from platelake.runtime import run_in_parallel, work_dir
from platelake.sources.datasets import (
    load_cameras,
    load_files,
    load_frames,
    load_requests,
)
from platelake.sources.raw import read_raw_zone
from platelake.sources.staging import read_staging, staged_overview
from platelake.streaming import alerts, ingest, stays, traffic, watchlist
from platelake.streaming.replay import replay


def stream_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files into the raw zone in arrival order and return one row per file."""
    files = load_files(spark, data_dir)
    raw_dir = work_dir(spark, "raw")
    replay(files, "modified_at", lambda stream: ingest.stream_raw_logs(stream, raw_dir))
    return read_raw_zone(spark, raw_dir).select(
        "path", "object_key", "modified_at", "size_bytes", "content_md5"
    )


def stream_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage files in arrival order and return one row per staged frame."""
    files = load_files(spark, data_dir)
    staging_dir = work_dir(spark, "staging")
    replay(
        files,
        "modified_at",
        lambda stream: ingest.stream_to_staging(stream, staging_dir),
    )
    return staged_overview(read_staging(spark, f"{staging_dir}/frames")).drop(
        "first_year"
    )


def stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load frames into the six lake tables and return daily row counts."""
    frames = load_frames(spark, data_dir)
    lake_dir = work_dir(spark, "lake")
    replay(
        frames, "received_at", lambda stream: ingest.stream_to_lake(stream, lake_dir)
    )
    tables = run_in_parallel(
        spark, lambda name: read_merged(spark, lake_dir, name), TABLES
    )
    return daily_id_counts(dict(zip(TABLES, tables)))


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic counts per camera in one-hour windows that slide every 15 minutes."""
    frames = load_frames(spark, data_dir)
    output = work_dir(spark, "traffic")
    replay(
        frames,
        "received_at",
        lambda stream: traffic.stream_traffic_windows(stream, output),
    )
    return traffic.read_traffic_windows(spark, output)


def stream_site_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finished and open stays for each vehicle and site."""
    frames = load_frames(spark, data_dir)
    cameras = load_cameras(spark, data_dir)
    output = work_dir(spark, "stays")
    replay(
        frames,
        "received_at",
        lambda stream: stays.stream_site_stays(stream, cameras, output),
    )
    return stays.read_site_stays(spark, output)


def stream_watched_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a notification for each sighting of a previously requested plate."""
    frames = load_frames(spark, data_dir)
    output = work_dir(spark, "watchlist")
    watched_plates = watchlist.build_watchlist(load_requests(spark, data_dir))
    replay(
        frames,
        "received_at",
        lambda stream: watchlist.stream_watched_plates(stream, watched_plates, output),
    )
    return watchlist.read_notifications(spark, output)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's runs of low-quality reads, with their alert and recovery times."""
    frames = load_frames(spark, data_dir)
    output = work_dir(spark, "alerts")
    replay(
        frames,
        "received_at",
        lambda stream: alerts.stream_quality_alerts(stream, output),
    )
    return alerts.read_quality_alerts(spark, output)
