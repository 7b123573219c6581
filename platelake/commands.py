"""Jobs exposed as CLI subcommands. Each parameter after `spark` becomes an option."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platelake import schemas
from platelake.analytics import rollup
from platelake.functions.times import PERIODS
from platelake.operators.filters import DEFAULT_LIMIT, json_records
from platelake.plans import (
    build,
    erasure,
    incremental,
    plate_registry,
    retention,
    upkeep,
)
from platelake.quality import validation
from platelake.registry import dataset_queries
from platelake.serving import answers
from platelake.serving import lookup as lookups
from platelake.sources import catalog, inferred, raw
from platelake.sources.lake import read_lake
from platelake.sources.partitioned import read_parquet
from platelake.sources.spool import read_files
from platelake.sources.staging import read_staging, stage_files
from platelake.streaming import alerts, ingest, stays, traffic, watchlist
from platelake.streaming.base import await_all, read_parquet_stream


def land(
    spark: SparkSession,
    spool: str,
    raw_zone: str,
    pattern: str = raw.LOG_PATTERN,
    folder: str = raw.LOG_FOLDER,
) -> DataFrame:
    """Ingest log files from a spool directory into the raw zone."""
    return raw.land_raw_logs(
        read_files(spark, spool, pattern), raw_zone, pattern, folder
    )


def stage(spark: SparkSession, raw_zone: str, staging: str, quarantine: str) -> None:
    """Convert raw JSON logs to nested Parquet and quarantine corrupt files."""
    stage_files(raw.read_latest_objects(spark, raw_zone), staging, quarantine)


def stage_inferred(
    spark: SparkSession,
    raw_zone: str,
    staging: str,
    quarantine: str,
    pattern: str = raw.LOG_PATTERN,
) -> DataFrame:
    """Stage raw logs with an inferred schema that preserves all fields, and show the schema."""
    files = raw.read_latest_objects(spark, raw_zone)
    staged = inferred.stage_with_inferred_schema(files, staging, quarantine, pattern)
    return inferred.leaf_summary(staged)


def build_lake(spark: SparkSession, staging: str, lake: str) -> DataFrame:
    """Flatten staged frames into the six lake tables, overwriting existing data."""
    build.build_lake(spark, staging, lake)
    return validation.row_counts(read_lake(spark, lake))


def build_evolved_lake(
    spark: SparkSession, staging: Sequence[str], lake: str
) -> DataFrame:
    """Build the six lake tables from multiple staging directories with different schemas."""
    build.build_evolved_lake(spark, staging, lake)
    return validation.row_counts(read_lake(spark, lake))


def raw_to_lake(
    spark: SparkSession,
    spool: str,
    raw_zone: str,
    staging_zone: str,
    lake: str,
    run_id: str,
) -> DataFrame:
    """Ingest, stage, build and validate. Reuse the run ID to resume an interrupted run."""
    zones = build.Zones(raw_zone, staging_zone, lake)
    return build.raw_to_lake(read_files(spark, spool), zones, run_id)


def merge_load(spark: SparkSession, staging: str, lake: str, load_no: int) -> None:
    """Merge a numbered incremental load of staged frames into the lake."""
    incremental.LakeLoader(lake).merge(read_staging(spark, staging), load_no)


def replace_days(spark: SparkSession, staging: str, lake: str, table: str) -> DataFrame:
    """Overwrite a lake table's partitions for the dates present in the staged frames."""
    return incremental.replace_lake_days(read_staging(spark, staging), lake, table)


def update_registry(
    spark: SparkSession, staging: str, registry: str, load_no: int
) -> None:
    """Upsert a numbered incremental load of staged frames into the plate registry."""
    plate_registry.upsert_plate_registry(
        read_staging(spark, staging), registry, load_no
    )


def compact(spark: SparkSession, lake: str, destination: str) -> DataFrame:
    """Write a deduplicated copy of the lake, compacting the files in each date partition."""
    return upkeep.compact_lake(spark, lake, destination)


def erase(
    spark: SparkSession, requests: str, staging: Sequence[str], lake: str
) -> DataFrame:
    """Apply a table of plate erasure requests to staging and the lake, in place."""
    tables = {path: path for path in [*staging, f"{lake}/car", f"{lake}/plate"]}
    return erasure.erase_plates(
        read_parquet(spark, requests, schemas.ERASURE_REQUEST), tables
    )


def validate(spark: SparkSession, lake: str) -> DataFrame:
    """Validate the lake's columns, row counts and car-to-body-style referential integrity."""
    return validation.validate_lake(spark, lake)


def check_days(
    spark: SparkSession, lake: str, destination: str, days: Sequence[date] = ()
) -> DataFrame:
    """Run data quality checks for the given days (default: all) and record results and alerts."""
    return validation.record_daily_quality(read_lake(spark, lake), destination, days)


def register(spark: SparkSession, lake: str, database: str) -> None:
    """Register the lake tables in the SQL catalog, or discover their new partitions."""
    catalog.register_lake(spark, lake, database)


def lookup(
    spark: SparkSession,
    lake: str,
    table: str,
    filters: str = "{}",
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return rows matching a JSON object of equality filters, as JSON records."""
    table_df = lookups.open_for_lookup(spark, lake, table)
    return json_records(lookups.lookup(table_df, table, json.loads(filters), limit))


def answer_requests(
    spark: SparkSession, requests: str, lake: str, destination: str
) -> DataFrame:
    """Process a table of logged lookup requests as a batch."""
    requests_df = read_parquet(spark, requests, schemas.LOOKUP_REQUEST)
    return answers.serve_lookups(
        requests_df, read_lake(spark, lake, lookups.SERVED_TABLES), destination
    )


def refresh_dashboard(
    spark: SparkSession, staging: str, dashboard: str, periods: Sequence[str] = PERIODS
) -> None:
    """Refresh the daily, weekly or monthly dashboard tables."""
    frames = read_staging(spark, staging, rollup.DIMENSIONS.values())
    rollup.refresh_dashboard(frames, dashboard, periods)


def refresh_days(
    spark: SparkSession,
    staging: str,
    dashboard: str,
    first_day: date,
    last_day: date,
    periods: Sequence[str] = PERIODS,
) -> None:
    """Refresh the dashboard periods that overlap a date range, reading only their logs."""
    rollup.refresh_days(spark, staging, dashboard, first_day, last_day, periods)


def retain(
    spark: SparkSession,
    raw_zone: str,
    active: str,
    aged_list: str,
    as_of: date,
    months: int = 1,
) -> None:
    """Copy the recent raw files to the active zone, and list the older ones."""
    policy = retention.RetentionPolicy(as_of, active_months=months)
    retention.retain_recent(
        raw.read_raw_zone(spark, raw_zone), policy, active, aged_list
    )


def archive_aged(
    spark: SparkSession, staging: str, active: str, archive: str, as_of: date
) -> DataFrame:
    """Copy staged frames to the active zone or the archive, and report expired days."""
    frames = read_staging(spark, staging)
    return retention.archive_aged(
        frames, retention.RetentionPolicy(as_of), active, archive
    )


def restore(
    spark: SparkSession, archive: str, destination: str, first_day: date, last_day: date
) -> None:
    """Restore a date range from the archive."""
    retention.restore_archived(spark, archive, destination, first_day, last_day)


def stream_land(
    spark: SparkSession, spool: str, raw_zone: str, interval: str = ""
) -> None:
    """Stream new log files from a spool directory into the raw zone."""
    await_all(ingest.stream_spool(spark, spool, raw_zone, interval=interval))


def stream_stage(
    spark: SparkSession, raw_zone: str, staging_zone: str, interval: str = ""
) -> None:
    """Stream new log files from the raw zone into staging."""
    files = read_parquet_stream(spark, f"{raw_zone}/objects", schemas.LOG_FILE)
    await_all(ingest.stream_to_staging(files, staging_zone, interval))


def stream_lake(
    spark: SparkSession, staging: str, lake: str, interval: str = ""
) -> None:
    """Stream staged frames into the six lake tables."""
    await_all(
        ingest.stream_to_lake(
            read_parquet_stream(spark, staging, schemas.FRAME), lake, interval
        )
    )


def stream_traffic(
    spark: SparkSession, staging: str, output: str, interval: str = ""
) -> None:
    """Count each camera's traffic in sliding windows."""
    frames = read_parquet_stream(spark, staging, schemas.FRAME)
    await_all(traffic.stream_traffic_windows(frames, output, interval))


def stream_stays(
    spark: SparkSession, staging: str, cameras: str, output: str, interval: str = ""
) -> None:
    """Track vehicle dwell times at each site."""
    frames = read_parquet_stream(spark, staging, schemas.FRAME)
    cameras_df = read_parquet(spark, cameras, schemas.CAMERA)
    await_all(stays.stream_site_stays(frames, cameras_df, output, interval=interval))


def stream_watchlist(
    spark: SparkSession, staging: str, requests: str, output: str, interval: str = ""
) -> None:
    """Notify callers when a plate they have looked up is detected."""
    frames = read_parquet_stream(spark, staging, schemas.FRAME)
    watchlist_df = watchlist.build_watchlist(
        read_parquet(spark, requests, schemas.LOOKUP_REQUEST)
    )
    await_all(watchlist.stream_watched_plates(frames, watchlist_df, output, interval))


def stream_alerts(
    spark: SparkSession, staging: str, output: str, interval: str = ""
) -> None:
    """Raise alerts for cameras with consecutive low-quality reads."""
    frames = read_parquet_stream(spark, staging, schemas.FRAME)
    await_all(alerts.stream_quality_alerts(frames, output, interval=interval))


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a dataset directory."""
    queries = dataset_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


COMMANDS = (
    land,
    stage,
    stage_inferred,
    build_lake,
    build_evolved_lake,
    raw_to_lake,
    merge_load,
    replace_days,
    update_registry,
    compact,
    erase,
    validate,
    check_days,
    register,
    lookup,
    answer_requests,
    refresh_dashboard,
    refresh_days,
    retain,
    archive_aged,
    restore,
    stream_land,
    stream_stage,
    stream_lake,
    stream_traffic,
    stream_stays,
    stream_watchlist,
    stream_alerts,
    query,
)
