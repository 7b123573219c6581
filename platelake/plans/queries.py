"""Run the batch jobs on a dataset directory, writing outputs to the shared working directory."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from platelake.dictionary import CAR, EVENT_TIME, TABLES
from platelake.functions.detection import detection_count
from platelake.operators.detections import explode_detections
from platelake.operators.joins import join_null_safe
from platelake.plans import (
    build,
    erasure,
    incremental,
    plate_registry,
    retention,
    tables,
    upkeep,
    views,
)
from platelake.quality.validation import daily_contents, daily_counts
from platelake.runtime import run_in_parallel, work_dir
from platelake.sources.datasets import (
    load_as_stored,
    load_erasures,
    load_files,
    load_frames,
    table_path,
)
from platelake.sources.lake import (
    read_lake,
    read_table,
    without_event_date,
    write_table,
)
from platelake.sources.partitioned import read_parquet, save, small_scan_tasks
from platelake.sources.staging import well_formed_logs, write_by_day

AS_OF = date(2025, 1, 13)
LOAD_STARTS = (date(2024, 12, 1), date(2025, 1, 1))

_STAGING_TABLES = ("frame_logs", "frame_logs_v2")


def _write_and_read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    root = work_dir(spark, "lake")
    table = TABLES[name]
    write_table(
        transform(load_frames(spark, data_dir, table.columns.values())), root, name
    )
    return without_event_date(read_parquet(spark, f"{root}/{name}", table.schema))


def body_style_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bodyStyle table and read it back."""
    return _write_and_read_table(spark, data_dir, "bodyStyle", tables.body_style_table)


def color_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the color table and read it back."""
    return _write_and_read_table(spark, data_dir, "color", tables.color_table)


def make_model_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the makeModelYear table and read it back."""
    return _write_and_read_table(
        spark, data_dir, "makeModelYear", tables.make_model_year_table
    )


def country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country table and read it back."""
    return _write_and_read_table(spark, data_dir, "country", tables.country_table)


def car_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the car table and read it back."""
    return _write_and_read_table(spark, data_dir, "car", tables.car_table)


def plate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plate table and read it back."""
    return _write_and_read_table(spark, data_dir, "plate", tables.plate_table)


def build_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six tables from the staged frames and return daily row counts."""
    root = work_dir(spark, "lake")
    build.build_lake(spark, table_path(data_dir, "frame_logs"), root)
    return daily_counts(read_lake(spark, root))


def build_evolved_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six tables from both log schema versions and summarize each day partition."""
    root = work_dir(spark, "lake")
    build.build_evolved_lake(
        spark, [table_path(data_dir, name) for name in _STAGING_TABLES], root
    )
    return daily_contents(read_lake(spark, root))


def raw_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw files to a validated lake and return each step's output counts."""
    zones = build.Zones(*[work_dir(spark, zone) for zone in ("raw", "staging", "lake")])
    return build.raw_to_lake(load_files(spark, data_dir), zones, run_id="first")


def _raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_formed_logs(load_files(spark, data_dir))


def raw_log_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a report of the raw logs' nested schema and return the eight views side by side."""
    logs = _raw_logs(spark, data_dir)
    save(views.flattening_report(logs), work_dir(spark, "log-schema"))
    return views.all_views(logs)


def body_style_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract body styles from the raw files."""
    return views.body_style_view(explode_detections(_raw_logs(spark, data_dir)))


def color_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract colors from the raw files."""
    return views.color_view(explode_detections(_raw_logs(spark, data_dir)))


def make_model_year_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract makes, models and years from the raw files."""
    return views.make_model_year_view(explode_detections(_raw_logs(spark, data_dir)))


def car_box_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract car bounding boxes from the raw files."""
    return views.car_box_view(explode_detections(_raw_logs(spark, data_dir)))


def car_confidence_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract car confidence scores from the raw files."""
    return views.car_confidence_view(explode_detections(_raw_logs(spark, data_dir)))


def country_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract issuing countries from the raw files."""
    return views.country_view(explode_detections(_raw_logs(spark, data_dir)))


def plate_box_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plate texts and bounding boxes from the raw files."""
    return views.plate_box_view(explode_detections(_raw_logs(spark, data_dir)))


def plate_confidence_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plate texts and confidence scores from the raw files."""
    return views.plate_confidence_view(explode_detections(_raw_logs(spark, data_dir)))


def _split_into_loads(
    frames: DataFrame, load_starts: Sequence[date]
) -> Iterator[tuple[int, DataFrame]]:
    """Split frames into numbered loads by arrival time, at each UTC date in `load_starts`."""
    for load_no, cutoff in enumerate(load_starts, start=1):
        is_before_cutoff = col("received_at") < datetime.combine(
            cutoff, time(), timezone.utc
        )
        yield load_no, frames.filter(is_before_cutoff)
        frames = frames.filter(~is_before_cutoff)
    yield len(load_starts) + 1, frames


def merge_late_logs(
    spark: SparkSession, data_dir: str, load_starts: Sequence[date] = LOAD_STARTS
) -> DataFrame:
    """Load the car table incrementally and return each key with the `load_no` that inserted it."""
    root = work_dir(spark, "lake")
    loader = incremental.LakeLoader(root, [CAR.name], tag_rows=True)
    for load_no, frames in _split_into_loads(
        load_frames(spark, data_dir, CAR.columns.values()), load_starts
    ):
        loader.merge(frames, load_no)
    cars = incremental.read_merged(spark, root, CAR.name)
    return cars.select("plateText", "color", "bodyStyle", "make", EVENT_TIME, "load_no")


def upsert_plate_registry(
    spark: SparkSession, data_dir: str, load_starts: Sequence[date] = LOAD_STARTS
) -> DataFrame:
    """Upsert each load into the plate registry and return the final registry."""
    path = work_dir(spark, "registry")
    for load_no, frames in _split_into_loads(load_frames(spark, data_dir), load_starts):
        plate_registry.upsert_plate_registry(frames, path, load_no)
    return plate_registry.read_plate_registry(spark, path)


def replace_lake_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite affected partitions in a copy of the color table; return daily actions and stats."""
    root = work_dir(spark, "lake")
    write_table(read_table(spark, data_dir, "color"), root, "color")
    actions = incremental.replace_lake_days(load_frames(spark, data_dir), root, "color")
    daily_stats = (
        read_table(spark, root, "color")
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count("Name").alias("named_rows"),
            F.sum("Confidence").alias("confidence_sum"),
        )
    )
    return join_null_safe(actions, daily_stats, ["event_date"])


def drop_replayed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and stage the logs, and return them with their delivery times and counts."""
    logs = upkeep.drop_replayed_frames(
        load_frames(spark, data_dir), work_dir(spark, "staging")
    )
    return logs.select(
        "source",
        "frame_id",
        "timestamp",
        detection_count().alias("detections"),
        col("received_at").alias("first_received"),
        "last_received",
        "copies",
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into a new location and return row and file counts per table and day."""
    return upkeep.compact_lake(spark, data_dir, work_dir(spark, "lake"))


def repair_swapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the car table with swapped columns repaired, and return its rows."""
    lake = read_lake(spark, data_dir, ["car", "makeModelYear"])
    cars = upkeep.repair_swapped_columns(lake["car"], lake["makeModelYear"])
    write_table(cars.drop("repaired"), work_dir(spark, "lake"), "car")
    return cars.select("car_id", EVENT_TIME, "plateText", "make", "repaired")


def erase_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested plates from copies of staging and the lake; return a per-day report."""
    root = work_dir(spark, "copies")
    table_names = [*_STAGING_TABLES, "lake_car", "lake_plate"]

    def copy_table(name: str) -> None:
        if name in _STAGING_TABLES:
            with small_scan_tasks(spark):
                frames = load_as_stored(spark, data_dir, name)
                write_by_day(frames, f"{root}/{name}", rebalance=False)
        else:
            write_table(load_as_stored(spark, data_dir, name), root, name)

    run_in_parallel(spark, copy_table, table_names)
    table_paths = {name: f"{root}/{name}" for name in table_names}
    return erasure.erase_plates(load_erasures(spark, data_dir), table_paths)


def retain_recent(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Retain the last month of raw files and return their metadata."""
    files = load_files(spark, data_dir)
    policy = retention.RetentionPolicy(as_of)
    retained = retention.retain_recent(
        files, policy, work_dir(spark, "active"), work_dir(spark, "aged")
    )
    size_bytes = octet_length("content").cast("bigint").alias("size_bytes")
    return retained.select("path", "source", "log_date", size_bytes)


def archive_aged(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Split the frames by day into the active, archived and expired retention tiers."""
    frames = load_frames(spark, data_dir)
    policy = retention.RetentionPolicy(as_of)
    active_path = work_dir(spark, "active")
    archive_path = work_dir(spark, "archive")
    return retention.archive_aged(frames, policy, active_path, archive_path)


def restore_archived(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 28),
    last_day: date = date(2024, 12, 1),
    as_of: date = AS_OF,
) -> DataFrame:
    """Archive the aged frames, restore the given date range, and return the restored frames."""
    archive_path = work_dir(spark, "archive")
    restore_path = work_dir(spark, "restored")
    retention.write_archive(
        load_frames(spark, data_dir), retention.RetentionPolicy(as_of), archive_path
    )
    return retention.restore_archived(
        spark, archive_path, restore_path, first_day, last_day
    ).select(
        "log_date",
        "source",
        "frame_id",
        "timestamp",
        "received_at",
        detection_count().alias("detections"),
    )
