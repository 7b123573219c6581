"""Main batch jobs: the staging-to-lake build and the end-to-end pipeline from raw files."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platelake.dictionary import TABLES
from platelake.plans.tables import detections_with_row_ids, table_rows
from platelake.quality.validation import CHECK_RESULT, row_counts, validate_lake
from platelake.runtime import materialized
from platelake.schemas import FRAME
from platelake.sources.evolution import read_evolved
from platelake.sources.lake import write_lake
from platelake.sources.partitioned import read_parquet, save
from platelake.sources.raw import (
    LOG_PATTERN,
    read_latest_objects,
    land_raw_logs,
    read_raw_zone,
)
from platelake.sources.staging import read_quarantine, read_staging, stage_files
from platelake.storage import Location

logger = logging.getLogger(__name__)


def build_lake(spark: SparkSession, staging: str, root: str) -> None:
    """Build the lake tables from the frames at `staging`. See `build_tables`."""
    build_tables(read_staging(spark, staging), root)


def build_evolved_lake(spark: SparkSession, stagings: Sequence[str], root: str) -> None:
    """Build the lake tables from staged logs with different schema versions.

    Each path is read with its stored schema, and fields are matched by name. Missing fields are
    filled with null, and the rest are cast to the lake's declared types.
    """
    build_tables(read_evolved(spark, {path: path for path in stagings}).to(FRAME), root)


def build_tables(frames: DataFrame, root: str) -> None:
    """Flatten frames into the six lake tables, overwriting those under `root`.

    The nested logs are read and flattened once; each table then reads only the columns it needs.
    A detection has the same id in all tables. The six writes are not a single transaction, but
    each is a full overwrite, so rerunning the job recovers from an interrupted run.
    """
    with materialized(
        detections_with_row_ids(frames, TABLES.values())
    ) as detections_df:
        tables = {
            name: table_rows(detections_df, table) for name, table in TABLES.items()
        }
        write_lake(frames.sparkSession, tables, root)


@dataclass(frozen=True)
class Zones:
    """Root paths of the raw, staging and lake zones."""

    raw: str
    staging: str
    lake: str

    @property
    def frames(self) -> str:
        return f"{self.staging}/frames"

    @property
    def quarantine(self) -> str:
        return f"{self.staging}/quarantine"

    @property
    def checks(self) -> str:
        return f"{self.lake}/checks"


def raw_to_lake(
    files: DataFrame, zones: Zones, run_id: str, pattern: str = LOG_PATTERN
) -> DataFrame:
    """Land and stage `files`, build and validate the lake, and return each step's output counts.

    Each step reads the previous step's output and overwrites its own. Rerunning with the same
    `run_id` resumes at the first incomplete step; a new id starts from the beginning.
    """
    spark = files.sparkSession
    steps: dict[str, Callable[[], object]] = {
        "land": lambda: land_raw_logs(files, zones.raw, pattern),
        "stage": lambda: stage_files(
            read_latest_objects(spark, zones.raw),
            zones.frames,
            zones.quarantine,
            pattern,
        ),
        "build": lambda: build_lake(spark, zones.frames, zones.lake),
        "validate": lambda: save(validate_lake(spark, zones.lake), zones.checks),
    }
    for name, step in steps.items():
        success_marker = Location(spark, f"{zones.lake}/_runs/{run_id}/{name}")
        if success_marker.exists():
            logger.info("Run %s has already finished step '%s'", run_id, name)
            continue
        step()
        success_marker.publish_text("")
    return _run_summary(spark, zones)


def _run_summary(spark: SparkSession, zones: Zones) -> DataFrame:
    outputs = {
        "landed": read_raw_zone(spark, zones.raw).select("object_key").distinct(),
        "staged": read_staging(spark, zones.frames),
        "quarantined": read_quarantine(spark, zones.quarantine),
    }
    checks = read_parquet(spark, zones.checks, CHECK_RESULT).filter(
        "check_name != 'columns'"
    )
    lake_counts = checks.selectExpr(
        "if(check_name = 'has_rows', table_name, 'orphans') AS item",
        "observed AS row_count",
    )
    return (
        row_counts(outputs)
        .selectExpr("table_name AS item", "row_count")
        .unionByName(lake_counts)
    )
