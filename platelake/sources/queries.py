"""Queries that run the readers and writers on a dataset, writing to the shared work directory."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from platelake.functions.detection import attribute, total_detections
from platelake.functions.times import utc_day
from platelake.operators.detections import explode_detections, with_event_time
from platelake.runtime import union_all, work_dir
from platelake.sources import catalog, inferred, lake, raw, staging
from platelake.sources.datasets import load_files, table_path


def land_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the JSON files in a raw zone and return each key's latest version and failure count."""
    return raw.land_raw_logs(load_files(spark, data_dir), work_dir(spark, "raw"))


def sample_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 5% sample of each camera's JSON files and list the sampled files."""
    sample = raw.sample_log_files(
        load_files(spark, data_dir), work_dir(spark, "sample")
    )
    return sample.select("path", "source", "draw", "source_files")


def stage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the JSON files and read back one row per file, marked 'staged' or 'quarantined'."""
    staging_zone = work_dir(spark, "staging")
    frames_path = f"{staging_zone}/frames"
    quarantine_path = f"{staging_zone}/quarantine"
    staging.stage_logs(
        spark, table_path(data_dir, "log_files"), frames_path, quarantine_path
    )
    by_status = {
        "quarantined": staging.read_quarantine(spark, quarantine_path).select("path"),
        "staged": staging.staged_overview(
            staging.read_staging(spark, frames_path)
        ).drop("source"),
    }
    return union_all(
        df.withColumn("status", lit(status)) for status, df in by_status.items()
    )


def stage_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all JSON fields and return one row per leaf field, plus a count of corrupt files."""
    frames_path = work_dir(spark, "staging")
    quarantine_path = work_dir(spark, "quarantine")
    staged = inferred.stage_with_inferred_schema(
        load_files(spark, data_dir), frames_path, quarantine_path
    )
    corrupt_count = staging.read_quarantine(spark, quarantine_path).agg(
        count("*").alias("files")
    )
    return union_all([inferred.leaf_summary(staged), corrupt_count])


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged frames and detections per camera and event date."""
    return (
        with_event_time(staging.read_staging(spark, table_path(data_dir, "frame_logs")))
        .groupBy("source", utc_day("event_time").alias("event_date"))
        .agg(count("*").alias("frames"), total_detections().alias("detections"))
    )


def write_table(spark: SparkSession, data_dir: str, name: str = "car") -> DataFrame:
    """Write a copy of one lake table partitioned by day and read it back."""
    root = work_dir(spark, "lake")
    lake.write_table(lake.read_table(spark, data_dir, name), root, name)
    return lake.read_table(spark, root, name)


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all six lake tables on their common columns: row ID, frame ID and event time."""
    return lake.union_tables(
        {
            name: df.selectExpr(
                f"{lake.id_column(df)} AS row_id", "frame_id", "createDateTime"
            )
            for name, df in lake.read_lake(spark, data_dir).items()
        }
    )


def register_lake(
    spark: SparkSession, data_dir: str, added_from: date = date(2024, 11, 15)
) -> DataFrame:
    """Register a lake, add partitions from `added_from` onward, and count rows per day in SQL."""
    tables = lake.read_lake(spark, data_dir)
    root = work_dir(spark, "lake")
    database = f"lake_{uuid.uuid4().hex}"

    def write_partitions(predicate: Column) -> None:
        filtered = {
            name: lake.with_event_date(df).filter(predicate)
            for name, df in tables.items()
        }
        lake.write_lake(spark, filtered, root, replace="partitions")

    is_new_partition = coalesce(col("event_date") >= added_from, lit(False))
    write_partitions(~is_new_partition)
    schemas = {name: lake.with_event_date(df).schema for name, df in tables.items()}
    catalog.register_lake(spark, root, database, work_dir(spark, "database"), schemas)
    write_partitions(is_new_partition)
    catalog.recover_partitions(spark, database)

    statements = [
        f"""SELECT '{name}' AS table_name, event_date, count(*) AS row_count,
                   min({lake.id_column(df)}) AS min_id, max({lake.id_column(df)}) AS max_id
            FROM {catalog.quote_identifier(database, name)} GROUP BY event_date"""
        for name, df in tables.items()
    ]
    return spark.sql(" UNION ALL ".join(statements))
