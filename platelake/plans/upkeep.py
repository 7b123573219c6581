"""Maintenance jobs for staged frames and lake tables. None modifies its input in place."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    unix_date,
    xxhash64,
)

from platelake.functions.times import parse_event_time, utc_day
from platelake.operators.joins import broadcast_if_small, join_null_safe
from platelake.runtime import run_in_parallel, literal_table, materialize
from platelake.schemas import BOOLEAN, DATE, FRAME, INT, LONG, record
from platelake.sources.lake import id_column, read_lake, union_tables, with_event_date
from platelake.sources.partitioned import (
    read_parquet,
    count_rows_and_files,
    count_rows_by_day,
    save,
    write_partitioned,
)
from platelake.storage import Location

ROWS_PER_FILE = 4_000_000
# Each task sorts the frames of one file, and a nested frame takes about 1 KB of memory.
FRAMES_PER_FILE = 50_000

_LOG_ID_COLUMNS = ("source", "frame_id", "timestamp")
_LOG_COLUMNS = (*_LOG_ID_COLUMNS, "plates")
_DAY_SIZE = record(event_date=DATE, rows_before=LONG)
_DAY_FILES = record(day=INT, first_file=INT, files=INT, flooded=BOOLEAN)


def drop_replayed_frames(
    frames: DataFrame, staging: str, frames_per_file: int = FRAMES_PER_FILE
) -> DataFrame:
    """Deduplicate and stage logs, with their earliest `received_at`, `last_received` and `copies`.

    Logs are compared by full content, not by hash or ID, as cameras reuse frame IDs and timestamps.
    Frames are shuffled directly to the task that writes their file and are deduplicated there.
    """
    deliveries = frames.select(
        *FRAME.names,
        col("received_at").alias("last_received"),
        lit(1).cast(LONG).alias("copies"),
        utc_day(parse_event_time()).alias("event_date"),
    )
    deduplicated = _first_arrivals(
        _partition_by_output_file(deliveries, frames_per_file)
    )
    return save(
        deduplicated.select(*deliveries.columns), staging, "event_date", rebalance=False
    )


def _partition_by_output_file(deliveries: DataFrame, frames_per_file: int) -> DataFrame:
    """Repartition to one partition per output `file`, colocating duplicates.

    Each day's file count scales with its frame count. A day is flagged as skewed (`flooded`) if
    more than `frames_per_file` frames share the same ID columns.
    """
    day = unix_date("event_date").alias("day")
    key_counts = deliveries.groupBy(day, xxhash64(*_LOG_ID_COLUMNS)).count()
    day_stats = (
        key_counts.groupBy("day")
        .agg(F.sum("count"), F.max("count") > frames_per_file)
        .collect()
    )
    layout, total_files = [], 0
    for epoch_day, frame_count, is_skewed in day_stats:
        file_count = math.ceil(frame_count / frames_per_file)
        layout.append((epoch_day, total_files, file_count, is_skewed))
        total_files += file_count

    # Safe to broadcast: the table has only one row per day.
    layout_df = broadcast(literal_table(deliveries.sparkSession, _DAY_FILES, layout))
    file_id = col("first_file") + pmod(F.hash(*_LOG_COLUMNS), "files")
    assigned = join_null_safe(deliveries.select("*", day), layout_df, ["day"]).select(
        *deliveries.columns, file_id.alias("file"), "flooded"
    )
    if any(is_skewed for *_, is_skewed in day_stats):
        assigned = assigned.filter("NOT flooded").unionByName(
            _deduplicate_deliveries(assigned.filter("flooded"))
        )
    return assigned.drop("flooded").repartitionById(max(total_files, 1), "file")


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Pre-aggregate duplicates map-side. Adds a shuffle, but no task gets all rows of a hot key."""
    return deliveries.groupBy("event_date", "file", "flooded", *_LOG_COLUMNS).agg(
        F.min("received_at").alias("received_at"),
        F.max("last_received").alias("last_received"),
        F.sum("copies").alias("copies"),
    )


def _first_arrivals(dealt: DataFrame) -> DataFrame:
    """Return the earliest delivery of each log.

    Uses a window because it shares its sort with the write; an aggregation needs more memory.
    """
    log_window = Window.partitionBy("event_date", "file", *_LOG_COLUMNS).orderBy(
        asc_nulls_last("received_at")
    )
    unbounded_window = log_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "arrival": row_number().over(log_window),
        "last_received": F.max("last_received").over(unbounded_window),
        "copies": F.sum("copies").over(unbounded_window),
    }
    return dealt.withColumns(window_columns).filter("arrival = 1")


def compact_lake(
    spark: SparkSession, root: str, destination: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite the lake to `destination`, compacting each day's files and dropping duplicate rows.

    Returns `rows_before`, `rows_after` and `files_after` per table and day.
    """
    if Location(spark, root).uri == Location(spark, destination).uri:
        raise ValueError("a lake cannot be compacted onto itself")
    lake = read_lake(spark, root)
    reports = run_in_parallel(
        spark,
        lambda name: _compact_table(lake[name], f"{destination}/{name}", rows_per_file),
        lake,
    )
    return union_tables(dict(zip(lake, reports)))


def _compact_table(table: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    spark = table.sparkSession
    df = with_event_date(table)
    rows_by_day = count_rows_by_day(df)
    input_counts = literal_table(spark, _DAY_SIZE, list(rows_by_day.items()))

    file_count = ceil(col("rows_before") / rows_per_file)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(rows_by_day.values()) // rows_per_file,
    )
    # Safe to broadcast: the table has only one row per day.
    repartitioned = (
        join_null_safe(df.distinct(), broadcast(input_counts), ["event_date"])
        .repartition(
            num_partitions, "event_date", pmod(xxhash64(id_column(table)), file_count)
        )
        .drop("rows_before")
    )
    write_partitioned(repartitioned, path, "event_date", rebalance=False)

    output_counts = count_rows_and_files(
        read_parquet(spark, path, df.schema), "event_date"
    )
    return join_null_safe(
        input_counts, output_counts, ["event_date"]
    ).withColumnsRenamed({"rows": "rows_after", "files": "files_after"})


def repair_swapped_columns(cars: DataFrame, models: DataFrame) -> DataFrame:
    """Fix rows whose `plateText` and `make` are swapped, and flag them as `repaired`.

    A row is swapped if its `make` is not a known make from `models`, and its `plateText` either is
    a known make or is null while `make` is not.
    """
    known_makes = broadcast_if_small(
        materialize(models.selectExpr("make AS known").dropna().distinct())
    )
    flagged = cars
    for column, flag in (("plateText", "text_is_make"), ("make", "make_is_make")):
        joined = flagged.join(known_makes, col(column) == col("known"), "left")
        flagged = joined.withColumn(flag, isnotnull("known")).drop("known")
    is_swapped = "NOT make_is_make AND (text_is_make OR (plateText IS NULL AND make IS NOT NULL))"
    repairs = {
        "plateText": expr("if(repaired, make, plateText)"),
        "make": expr("if(repaired, plateText, make)"),
    }
    repaired = flagged.withColumn("repaired", expr(is_swapped)).withColumns(repairs)
    return repaired.select(*cars.columns, "repaired")
