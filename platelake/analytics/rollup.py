"""Daily, weekly and monthly rollup tables for the dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from platelake.functions.detection import frame_schema
from platelake.functions.times import (
    PERIODS,
    days_between,
    period_bounds,
    period_start,
    utc_day,
)
from platelake.operators.detections import detections_with_valid_time
from platelake.runtime import run_in_parallel, materialized, union_all
from platelake.schemas import DATE, LONG, TEXT, record
from platelake.sources.partitioned import (
    read_days,
    read_parquet,
    replace_days,
    require_day_partitions,
    write_partitioned,
)
from platelake.sources.staging import STAGED_FRAME

# Maps each dashboard dimension to its detection attribute.
DIMENSIONS = {
    "bodyStyle": "body_style",
    "color": "color",
    "make": "make",
    "country": "country_name",
}

DASHBOARD_SCHEMA = record(
    period=TEXT,
    period_start=DATE,
    dimension=TEXT,
    label=TEXT,
    detections=LONG,
    frames=LONG,
)


def aggregate_daily_metrics(frames: DataFrame) -> DataFrame:
    """Count `detections` and distinct `frames` per `day`, `dimension` and `label`."""
    frame_keys = ["event_time", "source", "frame_id"]
    label_cols = [col(column).alias(name) for name, column in DIMENSIONS.items()]
    return (
        detections_with_valid_time(frames, *DIMENSIONS.values())
        .unpivot(frame_keys, label_cols, "dimension", "label")
        .groupBy(*frame_keys, "dimension", "label")
        .count()
        .groupBy(utc_day("event_time").alias("day"), "dimension", "label")
        .agg(F.sum("count").alias("detections"), count("*").alias("frames"))
    )


def period_rollup(daily_metrics: DataFrame, period: str) -> DataFrame:
    """Roll up the output of `aggregate_daily_metrics` to the given period.

    Distinct frame counts are additive because each frame belongs to exactly one day.
    """
    return daily_metrics.groupBy(
        lit(period).alias("period"),
        period_start(col("day"), period).alias("period_start"),
        "dimension",
        "label",
    ).agg(F.sum("detections").alias("detections"), F.sum("frames").alias("frames"))


def refresh_dashboard(
    frames: DataFrame, root: str, periods: Sequence[str] = PERIODS
) -> None:
    """Refresh the table `<root>/<period>` for each of `periods` in a single pass over `frames`.

    Every affected day, week or month partition is overwritten, so `frames` must cover it in full.
    """
    with materialized(aggregate_daily_metrics(frames)) as daily_metrics:

        def refresh_period(period: str) -> None:
            metrics = period_rollup(daily_metrics, period)
            write_partitioned(
                metrics, f"{root}/{period}", "period_start", replace="partitions"
            )

        run_in_parallel(frames.sparkSession, refresh_period, periods)


def refresh_days(
    spark: SparkSession,
    staging: str,
    root: str,
    first_day: date,
    last_day: date,
    periods: Sequence[str] = PERIODS,
) -> None:
    """Overwrite only the period partitions that overlap `first_day` through `last_day`.

    Only the staging partitions for those periods are listed and read. Rerun if interrupted.
    """
    require_day_partitions(spark, staging, "event_date")
    target_days = days_between(first_day, last_day)
    bounds = {
        period: {period_bounds(day, period) for day in target_days}
        for period in periods
    }
    input_days = {
        day
        for spans in bounds.values()
        for span in spans
        for day in days_between(*span)
    }
    schema = frame_schema(DIMENSIONS.values(), STAGED_FRAME)
    frames = read_days(spark, staging, schema, "event_date", input_days)
    with materialized(aggregate_daily_metrics(frames)) as daily_metrics:

        def refresh_period(period: str) -> None:
            start_dates = [start for start, _ in bounds[period]]
            metrics = period_rollup(daily_metrics, period).filter(
                col("period_start").isin(start_dates)
            )
            replace_days(metrics, f"{root}/{period}", "period_start", start_dates)

        run_in_parallel(spark, refresh_period, periods)


def read_dashboard(
    spark: SparkSession, root: str, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Read and union the dashboard tables for the given periods."""
    combined = union_all(
        read_parquet(spark, f"{root}/{period}", DASHBOARD_SCHEMA) for period in periods
    )
    return combined.select(*DASHBOARD_SCHEMA.names)
