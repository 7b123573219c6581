"""Traffic breakdowns by vehicle attributes and issuing country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, grouping_id, unix_date

from platelake.functions.text import null_if_empty
from platelake.functions.times import period_start, utc_day, utc_week
from platelake.operators.detections import (
    detections,
    sightings,
    detections_with_valid_time,
)
from platelake.operators.joins import join_null_safe, with_site
from platelake.operators.ranking import top_n_per_group


def top_make_models(frames: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` models by distinct plate count per month and issuing country."""
    group_cols = ["month_start", "country_code"]
    model_counts = (
        sightings(frames, "country_code", "make", "model")
        .filter("make IS NOT NULL AND model IS NOT NULL")
        .withColumn("month_start", period_start(utc_day("event_time"), "month"))
        .groupBy(*group_cols, "make", "model")
        .agg(count_distinct("plate_text").alias("plates"))
    )
    return top_n_per_group(
        model_counts, group_cols, [desc("plates"), "make", "model"], top_n
    ).selectExpr(*group_cols, "int(position) AS rank", "make", "model", "plates")


def _previous_week_value(value_col: str, *partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(unix_date("week_start"))
    return F.sum(value_col).over(window.rangeBetween(-7, -7))


def country_mix(frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute each issuing country's weekly `share` of a site's detections.

    `previous_share` is the share in the previous week, or null if the site had no detections then.
    """
    camera_counts = (
        detections_with_valid_time(frames, "country_code")
        .groupBy("source", utc_week("event_time").alias("week_start"), "country_code")
        .count()
    )
    site_counts = (
        with_site(camera_counts, cameras)
        .groupBy("site", "week_start", "country_code")
        .agg(F.sum("count").alias("detections"))
    )
    site_totals = (
        site_counts.groupBy("site", "week_start")
        .agg(F.sum("detections").alias("total"))
        .withColumn("previous_total", _previous_week_value("total", "site"))
    )
    with_previous = site_counts.withColumn(
        "previous", _previous_week_value("detections", "site", "country_code")
    )
    return join_null_safe(
        with_previous, site_totals, ["site", "week_start"]
    ).selectExpr(
        *site_counts.columns,
        "detections / total AS share",
        "coalesce(previous, 0) / previous_total AS previous_share",
    )


def vehicle_mix_totals(frames: DataFrame) -> DataFrame:
    """Count detections and distinct plates over a cube of body style, colour and make.

    `level` is the grouping ID: a bitmask of rolled-up dimensions (body style 4, colour 2, make 1).
    Detections are pre-aggregated by plate to reduce the input to the cube's eightfold expansion.
    """
    dimensions = ["body_style", "color", "make"]
    return (
        detections(frames, "plate_text", *dimensions)
        .groupBy(*dimensions, null_if_empty("plate_text").alias("plate_text"))
        .count()
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("count").alias("detections"),
            count_distinct("plate_text").alias("distinct_plates"),
        )
        .select("level", *dimensions, "detections", "distinct_plates")
    )
