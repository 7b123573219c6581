"""Traffic metrics per site. Unregistered cameras and those with no site group under a null site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    get,
    lit,
    posexplode_outer,
    sort_array,
    try_divide,
    unix_date,
)

from platelake.functions.text import null_if_empty
from platelake.functions.times import utc_day, utc_hour
from platelake.operators.detections import explode_detections, frames_with_valid_time
from platelake.operators.joins import with_site
from platelake.operators.ranking import quantile, value_ranks

BASELINE_DAYS = 7
MAX_PLAUSIBLE_SPEED_KMH = 500


def hourly_traffic(frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count frames, detections, distinct plates and active cameras per site and UTC hour."""
    valid_frames = frames_with_valid_time(
        frames.withColumn("texts", col("plates.text"))
    )
    plate_texts = with_site(valid_frames, cameras).select(
        "site",
        "source",
        utc_hour("event_time").alias("hour_start"),
        posexplode_outer("texts").alias("plate_pos", "plate_text"),
    )
    return plate_texts.groupBy("site", "hour_start").agg(
        expr("count_if(coalesce(plate_pos, 0) = 0) AS frames"),
        expr("count_if(plate_pos IS NULL) AS empty_frames"),
        count("plate_pos").alias("detections"),
        count_distinct(null_if_empty("plate_text")).alias("distinct_plates"),
        count_distinct("source").alias("active_cameras"),
    )


def surge_days(
    frames: DataFrame, cameras: DataFrame, surge_factor: float = 2
) -> DataFrame:
    """Compare each site's daily count of received frames with its rolling `baseline`.

    The baseline is the median of the previous seven days. A day is flagged as a `surge` if the
    baseline is positive and the count is at least `surge_factor` times the baseline.
    """
    camera_counts = frames.groupBy(
        "source", utc_day("received_at").alias("arrival_date")
    ).count()
    site_counts = (
        with_site(camera_counts, cameras)
        .groupBy("site", "arrival_date")
        .agg(F.sum("count").alias("frames"))
    )
    window = Window.partitionBy("site").orderBy(unix_date("arrival_date"))
    previous_counts = collect_list("frames").over(
        window.rangeBetween(-BASELINE_DAYS, -1)
    )
    # Days without frames have no row. Sort descending so the missing zeros don't shift the median.
    median = get(sort_array(previous_counts, asc=False), BASELINE_DAYS // 2)
    frame_count = col("frames")
    baseline = col("baseline")
    return site_counts.withColumn("baseline", coalesce(median, lit(0))).withColumns(
        {
            "ratio": try_divide(frame_count, baseline),
            "surge": (baseline > 0) & (frame_count >= baseline * surge_factor),
        }
    )


def lane_speeds(frames: DataFrame) -> DataFrame:
    """Compute speed statistics in km/h per camera and lane from newer recognizers' logs.

    The median and the 85th percentile (commonly used to assess speed limits) are exact to 0.1 km/h.
    Out-of-range speeds are included in the statistics and also counted in `implausible`.
    """
    speeds = (
        explode_detections(frames, ["lane", "car.speed"])
        .filter("plate.car.speed IS NOT NULL")
        .selectExpr(
            "source", "plate.lane", "floor(plate.car.speed * 10 + 0.5D) AS tenths"
        )
    )
    return (
        value_ranks(speeds, ["source", "lane"], "tenths")
        .groupBy("source", "lane")
        .agg(
            F.sum("rows").alias("detections"),
            (quantile("tenths", 50) / 10).alias("median_kmh"),
            (quantile("tenths", 85) / 10).alias("p85_kmh"),
            (F.max("tenths") / 10).alias("max_kmh"),
            expr(
                f"sum(if(tenths BETWEEN 0 AND {10 * MAX_PLAUSIBLE_SPEED_KMH}, 0, rows)) AS implausible"
            ),
        )
    )
