"""Week-ahead forecasts of hourly frame counts per site.

The forecast is the site's weekly volume multiplied by its day-of-week and hour-of-day shares.
Shares at low-traffic sites are mostly noise, so they are shrunk towards the network-wide shares.
Daily outliers are capped before fitting.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lag,
    median,
    pmod,
    try_divide,
    zeroifnull,
)

from platelake.functions.times import HOUR, time_bucket
from platelake.operators.detections import frames_with_valid_time
from platelake.runtime import materialize

WEEK_HOURS = 168

# Weight of the network-wide prior, as an equivalent number of the site's own frames.
_NETWORK_WEIGHT = 150
# Upper bound on a day's frame count, based on the site's median daily count.
_DAILY_CAP_SQL = "1.5 * usual_day + 6 * sqrt(usual_day + 1)"


def _to_epoch_hour(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 24


def forecast_traffic(
    frames: DataFrame, cameras: DataFrame, train_from: date, week_start: date
) -> DataFrame:
    """Return hourly `forecast`, `actual` and `last_week` per site for the week from `week_start`.

    The forecast is fitted only on the hours from `train_from` up to the start of that week.
    """
    train_start = _to_epoch_hour(train_from)
    forecast_start = _to_epoch_hour(week_start)
    if forecast_start - train_start < WEEK_HOURS:
        raise ValueError("a forecast needs at least one week to learn from")
    hourly = materialize(
        _hourly_counts(frames, cameras, train_start, forecast_start + WEEK_HOURS - 1)
    )
    history = _cap_daily_outliers(hourly.filter(col("hour") < forecast_start))
    weekly = history.groupBy("site").agg((avg("frames") * WEEK_HOURS).alias("weekly"))

    last_week = lag("frames", WEEK_HOURS).over(
        Window.partitionBy("site").orderBy("hour")
    )
    return (
        hourly.withColumn("last_week", last_week)
        .filter(col("hour") >= forecast_start)
        .join(weekly, "site")
        .join(_traffic_shares(history, "weekday"), ["site", "weekday"])
        .join(_traffic_shares(history, "hour_of_day"), ["site", "hour_of_day"])
        .selectExpr(
            "site",
            f"timestamp_seconds(hour * {HOUR}) AS hour_start",
            "frames AS actual",
            "last_week",
            "round(weekly * weekday_share * hour_of_day_share, 6) AS forecast",
        )
    )


def _hourly_counts(
    frames: DataFrame, cameras: DataFrame, first: int, last: int
) -> DataFrame:
    """Count `frames` per site and hour from `first` to `last` inclusive, zero-filling gaps."""
    cameras_with_site = cameras.filter("site IS NOT NULL")
    counts = (
        frames_with_valid_time(frames)
        .groupBy("source", time_bucket("event_time", HOUR).alias("hour"))
        .count()
        .filter(col("hour").between(first, last))
        .join(cameras_with_site, "source")
        .select("site", "hour", "count")
    )
    zero_counts = (
        cameras_with_site.select("site")
        .distinct()
        .selectExpr(
            "site", f"explode(sequence({first}L, {last}L)) AS hour", "0L AS count"
        )
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("site", "hour")
        .agg(F.sum("count").alias("frames"))
        .selectExpr("*", "floor(hour / 24) AS day", "pmod(hour, 24) AS hour_of_day")
        .withColumn("weekday", pmod("day", 7))
    )


def _cap_daily_outliers(history: DataFrame) -> DataFrame:
    """Scale down days that exceed `_DAILY_CAP_SQL`. Expects one row per site and hour."""
    return (
        history.repartition("site")
        .withColumn(
            "whole_day", F.sum("frames").over(Window.partitionBy("site", "day"))
        )
        .withColumn("usual_day", median("whole_day").over(Window.partitionBy("site")))
        .withColumn(
            "frames",
            expr(f"frames * least(1, try_divide({_DAILY_CAP_SQL}, whole_day))"),
        )
    )


def _traffic_shares(history: DataFrame, period: str) -> DataFrame:
    """Return each site's smoothed traffic share by the `period` column, as `<period>_share`."""
    site_window = Window.partitionBy("site")
    rates = history.groupBy("site", period).agg(
        avg("frames").alias("rate"), F.sum("frames").alias("frames")
    )
    joined = rates.join(
        rates.groupBy(period).agg(F.sum("rate").alias("network_rate")), period
    )
    site_share = zeroifnull(try_divide("rate", F.sum("rate").over(site_window)))
    prior = zeroifnull(
        try_divide("network_rate", F.sum("network_rate").over(site_window))
    )
    site_frames = F.sum("frames").over(site_window)
    share = (site_share * site_frames + prior * _NETWORK_WEIGHT) / (
        site_frames + _NETWORK_WEIGHT
    )
    return joined.select("site", period, share.alias(f"{period}_share"))
