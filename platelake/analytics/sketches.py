"""Sketch-based approximate aggregations that scan once and shuffle only bounded-size summaries."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from platelake.functions.times import PERIODS, period_start, utc_day
from platelake.operators.detections import detections, sightings
from platelake.operators.joins import with_site

# 2**14 registers take 8 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def daily_plate_sketches(frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return an exact `sightings` count and a HyperLogLog `sketch` of plates per site and `day`."""
    return (
        with_site(sightings(frames), cameras)
        .groupBy("site", utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg("plate_text", _REGISTER_BITS).alias("sketch"),
        )
    )


def approx_distinct_plates(
    sketches: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Estimate distinct plates per site and period by merging `daily_plate_sketches` output."""
    period_starts = [
        period_start(col("day"), period).alias(period) for period in periods
    ]
    return (
        sketches.unpivot(
            ["site", "sightings", "sketch"], period_starts, "period", "period_start"
        )
        .groupBy("site", "period", "period_start")
        .agg(
            F.sum("sightings").alias("sightings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("plates_estimate"),
        )
    )


def approx_confidence_quantiles(
    frames: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate plate `confidence` percentiles per camera, with a rank error of at most 0.1%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    camera_stats = (
        detections(frames, "plate_confidence")
        .filter("plate_confidence BETWEEN 0 AND 100")
        .groupBy("source")
        .agg(
            count("*").alias("detections"),
            percentile_approx("plate_confidence", probabilities, _RANK_ACCURACY).alias(
                "confidence"
            ),
        )
    )
    quantiles = arrays_zip(lit(list(percentiles)).alias("percent"), "confidence")
    return camera_stats.select("source", "detections", inline(quantiles)).select(
        "source", "percent", "detections", "confidence"
    )


def frequent_plates(frames: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find all plate texts that account for at least `min_support` of a camera's sightings.

    Less frequent texts may be included, but none below `min_support / 2`. The frequent-items sketch
    is sized to keep the frequency error below `min_support / 5`.
    """
    threshold = min_support * 0.75
    # At most 1 / threshold texts can reach the threshold, so the top-k list includes them all.
    top_k = math.ceil(2 / threshold)
    max_items_tracked = math.ceil(20 / min_support)
    camera_stats = (
        sightings(frames)
        .groupBy("source")
        .agg(
            count("*").alias("source_sightings"),
            expr(f"approx_top_k(plate_text, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
        )
    )
    return (
        camera_stats.select("source", "source_sightings", inline("leaders"))
        .filter(col("count") >= col("source_sightings") * threshold)
        .withColumnsRenamed({"item": "plate_text", "count": "sightings_estimate"})
        .select("source", "plate_text", "source_sightings", "sightings_estimate")
    )
