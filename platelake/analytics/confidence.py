"""Recognizer confidence metrics and camera health indicators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    struct,
)

from platelake.functions.geometry import Box
from platelake.functions.times import utc_week
from platelake.operators.detections import (
    detections,
    explode_detections,
    detections_with_valid_time,
)
from platelake.operators.ranking import running_totals

# Maps each confidence measure to its detection attribute.
CONFIDENCE_COLUMNS = {
    "plate": "plate_confidence",
    "car": "car_confidence",
    "bodyStyle": "body_style_confidence",
    "color": "color_confidence",
    "makeModelYear": "make_confidence",
    "country": "country_confidence",
}

# Maps each candidate list to its label field.
CANDIDATE_LISTS = {
    "car.bodyStyle": "name",
    "car.color": "name",
    "car.makeModelYear": "make",
    "country": "name",
}


def confidence_histogram(frames: DataFrame) -> DataFrame:
    """Compute a histogram with five-point buckets for each measure in `CONFIDENCE_COLUMNS`.

    A value of 100 falls in bucket 95. Negative values go to bucket -5, values above 100 to bucket
    100, and nulls to a null bucket.
    """
    bucket_expr = """CASE WHEN value < 0 THEN -5 WHEN value > 100 THEN 100 WHEN value = 100 THEN 95
                ELSE int(floor(value) DIV 5 * 5) END"""
    value_cols = [
        col(column).alias(name) for name, column in CONFIDENCE_COLUMNS.items()
    ]
    counts = (
        detections(frames, *CONFIDENCE_COLUMNS.values())
        .unpivot([], value_cols, "measure", "value")
        .groupBy("measure", expr(bucket_expr).alias("bucket"))
        .agg(count("*").alias("detections"))
    )
    total = F.sum("detections").over(Window.partitionBy("measure"))
    return counts.withColumn("share", col("detections") / total)


def confidence_drift(frames: DataFrame) -> DataFrame:
    """Measure week-over-week drift in each camera's plate confidence distribution.

    `distance` is the exact two-sample Kolmogorov-Smirnov statistic. Each weekly histogram is
    emitted twice, as the current sample for its own week and the baseline for the next, so both
    cumulative distributions come from the same running totals.
    """
    group_cols = ["source", "week_start"]
    stacked_counts = (
        detections_with_valid_time(frames, "plate_confidence")
        .filter("plate_confidence BETWEEN 0 AND 100")
        .groupBy("source", utc_week("event_time").alias("week"), "plate_confidence")
        .count()
        .selectExpr(
            "source",
            "plate_confidence AS value",
            "stack(2, week, count, 0L, week + 7, 0L, count) AS (week_start, now, before)",
        )
    )
    histograms = (
        stacked_counts.groupBy(*group_cols, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn("bucket", expr("floor(value * 10)"))
    )
    cdf_diff = "abs(try_divide(now_so_far, now_total) - try_divide(before_so_far, before_total))"
    return (
        running_totals(histograms, group_cols, ["value"], ["now", "before"])
        .groupBy(*group_cols)
        .agg(
            F.sum("now").alias("detections"),
            expr("try_divide(sum(value * now), sum(now)) AS mean_confidence"),
            expr("try_divide(sum(value * before), sum(before)) AS previous_mean"),
            expr(f"max({cdf_diff}) AS distance"),
        )
        .filter("detections > 0")
    )


def _audit_candidate_list(field: str, label_field: str) -> Column:
    labels = f"plate.{field}.{label_field}"
    confidences = f"plate.{field}.confidence"
    max_confidence = array_max(confidences)
    best_index = array_position(confidences, max_confidence).cast("int") - 1
    return struct(
        lit(field.removeprefix("car.")).alias("attribute"),
        get(labels, 0).alias("first_label"),
        get(labels, best_index).alias("best_label"),
        (max_confidence - get(confidences, 0)).alias("gain"),
    )


def candidate_order_audit(frames: DataFrame) -> DataFrame:
    """Count how often a later candidate has higher confidence than the first (`overtaken`).

    The lake stores only the first candidate. Lists are grouped by attribute, first label and best
    label, and are excluded if the first candidate's confidence is null.
    """
    audits = array(
        *[
            _audit_candidate_list(field, label_field)
            for field, label_field in CANDIDATE_LISTS.items()
        ]
    )
    return (
        explode_detections(frames, CANDIDATE_LISTS)
        .select(inline(audits))
        .filter("gain IS NOT NULL")
        .groupBy("attribute", "first_label", "best_label")
        .agg(
            count("*").alias("lists"),
            expr("count_if(gain > 0) AS overtaken"),
            avg("gain").alias("mean_gain"),
        )
    )


def box_geometry(frames: DataFrame) -> DataFrame:
    """Compute mean plate and car bounding box areas and anomaly counts per camera.

    `flat` counts detections with a zero-area box; `outside` counts plates centred outside the car.
    """
    edge_cols = [
        f"{prefix}_{edge}" for prefix in ("plate", "car") for edge in Box._fields
    ]
    plate_box = Box.spanning(*Box.named("plate_"))
    car_box = Box.spanning(*Box.named("car_"))
    box_metrics = (
        detections(frames, *edge_cols)
        .dropna(subset=edge_cols)
        .select(
            "source",
            plate_box.area.alias("plate_area"),
            car_box.area.alias("car_area"),
            car_box.contains(*plate_box.centre).alias("inside"),
        )
        .withColumn("is_flat", expr("plate_area = 0 OR car_area = 0"))
    )
    return box_metrics.groupBy("source").agg(
        count("*").alias("measured"),
        count_if("is_flat").alias("flat"),
        expr("count_if(NOT is_flat AND NOT inside) AS outside"),
        expr("avg(plate_area) FILTER (WHERE NOT is_flat) AS mean_plate_area"),
        expr("avg(car_area) FILTER (WHERE NOT is_flat) AS mean_car_area"),
    )
