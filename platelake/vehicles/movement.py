"""Vehicle movement analyses: visits, travel times, impossible travel and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, sqrt

from platelake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    utc_week,
)
from platelake.operators.detections import sightings
from platelake.operators.joins import broadcast_if_small
from platelake.operators.ranking import quantile, value_ranks
from platelake.operators.sequences import (
    consecutive_pairs,
    event_spans,
    group_by_session,
)
from platelake.runtime import materialize


def vehicle_visits(frames: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Sessionize sightings into visits per plate and camera, split at gaps over `gap_seconds`."""
    keys = ["plate_text", "source"]
    spans = event_spans(
        sightings(frames, "plate_confidence"),
        keys,
        gap_seconds,
        count("*").alias("sightings"),
        F.max("plate_confidence").alias("best_confidence"),
    )
    visits = group_by_session(spans, keys, gap_seconds).agg(
        F.min("start").alias("visit_start"),
        F.max("end").alias("visit_end"),
        seconds_between(F.min("start"), F.max("end")).alias("seconds"),
        F.sum("sightings").alias("sightings"),
        F.max("best_confidence").alias("best_confidence"),
    )
    return visits.select("source", *visits.drop("source", "session").columns)


def _pair_consecutive_sightings(
    plate_sightings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each plate's consecutive sightings (`earlier`, `later`) where the camera changes."""
    distinct_sightings = plate_sightings.select(
        "plate_text", "event_time", "source", *extra_columns
    ).distinct()
    pairs = consecutive_pairs(
        distinct_sightings, ["plate_text"], ["event_time", "source"]
    )
    return pairs.filter("earlier.source != later.source")


def camera_travel_times(frames: DataFrame, max_seconds: int = HOUR) -> DataFrame:
    """Build the camera origin-destination table, with hop counts and exact travel time quantiles."""
    route_key = ["from_source", "to_source"]
    moves = _pair_consecutive_sightings(sightings(frames)).select(
        "plate_text",
        col("earlier.source").alias("from_source"),
        col("later.source").alias("to_source"),
        micros_between("earlier.event_time", "later.event_time").alias("micros"),
    )
    hops = materialize(
        moves.filter(col("micros").between(1, max_seconds * MICROS_PER_SECOND))
    )
    volumes = hops.groupBy(*route_key).agg(
        count("*").alias("hops"), count_distinct("plate_text").alias("plates")
    )
    durations = (
        value_ranks(hops, route_key, "micros")
        .groupBy(*route_key)
        .agg(
            (quantile("micros", 50) / MICROS_PER_SECOND).alias("median_seconds"),
            (quantile("micros", 90) / MICROS_PER_SECOND).alias("p90_seconds"),
        )
    )
    return volumes.join(durations, route_key)


def find_impossible_moves(
    plate_sightings: DataFrame,
    cameras: DataFrame,
    min_km: float = 5,
    max_kmh: float = 200,
) -> DataFrame:
    """Return moves between consecutive sightings that exceed both `min_km` and `max_kmh`."""
    positions = broadcast_if_small(cameras.select("source", "x_km", "y_km").dropna())
    located_sightings = plate_sightings.join(positions, "source")
    dx = expr("later.x_km - earlier.x_km")
    dy = expr("later.y_km - earlier.y_km")
    moves = _pair_consecutive_sightings(located_sightings, "x_km", "y_km").select(
        "plate_text",
        col("earlier.source").alias("from_source"),
        col("earlier.event_time").alias("from_time"),
        col("later.source").alias("to_source"),
        col("later.event_time").alias("to_time"),
        sqrt(dx * dx + dy * dy).alias("distance_km"),
        seconds_between("earlier.event_time", "later.event_time").alias("seconds"),
    )
    distance = col("distance_km")
    return moves.filter(
        (distance > min_km) & (distance * HOUR > col("seconds") * max_kmh)
    )


def implausible_travel(
    frames: DataFrame, cameras: DataFrame, min_km: float = 5, max_kmh: float = 200
) -> DataFrame:
    """Find moves too fast for one vehicle, which indicate cloned plates, misreads or clock errors."""
    return find_impossible_moves(sightings(frames), cameras, min_km, max_kmh)


def returning_vehicles(frames: DataFrame) -> DataFrame:
    """Compute cohort retention: plates first seen in `cohort_week` that are seen `weeks_later`.

    Both window functions run over partitions with at most one row per week.
    """
    plate_weeks = (
        sightings(frames)
        .select("plate_text", utc_week("event_time").alias("week"))
        .distinct()
    )
    return (
        plate_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("plate_text"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later")
        )
        .agg(count("*").alias("plates"))
        .withColumn(
            "cohort_size", F.max("plates").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("share", expr("plates / cohort_size"))
    )
