"""Flatten nested frames into one row per detection."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, count, isnotnull, posexplode, when

from platelake.functions.detection import (
    ATTRIBUTES,
    attribute,
    detection_count,
    stable_id,
)
from platelake.functions.evaluation import with_pushdown_barrier
from platelake.functions.times import parse_event_time

DETECTION_KEY = ("source", "frame_id", "timestamp", "plate_pos")

# The attributes returned by `flatten_detections`.
FLAT_DETECTION_ATTRIBUTES = (
    "plate_text",
    "plate_confidence",
    "country_code",
    "body_style",
    "color",
    "make",
    "model",
    "has_car",
    "car_confidence",
)


def with_event_time(frames: DataFrame) -> DataFrame:
    """Add `event_time` unless the column already exists. Unparseable timestamps become null."""
    if "event_time" in frames.columns:
        return frames
    return frames.withColumn("event_time", parse_event_time())


def frames_with_valid_time(frames: DataFrame) -> DataFrame:
    """Return the frames with a parseable timestamp, adding `event_time` and dropping `plates`."""
    parsed = frames.drop("plates").withColumn(
        "event_time", with_pushdown_barrier(parse_event_time())
    )
    return parsed.filter("event_time IS NOT NULL")


def explode_detections(
    frames: DataFrame, fields: Iterable[str] = (), only_if: Column | None = None
) -> DataFrame:
    """Explode `plates` into `plate_pos` and `plate`, keeping the frame's other columns.

    Null elements are kept; frames with null or empty `plates` produce no rows. Pass the required
    nested `fields`, such as 'car.color', to read only those from Parquet. `only_if` filters frames
    without re-evaluating the computed columns it references.
    """
    fields = list(fields)
    plates = _zip_fields("plates", fields) if fields else col("plates")
    if only_if is not None:
        plates = when(only_if, plates)
    return frames.select("*", posexplode(plates).alias("plate_pos", "plate")).drop(
        "plates"
    )


def _zip_fields(parent: str, fields: list[str]) -> Column:
    """Rebuild an array of structs from a subset of its fields.

    Spark cannot prune multiple nested fields through a generator unless each is extracted from
    the array first.
    """
    children = defaultdict(list)
    for field in fields:
        name, _, subpath = field.partition(".")
        children[name].append(subpath)

    def project_child(name: str) -> Column:
        path = f"{parent}.{name}"
        subfields = children[name]
        return _zip_fields(path, subfields) if all(subfields) else col(path)

    return arrays_zip(*[project_child(name).alias(name) for name in children])


def detections(
    frames: DataFrame, *attributes: str, only_if: Column | None = None
) -> DataFrame:
    """Return each detection with its frame columns, `event_time`, `plate_pos` and `attributes`."""
    fields = [ATTRIBUTES[name].field for name in attributes] or ["text"]
    exploded = explode_detections(with_event_time(frames), fields, only_if)
    return exploded.withColumns({name: attribute(name) for name in attributes}).drop(
        "plate"
    )


def detections_with_valid_time(frames: DataFrame, *attributes: str) -> DataFrame:
    """Return the detections with a non-null `event_time`."""
    return detections(frames, *attributes, only_if=isnotnull("event_time"))


def sightings(frames: DataFrame, *attributes: str) -> DataFrame:
    """Return the detections with a non-null `event_time` and a non-empty `plate_text`."""
    return detections_with_valid_time(frames, "plate_text", *attributes).filter(
        "plate_text != ''"
    )


def flatten_detections(frames: DataFrame) -> DataFrame:
    """Return one wide row per detection, with the camera and position that the lake tables omit."""
    with_counts = frames.withColumn("plates_in_frame", detection_count())
    return detections(with_counts, *FLAT_DETECTION_ATTRIBUTES).select(
        "source",
        "frame_id",
        "event_time",
        "plate_pos",
        "plates_in_frame",
        *FLAT_DETECTION_ATTRIBUTES,
    )


def detection_id(frames: DataFrame) -> DataFrame:
    """Return each distinct detection with its `occurrences` and a deterministic id.

    The id is a 60-bit hash that is stable across reruns and replays, suitable for matching
    detections across systems. A few collisions are expected among billions of detections, so the
    lake generates its row ids separately.
    """
    counts = (
        detections(frames).groupBy(*DETECTION_KEY).agg(count("*").alias("occurrences"))
    )
    return counts.select(
        *DETECTION_KEY, stable_id(*DETECTION_KEY).alias("detection_id"), "occurrences"
    )
