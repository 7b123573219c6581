"""Run the detection operators on the frames in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from platelake.dictionary import EVENT_TIME
from platelake.functions import detection
from platelake.functions.geometry import Box
from platelake.operators import dedup, detections
from platelake.sources.datasets import load_frames


def _select_per_detection(
    spark: SparkSession, data_dir: str, fields: list[str], **values: Column
) -> DataFrame:
    exploded = detections.explode_detections(load_frames(spark, data_dir), fields)
    return exploded.withColumns(values).select(*detections.DETECTION_KEY, *values)


def explode_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection with its frame, position and plate text."""
    return _select_per_detection(
        spark, data_dir, ["text"], plate_text=col("plate.text")
    )


def first_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection with all fields of its first country candidate."""
    candidate = detection.first_candidate("plate.country")
    fields = {name: candidate[name] for name in ("code", "name", "state", "confidence")}
    return _select_per_detection(spark, data_dir, ["country"], **fields)


def candidate_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection with the labels of its first colour, body style and make candidates."""
    return _select_per_detection(
        spark,
        data_dir,
        ["car.color", "car.bodyStyle", "car.makeModelYear"],
        color=detection.candidate_field("plate.car.color", "name"),
        body_style=detection.candidate_field("plate.car.bodyStyle", "name"),
        make=detection.candidate_field("plate.car.makeModelYear", "make"),
    )


def box_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection with two opposite corners of its plate's bounding box."""
    corners = zip(Box._fields, detection.box_corners("plate.warpedBox"))
    coordinates = {f"plate_{name}": value for name, value in corners}
    return _select_per_detection(spark, data_dir, ["warpedBox"], **coordinates)


def confidence_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection with its two plate-level confidence scores."""
    first, second = detection.confidence_pair("plate.confidences")
    return _select_per_detection(
        spark,
        data_dir,
        ["confidences"],
        first_confidence=first,
        second_confidence=second,
    )


def flatten_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per detection."""
    return detections.flatten_detections(
        load_frames(spark, data_dir, detections.FLAT_DETECTION_ATTRIBUTES)
    )


def detection_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct detection with its stable id."""
    return detections.detection_id(load_frames(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate detections by plate, country and event time; `merged` counts the rows per key."""
    keys = {
        "event_time": EVENT_TIME,
        "plate_text": "plateText",
        "country_name": "countryName",
    }
    order_by = ["frame_id", "plate_pos", "source", "received_at"]
    attributes = ["plate_text", "country_name", "plate_confidence"]
    exploded = detections.detections(
        load_frames(spark, data_dir, attributes), *attributes
    )
    df = exploded.select(
        "plate_text", "country_name", "event_time", *order_by, "plate_confidence"
    )
    deduped = dedup.dedup_by_key(
        df, list(keys), [*order_by, -col("plate_confidence")], "merged"
    )
    return deduped.withColumnsRenamed(keys)
