"""Eight flattened views of logs for ad hoc inspection, without staging, IDs or deduplication.

Each takes the result of `explode_detections`. `createDate` is the raw, unparsed timestamp.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from platelake.functions.detection import (
    CORNER_POSITIONS,
    attribute,
    box_corners,
    confidence_pair,
)
from platelake.operators.detections import explode_detections
from platelake.quality.schema import schema_report

_CAR_BOX_NUMBERS = (1, 2, 3, 4)


def _attributes(**sources: str) -> list[Column]:
    return [attribute(source).alias(name) for name, source in sources.items()]


def _numbered(
    columns: Iterable[Column], prefix: str, numbers: Iterable[int]
) -> list[Column]:
    return [
        column.alias(f"{prefix}V{number}") for column, number in zip(columns, numbers)
    ]


def _body_style() -> list[Column]:
    return _attributes(
        bodyStyleName="body_style", bodyStyleConfidence="body_style_confidence"
    )


def _color() -> list[Column]:
    return _attributes(colorName="color", colorConfidence="color_confidence")


def _make_model_year() -> list[Column]:
    return _attributes(
        model="model", makeModelConfidence="make_confidence", make="make", year="year"
    )


def _car_box(prefix: str) -> list[Column]:
    return _numbered(box_corners("plate.car.warpedBox"), prefix, _CAR_BOX_NUMBERS)


def _car_confidence() -> list[Column]:
    return _attributes(globalConfidence="car_confidence")


def _country() -> list[Column]:
    return _attributes(
        country="country_name",
        countryState="country_state",
        countryCode="country_code",
        countryConfidence="country_confidence",
    )


def _plate_text() -> list[Column]:
    return _attributes(plateText="plate_text")


def _plate_box(prefix: str) -> list[Column]:
    return _numbered(box_corners("plate.warpedBox"), prefix, CORNER_POSITIONS)


def _plate_confidences() -> list[Column]:
    return _numbered(
        confidence_pair("plate.confidences", start=1), "plateConfidence", (1, 2)
    )


def _select_view(
    detections: DataFrame, columns: list[Column], frame_column: str = "frameID"
) -> DataFrame:
    return detections.select(
        col("frame_id").alias(frame_column),
        *columns,
        col("timestamp").alias("createDate"),
    )


def body_style_view(detections: DataFrame) -> DataFrame:
    """Select the first body style and its confidence."""
    return _select_view(detections, _body_style())


def color_view(detections: DataFrame) -> DataFrame:
    """Select the first color and its confidence."""
    return _select_view(detections, _color())


def make_model_year_view(detections: DataFrame) -> DataFrame:
    """Select the first make, model and year and their confidence."""
    return _select_view(detections, _make_model_year())


def car_box_view(detections: DataFrame) -> DataFrame:
    """Select two opposite corners of the car's bounding box."""
    return _select_view(detections, _car_box("warpedBox"))


def car_confidence_view(detections: DataFrame) -> DataFrame:
    """Select the car detection confidence, which is not stored in any lake table."""
    return _select_view(detections, _car_confidence(), "frame_id")


def country_view(detections: DataFrame) -> DataFrame:
    """Select the first issuing country and state and their confidence."""
    return _select_view(detections, _country())


def plate_box_view(detections: DataFrame) -> DataFrame:
    """Select the plate's text and two opposite corners of its bounding box."""
    return _select_view(detections, _plate_text() + _plate_box("warpedBox"))


def plate_confidence_view(detections: DataFrame) -> DataFrame:
    """Select the plate's text and its confidences at positions 1 and 2."""
    return _select_view(detections, _plate_text() + _plate_confidences(), "frame_id")


def all_views(logs: DataFrame) -> DataFrame:
    """Select the columns of all eight views in one pass. `logs` must have a `path` column."""
    return explode_detections(logs).select(
        "path",
        "plate_pos",
        col("frame_id").alias("frameID"),
        *_body_style(),
        *_color(),
        *_make_model_year(),
        *_car_box("carBox"),
        *_car_confidence(),
        *_country(),
        *_plate_text(),
        *_plate_box("plateBox"),
        *_plate_confidences(),
        col("timestamp").alias("createDate"),
    )


def flattening_report(logs: DataFrame) -> DataFrame:
    """Report the nested schema of `logs` before and after flattening to detections."""
    return schema_report({"logs": logs, "detections": explode_detections(logs)})
