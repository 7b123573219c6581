"""Extract flattened attributes from a detection. Missing values are null, even in ANSI mode."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    conv,
    get,
    isnotnull,
    lit,
    md5,
    substring,
)
from pyspark.sql.types import DataType, StructType

from platelake.schemas import BOOLEAN, DOUBLE, FRAME, TEXT, prune_schema

# Indices of the top-left and bottom-right corners in a warped box, in x, y, x, y order.
CORNER_POSITIONS = (0, 1, 4, 5)


def first_candidate(candidates: Column | str) -> Column:
    """Return the recognizer's first candidate, which may not have the highest confidence."""
    return get(candidates, 0)


def candidate_field(candidates: Column | str, field: str) -> Column:
    """Return the given field of the first candidate."""
    return first_candidate(candidates).getField(field)


def box_corners(warped_box: Column | str) -> list[Column]:
    """Return the left, top, right and bottom coordinates of a warped box."""
    return [get(warped_box, index) for index in CORNER_POSITIONS]


def confidence_pair(confidences: Column | str, start: int = 0) -> list[Column]:
    """Return two adjacent confidences: plate-level at index 0, per-character after that."""
    return [get(confidences, start), get(confidences, start + 1)]


def detection_count(plates_col: str = "plates") -> Column:
    """Return the size of a frame's plates array, or null if the array is null.

    Counting the `text` values lets Parquet read one leaf column instead of every nested field.
    """
    return array_size(f"{plates_col}.text")


def total_detections() -> Column:
    """Sum the detection counts over a group of frames, returning 0 if there are none."""
    return coalesce(F.sum(detection_count()), lit(0))


def stable_id(*cols: Column | str) -> Column:
    """Return a deterministic 60-bit ID that can be reproduced outside Spark.

    The ID is the first 15 hex digits of the MD5 of `cols` joined by ':', with nulls as empty strings.
    """
    string_cols = [concat_ws("", col) for col in cols]
    return conv(substring(md5(concat_ws(":", *string_cols)), 1, 15), 16, 10).cast(
        "bigint"
    )


@dataclass(frozen=True)
class Attribute:
    """A flattened detection attribute, extracted from the nested `field` by the `read` function.

    If the field contains structs, `leaf` names the only subfield that has to be read.
    """

    field: str
    data_type: DataType
    read: Callable[[str], Column] = F.col
    leaf: str = ""


def _first_candidate_attribute(
    array_path: str, field: str, data_type: DataType = TEXT
) -> Attribute:
    return Attribute(
        array_path, data_type, lambda path: candidate_field(path, field), field
    )


def _confidence_attribute(array_path: str) -> Attribute:
    return _first_candidate_attribute(array_path, "confidence", DOUBLE)


def _array_element_attribute(array_path: str, index: int) -> Attribute:
    return Attribute(array_path, DOUBLE, lambda path: get(path, index))


def _box_edge_attributes(prefix: str, box_path: str) -> dict[str, Attribute]:
    edges = zip(("left", "top", "right", "bottom"), CORNER_POSITIONS)
    return {
        f"{prefix}_{edge}": _array_element_attribute(box_path, index)
        for edge, index in edges
    }


ATTRIBUTES = {
    "plate_text": Attribute("text", TEXT),
    "plate_confidence": _array_element_attribute("confidences", 0),
    "second_confidence": _array_element_attribute("confidences", 1),
    **_box_edge_attributes("plate", "warpedBox"),
    "country_name": _first_candidate_attribute("country", "name"),
    "country_code": _first_candidate_attribute("country", "code"),
    "country_state": _first_candidate_attribute("country", "state"),
    "country_confidence": _confidence_attribute("country"),
    "has_car": Attribute("car", BOOLEAN, isnotnull, leaf="confidence"),
    "car_confidence": Attribute("car.confidence", DOUBLE),
    **_box_edge_attributes("car", "car.warpedBox"),
    "body_style": _first_candidate_attribute("car.bodyStyle", "name"),
    "body_style_confidence": _confidence_attribute("car.bodyStyle"),
    "color": _first_candidate_attribute("car.color", "name"),
    "color_confidence": _confidence_attribute("car.color"),
    "make": _first_candidate_attribute("car.makeModelYear", "make"),
    "model": _first_candidate_attribute("car.makeModelYear", "model"),
    "year": _first_candidate_attribute("car.makeModelYear", "year"),
    "make_confidence": _confidence_attribute("car.makeModelYear"),
}


def attribute(name: str, plate: str = "plate") -> Column:
    """Extract the attribute `name` from the detection struct column `plate`."""
    definition = ATTRIBUTES[name]
    return definition.read(f"{plate}.{definition.field}")


def frame_schema(attributes: Iterable[str], schema: StructType = FRAME) -> StructType:
    """Prune `plates` to the leaf fields that `attributes` need, or keep all if none are given.

    Spark does not prune nested fields in the candidate arrays, so this takes an explicit read schema.
    """
    required_paths = [
        f"plates.{ATTRIBUTES[name].field}.{ATTRIBUTES[name].leaf}"
        for name in attributes
    ]
    other_columns = [name for name in schema.names if name != "plates"]
    return (
        prune_schema(schema, other_columns + required_paths)
        if required_paths
        else schema
    )
