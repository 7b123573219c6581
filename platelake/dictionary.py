"""Data dictionary for the six lake tables, mapping each column to its detection attribute."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StructType

from platelake.functions.detection import ATTRIBUTES
from platelake.schemas import LONG, TIMESTAMP, record

EVENT_TIME = "createDateTime"


@dataclass(frozen=True)
class LakeTable:
    """A lake table definition: an ID column, `frame_id`, the mapped `columns` and the event time.

    Tables with a `key` have one row per key. All other tables have one row per detection.
    """

    name: str
    export_name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def schema(self) -> StructType:
        column_types = {
            column: ATTRIBUTES[source].data_type
            for column, source in self.columns.items()
        }
        return record(
            **{
                self.id_column: LONG,
                "frame_id": LONG,
                **column_types,
                EVENT_TIME: TIMESTAMP,
            }
        )


BODY_STYLE = LakeTable(
    "bodyStyle",
    "lake_body_style",
    {"Name": "body_style", "Confidence": "body_style_confidence"},
)
CAR = LakeTable(
    "car",
    "lake_car",
    {
        "color": "color",
        "bodyStyle": "body_style",
        "plateText": "plate_text",
        "make": "make",
        "warpedBoxV1": "car_left",
        "warpedBoxV2": "car_top",
        "warpedBoxV3": "car_right",
        "warpedBoxV4": "car_bottom",
    },
    key=(EVENT_TIME, "plateText", "color", "bodyStyle", "make"),
)
COLOR = LakeTable(
    "color", "lake_color", {"Name": "color", "Confidence": "color_confidence"}
)
COUNTRY = LakeTable(
    "country",
    "lake_country",
    {
        "country": "country_name",
        "countryState": "country_state",
        "countryCode": "country_code",
        "countryConfidence": "country_confidence",
    },
)
MAKE_MODEL_YEAR = LakeTable(
    "makeModelYear",
    "lake_make_model_year",
    {"model": "model", "make": "make", "year": "year", "Confidence": "make_confidence"},
)
PLATE = LakeTable(
    "plate",
    "lake_plate",
    {
        "countryName": "country_name",
        "plateText": "plate_text",
        "warpedBoxV0": "plate_left",
        "warpedBoxV1": "plate_top",
        "warpedBoxV4": "plate_right",
        "warpedBoxV5": "plate_bottom",
        "globalConfidencev1": "plate_confidence",
        "globalConfidencev2": "second_confidence",
    },
    key=(EVENT_TIME, "plateText", "countryName"),
)

TABLES = {
    table.name: table
    for table in (BODY_STYLE, CAR, COLOR, COUNTRY, MAKE_MODEL_YEAR, PLATE)
}
KEYED_TABLES = tuple(name for name, table in TABLES.items() if table.key)
PER_DETECTION_TABLES = tuple(name for name, table in TABLES.items() if not table.key)


@dataclass(frozen=True)
class Relation:
    """A referential integrity rule: each `child` row should match a `parent` row on label and event time."""

    name: str
    child: str
    child_column: str
    parent: str
    parent_column: str

    @property
    def on(self) -> dict[str, str]:
        """The join keys, as a mapping from child column to parent column."""
        return {EVENT_TIME: EVENT_TIME, self.child_column: self.parent_column}


CAR_BODY_STYLE = Relation("car_body_style", "car", "bodyStyle", "bodyStyle", "Name")
RELATIONS = (
    CAR_BODY_STYLE,
    Relation("car_color", "car", "color", "color", "Name"),
    Relation("car_make", "car", "make", "makeModelYear", "make"),
    Relation("plate_country", "plate", "countryName", "country", "country"),
)
