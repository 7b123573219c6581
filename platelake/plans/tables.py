"""Derive the six lake tables from staged frames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from platelake import dictionary
from platelake.dictionary import EVENT_TIME, LakeTable
from platelake.operators.dedup import dedup_by_key
from platelake.operators.detections import detections

# Each input partition reserves 2**33 ids. This limit leaves room for 500 million partitions.
_MAX_FIRST_ID = 2**62


def detections_with_row_ids(
    frames: DataFrame, tables: Iterable[LakeTable], first_id: int = 0
) -> DataFrame:
    """Return detections with the attributes `tables` need and a unique `row_id` >= `first_id`.

    Ids are assigned during the scan, before any shuffle. This adds no overhead, distinguishes
    exact duplicates, and keeps ids deterministic across task retries.
    """
    if first_id > _MAX_FIRST_ID:
        raise ValueError(f"too few ids are left above {first_id}")
    attributes = list(
        dict.fromkeys(name for table in tables for name in table.columns.values())
    )
    detections_df = detections(frames, *attributes)
    row_id = (monotonically_increasing_id() + first_id).alias("row_id")
    return detections_df.select(
        "frame_id", "event_time", "plate_pos", *attributes, row_id
    )


def table_rows(detections_df: DataFrame, table: LakeTable) -> DataFrame:
    """Project the output of `detections_with_row_ids` to the schema of `table`.

    Keyed tables are deduplicated, keeping the row with the lowest frame id and position per key.
    """
    df = detections_df.selectExpr(
        "frame_id",
        *[f"{source} AS {column}" for column, source in table.columns.items()],
        f"event_time AS {EVENT_TIME}",
        "plate_pos",
        f"row_id AS {table.id_column}",
    )
    if table.key:
        df = dedup_by_key(df, table.key, ["frame_id", "plate_pos"])
    return df.select(*table.schema.names)


def derive_table(frames: DataFrame, table: LakeTable, first_id: int = 0) -> DataFrame:
    """Derive one table directly from frames, reading only the nested fields it needs."""
    return table_rows(detections_with_row_ids(frames, [table], first_id), table)


def body_style_table(frames: DataFrame) -> DataFrame:
    """Return the first body style of each detection."""
    return derive_table(frames, dictionary.BODY_STYLE)


def color_table(frames: DataFrame) -> DataFrame:
    """Return the first color of each detection."""
    return derive_table(frames, dictionary.COLOR)


def make_model_year_table(frames: DataFrame) -> DataFrame:
    """Return the first make, model and year of each detection."""
    return derive_table(frames, dictionary.MAKE_MODEL_YEAR)


def country_table(frames: DataFrame) -> DataFrame:
    """Return the first issuing country and state of each detection."""
    return derive_table(frames, dictionary.COUNTRY)


def car_table(frames: DataFrame) -> DataFrame:
    """Return detected vehicles, one row per plate text, vehicle attributes and event time."""
    return derive_table(frames, dictionary.CAR)


def plate_table(frames: DataFrame) -> DataFrame:
    """Return one row per plate text, country and event time, with bounding box and confidences."""
    return derive_table(frames, dictionary.PLATE)
