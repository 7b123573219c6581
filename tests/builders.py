"""Builders for small test inputs. All plates, cameras and vehicles are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platelake import schemas
from platelake.dictionary import TABLES
from platelake.runtime import literal_table

START = datetime(2024, 12, 2, 8)


def at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `START`, which is a Monday morning."""
    return START + timedelta(seconds=seconds)


def box(left: float, top: float, right: float, bottom: float) -> list[float]:
    return [left, top, right, top, right, bottom, left, bottom]


def plate(
    text: str | None = "AB123CD",
    confidence: float | None = 90.0,
    color: str | None = "blue",
    body_style: str | None = "suv",
    make: str | None = "velmora",
    car_box: Sequence[float] | None = (10, 20, 210, 140),
    **overrides: object,
) -> dict:
    """Build a plate detection. Its second body style has the higher confidence."""
    car = {
        "confidence": 95.5,
        "warpedBox": car_box and box(*car_box),
        "bodyStyle": [
            {"name": body_style, "confidence": 40.0},
            {"name": "van", "confidence": 55.0},
        ],
        "color": [{"name": color, "confidence": 81.0}],
        "makeModelYear": [
            {"make": make, "model": "ardano", "year": "2018", "confidence": 72.5}
        ],
    }
    return {
        "text": text,
        "warpedBox": box(70, 100, 150, 120),
        "confidences": [confidence, 99.0, 91.25],
        "country": [
            {"code": "XV", "name": "Valdrenia", "state": None, "confidence": 97.0}
        ],
        "car": car,
        **overrides,
    }


def frame(
    seconds: float, *plates: dict | None, source: str = "cam-1", **overrides: object
) -> dict:
    """Build a frame logged `seconds` after `START` and received five seconds later."""
    return {
        "frame_id": 7,
        "timestamp": str(at(seconds)),
        "plates": list(plates),
        "source": source,
        "received_at": at(seconds + 5),
        **overrides,
    }


def log_file(path: str, content: dict | str | None, seconds: float = 0) -> dict:
    """Build a raw log file record. A frame passed as `content` is serialized to JSON."""
    if isinstance(content, dict):
        content = json.dumps(
            {name: content[name] for name in schemas.LOG_DOCUMENT.names}
        )
    return {
        "path": path,
        "source": "cam-1",
        "modified_at": at(seconds),
        "content": content,
    }


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dictionaries. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return literal_table(spark, schema, tuples)


def frames(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schemas.FRAME, rows)


def files(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schemas.LOG_FILE, rows)


def requests(spark: SparkSession, *bodies: dict | str | None) -> DataFrame:
    """Build lookup requests with sequential IDs starting at 0."""
    payloads = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    return table(
        spark,
        schemas.LOOKUP_REQUEST,
        [(i, START, text) for i, text in enumerate(payloads)],
    )


def lake(spark: SparkSession, **rows: Iterable[dict | tuple]) -> dict[str, DataFrame]:
    """Build all six lake tables, each empty unless rows are given for it."""
    return {
        name: table(spark, TABLES[name].schema, rows.get(name, ())) for name in TABLES
    }
