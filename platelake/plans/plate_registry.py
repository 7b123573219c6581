"""Registry of all plates, with the first and last sighting of each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros

from platelake.operators.detections import sightings
from platelake.schemas import INT, LONG, TEXT, TIMESTAMP, record
from platelake.sources.loads import LoadLog, RollingTable

REGISTERED_PLATE = record(
    plate_text=TEXT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    last_source=TEXT,
    sightings=LONG,
    first_load=INT,
    last_load=INT,
)


def upsert_plate_registry(frames: DataFrame, path: str, load_no: int) -> None:
    """Upsert one load into the registry without rereading earlier logs.

    Loads are numbered from 1 and applied in order. Replaying a load does not double-count it.
    """
    registry = RollingTable(frames.sparkSession, path, REGISTERED_PLATE)

    def prepare_load(_incoming_path: str) -> None:
        registry.write(
            _merge_sightings(registry.after(load_no - 1), frames, load_no), load_no
        )

    LoadLog(frames.sparkSession, path).apply(load_no, prepare_load)


def read_plate_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry as of the last completed load."""
    return RollingTable(spark, path, REGISTERED_PLATE).after(
        LoadLog(spark, path).last_applied()
    )


def _merge_sightings(existing: DataFrame, frames: DataFrame, load_no: int) -> DataFrame:
    """Merge new sightings into the existing registry rows.

    Sightings are mapped to the registry schema so that one aggregation handles inserts and updates.
    """
    incoming = sightings(frames).selectExpr(
        "plate_text",
        "event_time AS first_seen",
        "event_time AS last_seen",
        "source AS last_source",
        "1 AS sightings",
        f"{load_no:d} AS first_load",
        f"{load_no:d} AS last_load",
    )
    latest_sighting = F.min(struct(-unix_micros("last_seen"), "last_source"))
    return (
        existing.unionByName(incoming)
        .groupBy("plate_text")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            latest_sighting["last_source"].alias("last_source"),
            F.sum("sightings").alias("sightings"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )
