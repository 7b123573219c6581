"""Watchlist notifications for new sightings of previously requested plates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platelake.functions.times import utc_day
from platelake.operators.detections import sightings
from platelake.operators.joins import broadcast_if_small
from platelake.runtime import materialized
from platelake.schemas import TEXT, TIMESTAMP, record
from platelake.serving.requests import requested_plates
from platelake.sources.loads import unseen_keys
from platelake.sources.partitioned import (
    read_parquet,
    count_rows_by_day,
    write_partitioned,
)
from platelake.streaming.base import write_batches_exactly_once

NOTIFICATION_SCHEMA = record(
    plate_text=TEXT,
    source=TEXT,
    event_time=TIMESTAMP,
    watched_since=TIMESTAMP,
    first_received=TIMESTAMP,
)
_NOTIFICATION_KEY = ["plate_text", "source", "event_time"]


def build_watchlist(requests: DataFrame) -> DataFrame:
    """Return each requested `plate_text` and `watched_since`, persisted to avoid parsing per batch."""
    return requested_plates(requests).withColumnRenamed("first_asked", "watched_since")


def stream_watched_plates(
    frames: DataFrame,
    watched_plates: DataFrame,
    output: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append one notification per plate, camera and event time to `<output>/notifications`.

    Replayed sightings are deduplicated against the stored notifications for the same event dates,
    no matter how late they arrive.
    """

    def write_notifications(batch: DataFrame, _load_no: int, incoming_dir: str) -> None:
        deduplicated = (
            batch.groupBy(*_NOTIFICATION_KEY, "watched_since")
            .agg(F.min("received_at").alias("first_received"))
            .withColumn("event_date", utc_day("event_time"))
        )
        with materialized(deduplicated) as candidates:
            new_notifications = unseen_keys(
                candidates,
                f"{output}/notifications",
                _NOTIFICATION_KEY,
                count_rows_by_day(candidates),
            )
            write_partitioned(
                new_notifications, f"{incoming_dir}/notifications", "event_date"
            )

    matches = (
        sightings(frames)
        .join(broadcast_if_small(watched_plates), "plate_text")
        .filter("received_at >= watched_since")
        .select(*_NOTIFICATION_KEY, "watched_since", "received_at")
    )
    return [write_batches_exactly_once(matches, write_notifications, output, interval)]


def read_notifications(spark: SparkSession, output: str) -> DataFrame:
    """Read all notifications written so far."""
    notifications = read_parquet(
        spark, f"{output}/notifications", NOTIFICATION_SCHEMA, missing_ok=True
    )
    return notifications.select(*NOTIFICATION_SCHEMA.names)
