"""Traffic counts per camera in one-hour windows that slide every 15 minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, window
from pyspark.sql.streaming import StreamingQuery

from platelake.functions.detection import detection_count
from platelake.schemas import LONG, TEXT, TIMESTAMP, record
from platelake.sources.partitioned import read_parquet, save
from platelake.streaming.base import (
    write_batches_exactly_once,
    quarantine_invalid_event_times,
    filter_valid_event_times,
)

WINDOW_COUNT_SCHEMA = record(
    source=TEXT, window_start=TIMESTAMP, frames=LONG, detections=LONG
)


def stream_traffic_windows(
    frames: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each micro-batch's sliding-window counts of on-time frames to `<output>/windows`.

    Partial counts can be summed in any order, so no state or watermark is needed and a frame is
    counted no matter how late its file arrives.
    """

    def write_window_counts(batch: DataFrame, _load_no: int, incoming_dir: str) -> None:
        counts = (
            batch.groupBy("source", window("event_time", "1 hour", "15 minutes"))
            .agg(count("*").alias("frames"), F.sum("found").alias("detections"))
            .selectExpr(
                "source", "window.start AS window_start", "frames", "detections"
            )
        )
        save(counts, f"{incoming_dir}/windows")

    num_detections = coalesce(detection_count(), lit(0)).alias("found")
    valid_frames = filter_valid_event_times(frames).select(
        "source", "event_time", num_detections
    )
    return [
        write_batches_exactly_once(valid_frames, write_window_counts, output, interval),
        quarantine_invalid_event_times(frames, output, interval),
    ]


def read_traffic_windows(spark: SparkSession, output: str) -> DataFrame:
    """Sum the partial counts from all micro-batches into totals per camera and window."""
    partial_counts = read_parquet(
        spark, f"{output}/windows", WINDOW_COUNT_SCHEMA, missing_ok=True
    )
    return partial_counts.groupBy("source", "window_start").agg(
        F.sum("frames").alias("frames"), F.sum("detections").alias("detections")
    )
