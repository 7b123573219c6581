"""Sessionize sightings from all of a site's cameras into vehicle stays.

Open stays are persisted between micro-batches in a table rather than in a session window's state
store. This keeps them queryable while the vehicle is still on site, and allows a parked vehicle's
sightings to be pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from platelake.functions.times import HOUR
from platelake.operators.detections import sightings
from platelake.operators.joins import with_site
from platelake.operators.sequences import event_spans, assign_session_ids
from platelake.schemas import LONG, TEXT, TIMESTAMP, record
from platelake.sources.loads import LoadLog, RollingTable
from platelake.sources.partitioned import read_parquet, save_all
from platelake.streaming.base import (
    MAX_DELAY,
    write_batches_exactly_once,
    quarantine_invalid_event_times,
    filter_valid_event_times,
)

STAY_SCHEMA = record(
    site=TEXT,
    plate_text=TEXT,
    stay_start=TIMESTAMP,
    stay_end=TIMESTAMP,
    sightings=LONG,
    sources=LONG,
)

# One row per stay and camera. `start` and `end` are the bounds of the whole stay.
_PARTIAL_STAY_SCHEMA = record(
    site=TEXT,
    plate_text=TEXT,
    source=TEXT,
    start=TIMESTAMP,
    end=TIMESTAMP,
    sightings=LONG,
    received_at=TIMESTAMP,
)
_VEHICLE_KEY = ["plate_text", "site"]


def stream_site_stays(
    frames: DataFrame,
    cameras: DataFrame,
    output: str,
    gap_seconds: int = 1_800,
    interval: str | None = None,
    max_out_of_order_seconds: int = HOUR,
) -> list[StreamingQuery]:
    """Track stays and append each to `<output>/finished` once no on-time frame can change it.

    An inactivity gap over `gap_seconds` ends a stay. A late sighting may extend a stay or merge
    two. Stays remain open for files that arrive up to `max_out_of_order_seconds` out of order.
    Sightings that arrive even later might belong to a finished stay and go to `<output>/too_late`.
    """

    def update_stays(batch: DataFrame, load_no: int, incoming_dir: str) -> dict:
        log = LoadLog(batch.sparkSession, output)
        state_table = _recent_partial_stays_table(batch.sparkSession, output)
        metadata = log.notes(load_no - 1)
        open_stays = state_table.after(load_no - 1).filter(~_is_finished(metadata))
        is_too_late = _is_finished(metadata, "event_time", gap_seconds)
        partial_stays = state_table.write(
            _merge_partial_stays(open_stays, batch.filter(~is_too_late), gap_seconds),
            load_no,
        )

        if (
            max_received_at := partial_stays.agg(
                F.max(unix_seconds("received_at"))
            ).first()[0]
        ) is not None:
            metadata = {
                "finished_before": max_received_at
                - MAX_DELAY
                - max_out_of_order_seconds
                - gap_seconds
            }
        finished_stays = _aggregate_stays(partial_stays.filter(_is_finished(metadata)))
        save_all(
            incoming_dir, finished=finished_stays, too_late=batch.filter(is_too_late)
        )
        return metadata

    site_sightings = (
        with_site(sightings(filter_valid_event_times(frames)), cameras)
        .filter("site IS NOT NULL")
        .select(*_VEHICLE_KEY, "source", "event_time", "received_at")
    )
    return [
        write_batches_exactly_once(site_sightings, update_stays, output, interval),
        quarantine_invalid_event_times(frames, output, interval),
    ]


def read_site_stays(spark: SparkSession, output: str) -> DataFrame:
    """Read all finished and open stays."""
    log = LoadLog(spark, output)
    load_no = log.last_applied()
    finished_stays = read_parquet(
        spark, f"{output}/finished", STAY_SCHEMA, missing_ok=True
    )
    partial_stays = _recent_partial_stays_table(spark, output).after(load_no)
    open_stays = partial_stays.filter(~_is_finished(log.notes(load_no)))
    return _aggregate_stays(open_stays).unionByName(finished_stays)


def _recent_partial_stays_table(spark: SparkSession, output: str) -> RollingTable:
    return RollingTable(spark, f"{output}/recent", _PARTIAL_STAY_SCHEMA)


def _is_finished(
    metadata: dict, time_column: str = "end", margin_seconds: int = 0
) -> Column:
    if "finished_before" not in metadata:
        return lit(False)
    return unix_seconds(time_column) < metadata["finished_before"] + margin_seconds


def _merge_partial_stays(
    partial_stays: DataFrame, new_sightings: DataFrame, gap_seconds: int
) -> DataFrame:
    last_received = F.max("received_at").alias("received_at")
    spans = event_spans(
        new_sightings,
        [*_VEHICLE_KEY, "source"],
        gap_seconds,
        count("*").alias("sightings"),
        last_received,
    )
    stay_window = Window.partitionBy(*_VEHICLE_KEY, "session")
    return (
        assign_session_ids(partial_stays.unionByName(spans), _VEHICLE_KEY, gap_seconds)
        .groupBy(*_VEHICLE_KEY, "session", "source")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("sightings").alias("sightings"),
            last_received,
        )
        .withColumns(
            {
                "start": F.min("start").over(stay_window),
                "end": F.max("end").over(stay_window),
            }
        )
    )


def _aggregate_stays(partial_stays: DataFrame) -> DataFrame:
    return (
        partial_stays.groupBy(*_VEHICLE_KEY, "start", "end")
        .agg(F.sum("sightings").alias("sightings"), count("*").alias("sources"))
        .withColumnsRenamed({"start": "stay_start", "end": "stay_end"})
        .to(STAY_SCHEMA)
    )
