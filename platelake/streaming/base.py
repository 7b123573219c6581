"""Shared helpers for streaming jobs.

A job takes a streaming DataFrame and an output directory and returns its running queries. Its
checkpoints are stored in that directory, so they stay consistent with the output. With a trigger
`interval` such as '1 minute' it keeps running; otherwise it processes the available data and stops.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from platelake.functions.times import DAY, HOUR, MICROS_PER_SECOND, micros_between
from platelake.operators.detections import with_event_time
from platelake.runtime import releasing_tables
from platelake.sources.loads import LoadLog

# A frame's event time is valid if it is at most this many seconds before or after its arrival.
MAX_DELAY = DAY
MAX_LEAD = HOUR


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`, at most `max_files` per batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir)


def _start_query(
    writer: DataStreamWriter,
    output_dir: str,
    checkpoint_name: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", f"{output_dir}/_progress/{checkpoint_name}"
    )
    return writer.trigger(**trigger).start()


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `handler` with each batch and its 1-based number. A restart may replay the last one."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with releasing_tables():
            handler(batch, batch_id + 1)

    return _start_query(
        df.writeStream.foreachBatch(process_batch), output_dir, "batches", interval
    )


def write_batches_exactly_once(
    df: DataFrame,
    prepare: Callable[[DataFrame, int, str], dict | None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Apply each batch to `output_dir` exactly once.

    `prepare` is the `LoadLog.apply` callback, with the batch and its number as leading arguments.
    """

    def apply_batch(batch: DataFrame, load_no: int) -> None:
        LoadLog(batch.sparkSession, output_dir).apply(
            load_no, partial(prepare, batch, load_no)
        )

    return start_foreach_batch(df, apply_batch, output_dir, interval)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _has_valid_event_time() -> Column:
    # Check the distance from the range's midpoint so that a filter parses the timestamp only once.
    midpoint = (MAX_DELAY - MAX_LEAD) * MICROS_PER_SECOND // 2
    half_width = (MAX_DELAY + MAX_LEAD) * MICROS_PER_SECOND // 2
    delay = micros_between("event_time", "received_at")
    return coalesce(F.abs(delay - midpoint) <= half_width, lit(False))


def filter_valid_event_times(frames: DataFrame) -> DataFrame:
    """Return the frames with a valid event time.

    A timestamp far in the future would advance the watermark and close every window.
    """
    return with_event_time(frames).filter(_has_valid_event_time())


def quarantine_invalid_event_times(
    frames: DataFrame, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Append frames with an invalid event time, unchanged, to `<output_dir>/set_aside`."""
    invalid_frames = (
        with_event_time(frames).filter(~_has_valid_event_time()).select(*frames.columns)
    )
    writer = invalid_frames.writeStream.format("parquet").option(
        "path", f"{output_dir}/set_aside"
    )
    return _start_query(writer, output_dir, "set_aside", interval)
