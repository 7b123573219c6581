"""Streaming ingestion of logs into the raw zone, the staging zone and the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platelake.plans.incremental import LakeLoader
from platelake.runtime import materialize, materialized, releasing_tables
from platelake.sources.partitioned import read_parquet, save_all
from platelake.sources.raw import LOG_FOLDER, LOG_PATTERN, failed_files, raw_objects
from platelake.sources.spool import LISTED_FILE, list_files, with_content
from platelake.sources.staging import stage_files
from platelake.storage import Location
from platelake.streaming.base import (
    write_batches_exactly_once,
    start_foreach_batch,
    read_parquet_stream,
)


def stream_raw_logs(
    files: DataFrame,
    raw_zone: str,
    pattern: str = LOG_PATTERN,
    folder: str = LOG_FOLDER,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append incoming files to `<raw_zone>/objects`, and unreadable ones to `<raw_zone>/failures`.

    Files with the same name are all kept as separate versions.
    """

    def land_batch(batch: DataFrame, _load_no: int, incoming_dir: str) -> None:
        # Materialize so that each file is read once. If it were read twice and only one read
        # failed, it would end up in both tables or in neither.
        with materialized(batch) as objects:
            readable = objects.filter("content IS NOT NULL")
            save_all(incoming_dir, objects=readable, failures=failed_files(objects))

    return [
        write_batches_exactly_once(
            raw_objects(files, pattern, folder), land_batch, raw_zone, interval
        )
    ]


def stream_spool(
    spark: SparkSession,
    spool: str,
    raw_zone: str,
    pattern: str = LOG_PATTERN,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Run `stream_raw_logs` on the files under `spool`, including old, empty and unreadable ones.

    The spool is listed at startup and then every `interval`. New files and new versions are
    appended to a manifest in the raw zone, which serves as the streaming source.
    """
    state_dir = f"{raw_zone}/_spool"
    manifest_path = f"{state_dir}/manifest"

    @releasing_tables()
    def update_manifest(*_: object) -> None:
        known_files = read_parquet(spark, manifest_path, LISTED_FILE)
        new_files = list_files(spark, spool, pattern).join(
            known_files, ["path", "modified_at"], "left_anti"
        )
        if not (new_files := materialize(new_files)).isEmpty():
            new_files.write.mode("append").parquet(manifest_path)

    Location(spark, manifest_path).make_folder()
    update_manifest()
    files = with_content(read_parquet_stream(spark, manifest_path, LISTED_FILE))
    queries = stream_raw_logs(files, raw_zone, pattern, interval=interval)
    if interval:
        rate_stream = spark.readStream.format("rate").load()
        queries.append(
            start_foreach_batch(rate_stream, update_manifest, state_dir, interval)
        )
    return queries


def stream_to_staging(
    files: DataFrame, staging_zone: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Parse incoming files into `<staging_zone>/frames` and `<staging_zone>/quarantine`.

    Follows the same rules as `stage_files`. Late logs go to the partition for their event date.
    """

    def stage_batch(batch: DataFrame, _load_no: int, incoming_dir: str) -> None:
        stage_files(batch, f"{incoming_dir}/frames", f"{incoming_dir}/quarantine")

    return [write_batches_exactly_once(files, stage_batch, staging_zone, interval)]


def stream_to_lake(
    frames: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Merge each batch of staged frames into the six tables under `root`.

    Cars and plates are deduplicated against the existing day partitions instead of a state store.
    No watermark is needed, so late frames are never dropped and no streaming state accumulates.
    """
    loader = LakeLoader(root, series="stream", private_session=True)
    return [start_foreach_batch(frames, loader.merge, root, interval)]
