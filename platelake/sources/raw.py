"""The raw zone: unmodified log files, packed into Parquet so that they are cheap to list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    struct,
    substring,
    when,
)

from platelake.functions.text import file_name, name_matches
from platelake.operators.joins import broadcast_if_small, join_null_safe
from platelake.operators.ranking import bucket_offsets, running_totals
from platelake.runtime import use_microsecond_timestamps, materialize, materialized
from platelake.schemas import LOG_FILE, LONG, TEXT, record
from platelake.sources.partitioned import read_parquet, save

LOG_PATTERN = "*.json"
LOG_FOLDER = "recognizer_logs"

RAW_OBJECT = record(LOG_FILE, object_key=TEXT, size_bytes=LONG, content_md5=TEXT)
_VERSION_COLUMNS = ("modified_at", "path")
_FAILURE_COLUMNS = ("object_key", "path", "source", "modified_at")


def matching_files(files: DataFrame, pattern: str = LOG_PATTERN) -> DataFrame:
    """Return the files whose names match `pattern`."""
    return files.filter(name_matches("path", pattern))


def raw_objects(files: DataFrame, pattern: str, folder: str) -> DataFrame:
    """Return the matching files with their `object_key` (`<folder>/<file name>`), size and MD5."""
    return matching_files(files, pattern).select(
        *LOG_FILE.names,
        concat(lit(f"{folder}/"), file_name("path")).alias("object_key"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        md5("content").alias("content_md5"),
    )


def failed_files(objects: DataFrame) -> DataFrame:
    """Return a failure record for each unreadable file in the output of `raw_objects`."""
    return objects.filter("content IS NULL").select(*_FAILURE_COLUMNS)


def land_raw_logs(
    files: DataFrame,
    raw_zone: str,
    pattern: str = LOG_PATTERN,
    folder: str = LOG_FOLDER,
) -> DataFrame:
    """Append the matching files to `<raw_zone>/objects` and return a status row per object key.

    Readable files are deduplicated by name, keeping the latest and breaking ties by greatest path.
    A file is skipped if the zone already has that version or a newer one, so reruns are idempotent
    and existing data is never lost. Unreadable files do not fail the job; those from the current
    run are recorded in `<raw_zone>/failures`.

    Deduplication uses only paths and timestamps, so file contents are written without a shuffle
    unless the list of skipped versions is too large to broadcast.
    """
    spark = files.sparkSession
    objects = raw_objects(files, pattern, folder)
    version = struct(*_VERSION_COLUMNS)
    metadata = materialize(
        objects.select(*_FAILURE_COLUMNS, isnotnull("content").alias("readable"))
    )
    key_stats = metadata.groupBy("object_key").agg(
        F.max(when(col("readable"), version)).alias("winner"),
        count("*").alias("matching_files"),
        count_if(~col("readable")).alias("failed_files"),
    )
    latest_versions = key_stats.join(
        _read_latest_versions(spark, raw_zone), "object_key", "left"
    )
    candidates = join_null_safe(
        metadata.filter("readable"), latest_versions, ["object_key"]
    )
    superseded = candidates.filter(
        (version < col("winner")) | (version <= col("newest"))
    )
    with materialized(
        superseded.select(*_VERSION_COLUMNS)
    ) as to_skip, use_microsecond_timestamps(spark):
        new_objects = objects.join(
            broadcast_if_small(to_skip), list(_VERSION_COLUMNS), "left_anti"
        )
        readable = new_objects.filter("content IS NOT NULL").select(*RAW_OBJECT.names)
        readable.write.mode("append").parquet(f"{raw_zone}/objects")
    save(
        metadata.filter("NOT readable").select(*_FAILURE_COLUMNS),
        f"{raw_zone}/failures",
    )
    return _landing_report(key_stats, read_raw_zone(spark, raw_zone))


def _landing_report(key_stats: DataFrame, landed: DataFrame) -> DataFrame:
    latest = F.max(struct(*_VERSION_COLUMNS, "size_bytes", "content_md5")).alias("file")
    return key_stats.join(
        landed.groupBy("object_key").agg(latest), "object_key", "left"
    ).selectExpr(
        "object_key",
        "if(file IS NULL, 'failed', 'landed') AS status",
        "file.path",
        "file.size_bytes",
        "file.content_md5",
        "matching_files",
        "failed_files",
    )


def read_raw_zone(
    spark: SparkSession, raw_zone: str, missing_ok: bool = False
) -> DataFrame:
    """Read all versions of the files landed by batch or streaming ingestion."""
    return read_parquet(spark, f"{raw_zone}/objects", RAW_OBJECT, missing_ok)


def _read_latest_versions(spark: SparkSession, raw_zone: str) -> DataFrame:
    return (
        read_raw_zone(spark, raw_zone, missing_ok=True)
        .groupBy("object_key")
        .agg(
            F.max(struct(*_VERSION_COLUMNS)).alias("newest"),
            count("*").alias("versions"),
        )
    )


def read_latest_objects(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Read the latest version of each object key in the raw zone."""
    # Few keys have multiple versions. Materializing them gives Spark their size, so it can
    # broadcast them and avoid shuffling file contents.
    multi_version_keys = materialize(
        _read_latest_versions(spark, raw_zone).filter("versions > 1")
    )
    return (
        read_raw_zone(spark, raw_zone)
        .join(multi_version_keys, "object_key", "left")
        .filter(isnull("newest") | (struct(*_VERSION_COLUMNS) == col("newest")))
        .select(*RAW_OBJECT.names)
    )


def sample_log_files(files: DataFrame, destination: str, one_in: int = 20) -> DataFrame:
    """Write a deterministic sample of each camera's JSON logs and read it back.

    A camera's n files are ordered by the MD5 of their paths and the first ceil(n / `one_in`) are
    selected. Candidate hash buckets are computed from paths alone, so the contents of files in
    other buckets are never sorted.
    """
    logs = (
        matching_files(files)
        .withColumn("digest", md5("path"))
        .withColumns({"bucket": substring("digest", 1, 3), "file": lit(1)})
    )
    sample_size = f"(file_total + {one_in - 1:d}) DIV {one_in:d}"
    candidate_buckets = bucket_offsets(logs, ["source"], ["file"]).filter(
        f"file_before < {sample_size}"
    )
    with materialized(candidate_buckets) as offsets:
        ranked = running_totals(logs, ["source"], ["digest", "path"], ["file"], offsets)
        sample = ranked.filter(f"file_so_far <= {sample_size}").selectExpr(
            *files.columns, "file_so_far AS draw", "file_total AS source_files"
        )
        return save(sample, destination)
