"""The staging zone: logs as nested Parquet, one folder per event day."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, expr, get, inline
from pyspark.sql.types import IntegralType, StructType

from platelake.functions.detection import candidate_field, detection_count, frame_schema
from platelake.functions.documents import parse_document
from platelake.functions.times import from_epoch_millis, parse_event_time, utc_day
from platelake.runtime import run_in_parallel, materialized
from platelake.schemas import DATE, FRAME, LOG_DOCUMENT, LOG_FILE, TEXT, record
from platelake.sources.partitioned import read_parquet, save, write_partitioned
from platelake.sources.raw import LOG_PATTERN, matching_files

STAGED_FRAME = record(FRAME, path=TEXT, event_date=DATE)


def well_formed_logs(files: DataFrame, schema: StructType = LOG_DOCUMENT) -> DataFrame:
    """Return the `path`, `source` and parsed fields of each JSON file that conforms to `schema`."""
    document = array_compact(array(parse_document("content", schema)))
    return matching_files(files).select("path", "source", inline(document))


def parse_logs(files: DataFrame, pattern: str = LOG_PATTERN) -> DataFrame:
    """Parse each matching file into `document`, keeping raw `content` only for corrupt files."""
    parsed = matching_files(files, pattern).select(
        *LOG_FILE.names, parse_document("content", LOG_DOCUMENT).alias("document")
    )
    return parsed.withColumn("content", expr("if(document IS NULL, content, NULL)"))


def staged_frames(parsed: DataFrame) -> DataFrame:
    """Return the well-formed frames from `parse_logs`. Invalid times give a null `event_date`."""
    frames = parsed.filter("document IS NOT NULL").selectExpr(
        "document.*", "source", "modified_at AS received_at", "path"
    )
    return frames.withColumn("event_date", utc_day(parse_event_time()))


def quarantined_files(parsed: DataFrame) -> DataFrame:
    """Return the corrupt files from `parse_logs` with their original content."""
    return parsed.filter("document IS NULL").select(*LOG_FILE.names)


def stage_logs(
    spark: SparkSession, raw_path: str, staging_path: str, quarantine_path: str
) -> None:
    """Run `stage_files` on the table of raw files at `raw_path`."""
    stage_files(read_parquet(spark, raw_path, LOG_FILE), staging_path, quarantine_path)


def stage_files(
    files: DataFrame,
    staging_path: str,
    quarantine_path: str,
    pattern: str = LOG_PATTERN,
) -> None:
    """Convert raw files to staged frames and quarantine corrupt files.

    Each file is parsed once. Both outputs are overwritten, so reruns are idempotent.
    """
    with materialized(parse_logs(files, pattern)) as parsed:
        writes = (
            lambda: write_partitioned(
                staged_frames(parsed), staging_path, "event_date"
            ),
            lambda: save(quarantined_files(parsed), quarantine_path),
        )
        run_in_parallel(files.sparkSession, lambda write: write(), writes)


def write_by_day(frames: DataFrame, staging_path: str, rebalance: bool = True) -> None:
    """Overwrite `staging_path` with the unmodified frames, partitioned by event date.

    Accepts any schema whose `timestamp` is a string or epoch milliseconds.
    """
    is_epoch_millis = isinstance(frames.schema["timestamp"].dataType, IntegralType)
    event_time = (
        from_epoch_millis(col("timestamp")) if is_epoch_millis else parse_event_time()
    )
    output_df = frames.withColumn("event_date", utc_day(event_time))
    write_partitioned(output_df, staging_path, "event_date", rebalance=rebalance)


def read_staging(
    spark: SparkSession, staging_path: str, attributes: Iterable[str] = ()
) -> DataFrame:
    """Read staged frames, pruning the schema to the detection `attributes` if any are given.

    Filters on `event_date` benefit from partition pruning.
    """
    return read_parquet(spark, staging_path, frame_schema(attributes, STAGED_FRAME))


def staged_overview(staged: DataFrame) -> DataFrame:
    """Return one flat row per staged frame, with the text and model year of its first detection."""
    first_models = get("plates.car.makeModelYear", 0)
    return staged.select(
        "path",
        "source",
        "frame_id",
        "timestamp",
        "event_date",
        detection_count().alias("detections"),
        get("plates.text", 0).alias("first_text"),
        candidate_field(first_models, "year").alias("first_year"),
    )


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the corrupt files that were quarantined during staging."""
    return read_parquet(spark, quarantine_path, LOG_FILE)
