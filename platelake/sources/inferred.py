"""Read and stage logs with schema inference, so that no field is dropped."""

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    count,
    flatten,
    from_json,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from platelake.functions.documents import parse_document
from platelake.functions.evaluation import with_pushdown_barrier, let
from platelake.functions.times import parse_event_time, utc_day
from platelake.runtime import materialize, materialized
from platelake.schemas import DOUBLE, LOG_DOCUMENT, LOG_FILE
from platelake.sources.partitioned import save
from platelake.sources.raw import LOG_PATTERN, matching_files
from platelake.sources.spool import read_files
from platelake.sources.structure import infer_schema

logger = logging.getLogger(__name__)

CORRUPT_RECORD = "_corrupt_record"


def read_json_logs(
    spark: SparkSession, glob: str, schema: StructType | None = None
) -> DataFrame:
    """Recursively read the files matching `<directory>/<name pattern>`, one row per file.

    Each file is one JSON document, possibly multiline. If `schema` is omitted, it is inferred from
    all well-formed logs. A corrupt or empty file has null fields and its raw content in
    `CORRUPT_RECORD`; an unreadable file has an empty string in that column.
    """
    directory, _, pattern = glob.rpartition("/")
    files = read_files(spark, directory, pattern)
    if schema is None:
        files = materialize(_validate_files(files))
        inferred_schema = infer_schema(files.filter("well_formed"))
        document = when(col("well_formed"), from_json("content", inferred_schema))
    else:
        document = parse_document("content", schema)
    return files.withColumn("document", with_pushdown_barrier(document)).selectExpr(
        "document.*",
        f"if(document IS NULL, coalesce(content, ''), NULL) AS {CORRUPT_RECORD}",
    )


def stage_with_inferred_schema(
    files: DataFrame,
    staging_path: str,
    quarantine_path: str,
    pattern: str = LOG_PATTERN,
) -> DataFrame:
    """Stage the well-formed files with all their fields and return the staged table.

    Each row has `path`, `source`, `received_at`, the full log as `document`, and `event_date`,
    which is null if the timestamp cannot be parsed. Corrupt files go to `quarantine_path`
    unchanged. Both outputs are overwritten, so reruns are idempotent.
    """
    with materialized(_validate_files(matching_files(files, pattern))) as validated:
        save(
            validated.filter("NOT well_formed").select(*LOG_FILE.names), quarantine_path
        )
        logs = validated.filter("well_formed")
        schema = infer_schema(logs)
        logger.info("Inferred schema:\n%s", schema.treeString())
        frames = logs.withColumn("document", from_json("content", schema)).selectExpr(
            "path", "source", "modified_at AS received_at", "document", "event_date"
        )
        return save(frames, staging_path, "event_date")


def leaf_summary(staged: DataFrame) -> DataFrame:
    """Profile each populated leaf field of the staged documents: type, counts and numeric max."""

    def build_leaf_stats(path: str, data_type: DataType, values: Column) -> Column:
        is_numeric = isinstance(data_type, NumericType)
        return let(
            values,
            lambda arr: struct(
                lit(path.removeprefix(".")).alias("field_path"),
                lit(data_type.simpleString()).alias("data_type"),
                size(arr).alias("found"),
                (array_max(arr) if is_numeric else lit(None))
                .cast(DOUBLE)
                .alias("highest"),
            ),
        )

    leaves = _leaf_values("", staged.schema["document"].dataType, array("document"))
    return (
        staged.select(inline(array(*[build_leaf_stats(*leaf) for leaf in leaves])))
        .filter("found > 0")
        .groupBy("field_path", "data_type")
        .agg(
            F.sum("found").alias("value_count"),
            count("*").alias("files"),
            F.max("highest").alias("max_number"),
        )
    )


def _validate_files(files: DataFrame) -> DataFrame:
    """Parse each file to add a `well_formed` flag and its `event_date`."""
    parsed = files.select(
        *LOG_FILE.names, parse_document("content", LOG_DOCUMENT).alias("log")
    )
    day = utc_day(parse_event_time("log.timestamp"))
    return parsed.withColumns(
        {"well_formed": isnotnull("log"), "event_date": day}
    ).drop("log")


def _leaf_values(
    path: str, data_type: DataType, values: Column
) -> Iterator[tuple[str, DataType, Column]]:
    """Yield (path, type, non-null values) per leaf under the non-null `values` array at `path`."""
    if isinstance(data_type, StructType):
        for field in data_type:
            field_values = array_compact(values[field.name])
            yield from _leaf_values(
                f"{path}.{field.name}", field.dataType, field_values
            )
    elif isinstance(data_type, ArrayType):
        elements = array_compact(flatten(values))
        yield from _leaf_values(f"{path}[]", data_type.elementType, elements)
    else:
        yield path, data_type, values
