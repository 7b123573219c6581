"""Parquet tables with one folder per day."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from platelake.runtime import (
    use_microsecond_timestamps,
    run_in_parallel,
    literal_table,
    session_setting,
)
from platelake.storage import Location

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# For tables with a plateText column, a Bloom filter lets lookups skip non-matching row groups.
_PLATE_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#plateText": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# A row group cannot be split across tasks, so read-once intermediate tables need small ones.
SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 2**20)}

_OVERWRITE_MODES = {"table": "static", "partitions": "dynamic"}
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_PARALLEL_DISCOVERY_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` holds non-table files, which overwriting a mistyped path would delete."""
    for name in Location(spark, path).names():
        if not name.startswith("part-") and "=" not in name:
            raise ValueError(
                f"{path} holds {name}, so it is not a table that may be replaced"
            )


def require_day_partitions(spark: SparkSession, path: str, column: str) -> None:
    """Raise unless `path` is a table partitioned by `column`.

    A job that reads by day would otherwise treat a missing or unpartitioned table as empty.
    """
    table = Location(spark, path)
    if not table.exists() or any(
        not name.startswith(f"{column}=") for name in table.names()
    ):
        raise ValueError(f"{path} is not a table with one folder per {column}")


def write_partitioned(
    df: DataFrame, path: str, *by: str, replace: str = "table", rebalance: bool = True
) -> None:
    """Write `df` partitioned by the `by` columns. The write is idempotent.

    `replace` is 'table' to overwrite the whole table, or 'partitions' to overwrite only the
    partitions present in `df`. Rebalancing coalesces a small partition into one file and splits a
    large one across many tasks; disable it if the data is already suitably partitioned.
    """
    if replace not in _OVERWRITE_MODES:
        raise ValueError(f"replace must be 'table' or 'partitions', not {replace!r}")
    require_replaceable(df.sparkSession, path)
    output_df = df.hint("rebalance", *by) if rebalance else df
    _write(
        output_df,
        path,
        by,
        "overwrite",
        partitionOverwriteMode=_OVERWRITE_MODES[replace],
    )


def append_partitioned(df: DataFrame, path: str, *by: str) -> None:
    """Append `df` to a table partitioned by the `by` columns, leaving existing files unchanged."""
    _write(df.hint("rebalance", *by), path, by, "append")


def _write(
    df: DataFrame, path: str, by: Sequence[str], mode: str, **options: str
) -> None:
    spark = df.sparkSession
    # Opening files dominates the cost of a small write, so avoid coalescing it into a single task.
    with session_setting(
        spark, _MIN_PARTITION_SIZE_KEY, "1b"
    ), use_microsecond_timestamps(spark):
        df.write.options(**options, **_PLATE_BLOOM_FILTER_OPTIONS).mode(
            mode
        ).partitionBy(*by).parquet(path)


def small_scan_tasks(spark: SparkSession) -> AbstractContextManager:
    """Limit the input split size so that a partitioned write can sort frames without spilling.

    Frames are over ten times larger in memory than in Parquet.
    """
    return session_setting(spark, _MAX_PARTITION_BYTES_KEY, "16m")


def replace_days(
    df: DataFrame,
    path: str,
    column: str,
    days: Iterable[date | None],
    rebalance: bool = True,
) -> None:
    """Overwrite the partitions for `days` with `df`, which must only contain rows for those days.

    Dynamic overwrite skips existing partitions that have no rows in `df`, so those are explicitly
    overwritten with an empty file.
    """
    write_partitioned(df, path, column, replace="partitions", rebalance=rebalance)
    existing_days = stored_days(df.sparkSession, path, column).intersection(days)
    for day in existing_days - count_rows_by_day(df, column).keys():
        save(df.drop(column).limit(0), _day_partition_path(path, column, day))


def stored_days(spark: SparkSession, path: str, column: str) -> set[date | None]:
    """Return a table's partition dates, or an empty set if the table does not exist."""
    partition_specs = [name.partition("=") for name in Location(spark, path).names()]
    values = [value for name, _, value in partition_specs if name == column]
    return {
        None if value == NULL_PARTITION else date.fromisoformat(value)
        for value in values
    }


def _day_partition_path(path: str, column: str, day: date | None) -> str:
    return f"{path}/{column}={day or NULL_PARTITION}"


def _tune_partition_discovery(spark: SparkSession, path: str) -> AbstractContextManager:
    """Increase the parallel partition discovery threshold on local disk and HDFS.

    Spark launches a listing job above 32 directories. For so few, that only helps on object stores.
    """
    if Location(spark, path).scheme in ("file", "hdfs"):
        return session_setting(spark, _PARALLEL_DISCOVERY_THRESHOLD_KEY, "1000")
    return nullcontext()


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False
) -> DataFrame:
    """Read a table with an explicit schema. Unlike inference, this also works on empty tables."""
    if missing_ok and not Location(spark, path).exists():
        return literal_table(spark, schema)
    with _tune_partition_discovery(spark, path):
        return spark.read.schema(schema).parquet(path)


def read_as_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    with _tune_partition_discovery(spark, path):
        return spark.read.parquet(path)


def save(df: DataFrame, path: str, *by: str, rebalance: bool = True) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back.

    See `write_partitioned` for `by` and `rebalance`.
    """
    if by:
        write_partitioned(df, path, *by, rebalance=rebalance)
    else:
        require_replaceable(df.sparkSession, path)
        with use_microsecond_timestamps(df.sparkSession):
            df.write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def save_with_small_row_groups(df: DataFrame, path: str) -> DataFrame:
    """Like `save`, but write row groups that `small_scan_tasks` can spread across many tasks."""
    require_replaceable(df.sparkSession, path)
    with use_microsecond_timestamps(df.sparkSession):
        df.write.options(**SMALL_ROW_GROUPS).mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def save_all(root: str, **tables: DataFrame) -> list[DataFrame]:
    """Save several tables in parallel, each to `<root>/<name>`, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return run_in_parallel(
        spark, lambda name: save(tables[name], f"{root}/{name}"), tables
    )


def count_rows_by_day(
    df: DataFrame, column: str = "event_date"
) -> dict[date | None, int]:
    """Return the row count per day. With one row per date, the result is safe to collect."""
    return dict(df.groupBy(column).count().collect())


def read_days(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    days: Iterable[date | None],
    as_stored: bool = False,
) -> DataFrame:
    """Read the existing partitions for `days` without listing files in other partitions.

    With `as_stored`, the file schemas are merged and `schema` is used only if none of them exist.
    """
    partition_paths = [_day_partition_path(path, column, day) for day in days]
    existing_paths = [
        folder for folder in partition_paths if Location(spark, folder).exists()
    ]
    if not existing_paths:
        return literal_table(spark, schema)
    reader = (
        spark.read.option("mergeSchema", True)
        if as_stored
        else spark.read.schema(schema)
    )
    with _tune_partition_discovery(spark, path):
        return reader.option("basePath", path).parquet(*existing_paths)


def count_rows_and_files(df: DataFrame, column: str) -> DataFrame:
    """Count the `rows` and data `files` per partition value of a file-backed DataFrame."""
    per_file = df.groupBy(column, "_metadata.file_path").count()
    return per_file.groupBy(column).agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )
