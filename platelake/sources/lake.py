"""The lake: six flat Parquet tables under one root, each with one folder per event day."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platelake.dictionary import EVENT_TIME, TABLES
from platelake.functions.times import utc_day
from platelake.runtime import run_in_parallel, literal_table, union_all
from platelake.schemas import DATE, TIMESTAMP, record
from platelake.sources.datasets import table_path
from platelake.sources.partitioned import read_as_stored, write_partitioned
from platelake.storage import Location

Lake = Mapping[str, DataFrame]


def with_event_date(table: DataFrame) -> DataFrame:
    """Add `event_date`, the UTC date of the event time, unless the column already exists."""
    if "event_date" in table.columns:
        return table
    return table.withColumn("event_date", utc_day(EVENT_TIME))


def without_event_date(table: DataFrame) -> DataFrame:
    """Drop the `event_date` partition column."""
    return table.drop("event_date")


def id_column(table: DataFrame) -> str:
    """Return the id column's name. It is always first, but legacy lakes name it differently."""
    return table.columns[0]


def union_tables(tables: Lake) -> DataFrame:
    """Union several tables, adding `table_name` as the first column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def write_table(table: DataFrame, root: str, name: str, replace: str = "table") -> None:
    """Write a lake table, overwriting the whole 'table' or only the affected 'partitions'."""
    write_partitioned(
        with_event_date(table), f"{root}/{name}", "event_date", replace=replace
    )


def write_lake(
    spark: SparkSession, tables: Lake, root: str, replace: str = "table"
) -> None:
    """Write several lake tables in parallel."""
    run_in_parallel(
        spark, lambda name: write_table(tables[name], root, name, replace), tables
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with `read_stored_table`, falling back to `empty_table` if it has no files."""
    df = read_stored_table(spark, root, name)
    return empty_table(spark, name) if df is None else df


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty lake table with the data dictionary's schema plus `event_date`."""
    return literal_table(spark, record(TABLES[name].schema, event_date=DATE))


def read_stored_table(
    spark: SparkSession, root: str, name: str, missing_ok: bool = False
) -> DataFrame | None:
    """Read a lake table using the schema stored in its files; return None if it has no files.

    Reads `<root>/<name>`, falling back to an export such as `<root>/lake_car.parquet`. Legacy
    lakes may be partitioned by event time.
    """
    path = f"{root}/{name}"
    if not Location(spark, path).exists():
        path = table_path(root, TABLES[name].export_name)
    ignored_errors = {
        "UNABLE_TO_INFER_SCHEMA",
        *(["PATH_NOT_FOUND"] if missing_ok else []),
    }
    try:
        df = read_as_stored(spark, path)
    except AnalysisException as error:
        if error.getCondition() not in ignored_errors:
            raise
        return None
    # Partition type inference is wrong if all values are null or a timestamp has microseconds.
    for column, data_type in (("event_date", DATE), (EVENT_TIME, TIMESTAMP)):
        has_type_mismatch = (
            column in df.columns and df.schema[column].dataType != data_type
        )
        if has_type_mismatch and Location(spark, f"{path}/{column}=*").count_matches():
            df = df.withColumn(column, col(column).cast(data_type))
    return df


def read_lake(
    spark: SparkSession, root: str, names: Iterable[str] = TABLES
) -> dict[str, DataFrame]:
    """Read the lake's tables into a dict keyed by table name."""
    names = list(names)
    return dict(
        zip(
            names,
            run_in_parallel(spark, lambda name: read_table(spark, root, name), names),
        )
    )
