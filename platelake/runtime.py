"""Spark session utilities: shared working directories, lineage truncation and parallel actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platelake.storage import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_settings_lock = threading.Lock()
_active_overrides: dict[tuple[int, str], list[str | None]] = {}
_tables_to_release: ContextVar[list[TemporaryFolder]] = ContextVar("tables_to_release")


def work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh path in the folder that all executors share, `spark.checkpoint.dir`.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="platelake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary table in the shared directory and read it back.

    The table survives executor loss, keeps generated IDs stable, supports column pruning, and gives
    the optimizer an accurate size for choosing join strategies. It is kept until the enclosing
    `releasing_tables` block exits or, if there is none, until the application ends.
    """
    materialized_df, temp_dir = _write_temp_table(df)
    _tables_to_release.get([]).append(temp_dir)
    return materialized_df


@contextmanager
def releasing_tables() -> Iterator[None]:
    """On exit, delete the tables `materialize` created in this block. Write results before then."""
    temp_dirs: list[TemporaryFolder] = []
    token = _tables_to_release.set(temp_dirs)
    try:
        yield
    finally:
        _tables_to_release.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate tables."""
    with releasing_tables():
        materialized_df, temp_dir = _write_temp_table(job())
    _tables_to_release.get([]).append(temp_dir)
    return materialized_df


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits."""
    materialized_df, temp_dir = _write_temp_table(df)
    try:
        yield materialized_df
    finally:
        temp_dir.remove()


def _write_temp_table(df: DataFrame) -> tuple[DataFrame, TemporaryFolder]:
    spark = df.sparkSession
    path = work_dir(spark, "intermediate")
    temp_dir = TemporaryFolder(spark, path)
    # The table supersedes its upstream shuffle files, so delete them without waiting for GC.
    shuffle_cleanup = session_setting(spark, _SHUFFLE_CLEANUP, "true")
    with use_microsecond_timestamps(spark), shuffle_cleanup:
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path), temp_dir


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on a few items, one thread each, so their Spark jobs run concurrently."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If blocks overlap, the last to exit restores it."""
    override_key = (id(spark), key)
    with _settings_lock:
        _active_overrides.setdefault(override_key, []).append(spark.conf.get(key, None))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            previous_value = _active_overrides[override_key].pop()
            if not _active_overrides[override_key]:
                del _active_overrides[override_key]
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager:
    """Write Parquet timestamps as microseconds.

    Spark's default encoding is slower and does not support predicate pushdown.
    """
    return session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def literal_table(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as the leaf fields of a schema."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
