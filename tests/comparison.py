"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples. Timestamps are naive UTC regardless of the local time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sort_rows(zip(*values))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        sortable = [repr(v) if isinstance(v, (list, dict)) else v for v in row]
        return (
            [
                (v is not None, 0 if v is None or isinstance(v, float) else v)
                for v in sortable
            ],
            [v for v in row if isinstance(v, float)],
        )

    return sorted(records, key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, in any order."""
    actual_rows = rows(df)
    expected_rows = sort_rows(expected)
    for one, other in zip(actual_rows, expected_rows):
        assert len(one) == len(other) and all(
            map(_values_match, one, other)
        ), f"{one} instead of {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
