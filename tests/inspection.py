"""Helpers for inspecting query plans and data files, and for injecting failures."""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from platelake.runtime import session_setting


def get_physical_plan(df: DataFrame) -> str:
    """Return the current formatted physical plan. After `collect`, this is the final plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_scanned_columns(df: DataFrame) -> set[str]:
    """Return the names of all fields read by the plan's file scans, including nested fields."""
    schemas = re.findall(r"ReadSchema: (.*)", get_physical_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def list_data_files(folder: str) -> set[str]:
    """List the Parquet files under a folder. Every write generates new file names."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("part-*.parquet")
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@contextmanager
def interrupted(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a function to raise if its arguments satisfy `when`, and expect that failure."""
    original = getattr(owner, name)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield
