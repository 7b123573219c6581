"""Serve a single lookup request."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from platelake.operators.filters import DEFAULT_LIMIT, equality_filter, limit_rows
from platelake.sources.lake import Lake, id_column, read_table, without_event_date

# Allowlist of tables that callers may query. The car table is excluded.
SERVED_TABLES = ("bodyStyle", "color", "makeModelYear", "country", "plate")


def lookup(
    lake: Lake,
    table_name: str,
    filters: Mapping[str, object] | None = None,
    limit: int = DEFAULT_LIMIT,
    allowed: Collection[str] = SERVED_TABLES,
) -> DataFrame:
    """Return up to `limit` rows that match all equality `filters`, in ascending id order.

    Raises `ValueError` for a table that is not `allowed`, an unknown column, a value incompatible
    with its column's type, or an invalid limit.
    """
    _require_served(table_name, allowed)
    table = lake[table_name]
    matching = equality_filter(table, {} if filters is None else filters)
    return limit_rows(without_event_date(matching), id_column(table), limit)


def open_for_lookup(
    spark: SparkSession,
    root: str,
    table_name: str,
    allowed: Collection[str] = SERVED_TABLES,
) -> Lake:
    """Return a lake with only the requested table, to avoid listing the other tables' files."""
    _require_served(table_name, allowed)
    return {table_name: read_table(spark, root, table_name)}


def _require_served(table_name: object, allowed: Collection[str]) -> None:
    if not isinstance(table_name, str) or table_name not in allowed:
        raise ValueError(f"table {table_name!r} is unknown or not served")
