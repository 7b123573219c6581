"""Filter, limit and serialize rows based on untrusted caller input."""

import math
import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright
from pyspark.sql.types import IntegralType, NumericType, StructField

from platelake.dictionary import EVENT_TIME
from platelake.functions.documents import json_record
from platelake.functions.times import event_time_value
from platelake.schemas import TEXT, TIMESTAMP

DEFAULT_LIMIT = 100
MAX_LONG = 2**63 - 1

_HISTOGRAM_BITS = 13
# Maximum rows in a task's in-memory top-N heap when selecting the lowest ids.
_HEAP_ROWS = 4096


def equality_filter(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return the rows that match all equality filters. Column names are case-insensitive.

    Values become typed literals, never SQL, and the predicates are pushed down to Parquet. Raises
    `ValueError` for an unknown column or a value incompatible with its column's type.
    """
    if not isinstance(filters, Mapping):
        raise ValueError("filters must map column names to values")
    fields = {field.name.lower(): field for field in df.schema}
    for name, value in filters.items():
        field = fields.get(str(name).lower())
        if field is None:
            raise ValueError(f"unknown column {name!r}")
        df = df.filter(_equality_predicate(field, value))
        if field.name == EVENT_TIME and "event_date" in fields:
            df = df.filter(col("event_date") == event_time_value(value).date())
    return df


def _equality_predicate(field: StructField, value: object) -> Column:
    column = col(field.name)
    data_type = field.dataType
    if isinstance(value, str) and data_type in (TEXT, TIMESTAMP):
        return column == (value if data_type == TEXT else event_time_value(value))
    is_number = type(value) is int or (
        isinstance(value, float) and math.isfinite(value)
    )
    if is_number and isinstance(data_type, IntegralType):
        fits_in_long = value == int(value) and -MAX_LONG - 1 <= value <= MAX_LONG
        return column == int(value) if fits_in_long else lit(False)
    if is_number and isinstance(data_type, NumericType):
        if value == 0:
            # A pushed-down Parquet filter would treat -0.0 and 0.0 as different values.
            return F.abs(column) == 0
        return (
            column == float(value) if abs(value) <= sys.float_info.max else lit(False)
        )
    raise ValueError(
        f"{value!r} does not fit the {data_type.simpleString()} column {field.name}"
    )


def limit_rows(df: DataFrame, order_by: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the first `limit` rows by the integer id column `order_by`, ascending, nulls first.

    Histograms of the id column select whole id ranges until the remaining limit is small enough
    for a single top-N scan. Only the result is sorted, and the table is never copied, regardless
    of the limit.
    """
    if type(limit) is not int or limit < 0:
        raise ValueError(f"the limit must be a whole number from 0, not {limit!r}")
    row_id = col(order_by)
    is_selected = lit(False)
    candidates = df
    remaining = limit
    low, high = -MAX_LONG - 1, MAX_LONG
    while remaining > _HEAP_ROWS and low != high:
        for low, high, row_count in _id_histogram(candidates, row_id, high - low):
            if remaining < row_count:
                break
            remaining -= row_count
        else:
            return df.orderBy(row_id)
        is_selected = lit(low is not None) & (row_id.isNull() | (row_id < low))
        candidates = df.filter(
            row_id.isNull() if low is None else row_id.between(low, high)
        )
    ordered = candidates if low == high else candidates.orderBy(row_id)
    return df.filter(is_selected).unionByName(ordered.limit(remaining)).orderBy(row_id)


def _id_histogram(df: DataFrame, row_id: Column, id_span: int) -> list[tuple]:
    """Return (min id, max id, row count) for at most a few thousand bins, sorted with nulls first.

    No two ids may differ by more than `id_span`.
    """
    shift = max(id_span.bit_length() - _HISTOGRAM_BITS, 0)
    bins = df.groupBy(shiftright(row_id.cast("bigint"), shift))
    ranges = [
        row[1:] for row in bins.agg(F.min(row_id), F.max(row_id), count("*")).collect()
    ]
    return sorted(ranges, key=lambda id_range: (id_range[0] is not None, id_range))


def json_records(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select `keep_cols` and serialize the whole row as a JSON `record` with string values."""
    return df.select(*keep_cols, json_record(df.schema).alias("record"))
