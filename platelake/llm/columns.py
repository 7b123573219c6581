"""Helpers for adding result columns to a DataFrame without intermediate name collisions."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, translate

from platelake.functions.evaluation import with_pushdown_barrier


def unique_column_name(df: DataFrame, base_name: str = "result") -> str:
    """Return a column name that is not already in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a column, replacing any column with the same name."""
    temp_name = unique_column_name(df)
    return flatten_struct(
        df.withColumn(temp_name, with_pushdown_barrier(struct_col)), temp_name
    )


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Flatten the struct column `name` into top-level columns, replacing any with the same name."""
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def pack_into_struct(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so `extra_cols` can be added without collisions."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def restored(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Undo `pack_into_struct`, keeping `result_cols`, which replace same-named input columns."""
    temp_name = unique_column_name(df.select("row.*"))
    return flatten_struct(
        df.select("row.*", struct(*result_cols).alias(temp_name)), temp_name
    )


def text_or_empty(text: Column | str) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
