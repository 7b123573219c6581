"""Validate and normalize lookup requests so that an equi-join can serve them.

A request's filters are normalized to sorted `column=value` terms. Each distinct combination of
table and terms is a "question", identified by `question_id`. Lake rows are encoded the same way,
once per requested set of filter columns, so the terms act as the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, StructField

from platelake.functions.documents import has_json_type, json_value
from platelake.functions.times import parse_event_time
from platelake.operators.filters import DEFAULT_LIMIT, MAX_LONG
from platelake.schemas import TIMESTAMP
from platelake.serving.requests import parse_requests
from platelake.sources.lake import Lake, id_column

SERVED, REJECTED = 200, 400


def validate_requests(requests: DataFrame, tables: Lake) -> DataFrame:
    """Return each request's status and either a rejection `reason` or its normalized question."""
    categories = {
        f"{name}.{field.name.lower()}": _type_category(field.dataType)
        for name, table in tables.items()
        for field in table.schema
    }
    category_map = map_from_arrays(
        lit(list(categories)), lit(list(categories.values()))
    )

    def parse_filter(entry: Column) -> Column:
        column = lower(entry["key"])
        category = try_element_at(category_map, concat_ws(".", "table_name", column))
        value = _canonical_filter_text(entry["value"], category)
        return struct(
            column.alias("column"), category.alias("kind"), value.alias("value")
        )

    parsed = parse_requests(requests).withColumns(
        {
            "filters": transform(map_entries("filters"), parse_filter),
            "limit": _parse_limit(),
        }
    )
    terms_sql = "array_sort(array_distinct(transform(filters, f -> f.column || '=' || f.value)))"
    return (
        parsed.withColumn("reason", _rejection_reason(list(tables)))
        .withColumn("terms", when(isnull("reason"), expr(terms_sql)))
        .withColumn("question_id", expr("sha2(table_name || to_json(terms), 224)"))
        .selectExpr(
            "request_id",
            f"if(reason IS NULL, {SERVED}, {REJECTED}) AS status",
            "reason",
            "table_name",
            "terms",
            "`limit`",
            "question_id",
            "question_id || '-' || `limit` AS answer_id",
        )
    )


def row_ids_with_terms(
    name: str, table: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each `row_id` with its `terms` per column set, reading only the required columns."""
    filter_columns = sorted(
        {column for columns in column_sets for column in columns},
        key=lambda column: column + "=",
    )
    masks = [
        sum(1 << filter_columns.index(column) for column in columns)
        for columns in column_sets
    ]
    canonical_sql = {
        field.name.lower(): _canonical_column_sql(field) for field in table.schema
    }
    terms = [
        f"if(getbit(_mask, {bit}) = 1, array('{column}=' || {canonical_sql[column]}), array())"
        for bit, column in enumerate(filter_columns)
    ]
    return table.withColumn("_mask", explode(lit(masks))).select(
        lit(name).alias("table_name"),
        expr(f"concat({', '.join(['array()', *terms])})")
        .cast("array<string>")
        .alias("terms"),
        col(id_column(table)).alias("row_id"),
    )


def _type_category(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "whole" if isinstance(data_type, IntegralType) else "number"
    return "time" if data_type == TIMESTAMP else "text"


def _canonical_filter_text(value: Column, category: Column) -> Column:
    """Encode a filter value to match `_canonical_column_sql`; null if its type is incompatible."""
    text = json_value(value, "string", "string")
    number = json_value(value, "number", "double")
    integer = json_value(value, "number", "bigint")
    is_integer = (integer == number) & (
        integer == json_value(value, "number", "decimal(38,18)")
    )
    return (
        when(category == "text", text)
        .when(category == "time", unix_micros(parse_event_time(text)).cast("string"))
        .when((category == "whole") & is_integer, integer.cast("string"))
        .otherwise((number + 0.0).cast("string"))
    )


def _canonical_column_sql(field: StructField) -> str:
    """Return SQL that encodes a column as a canonical string. Adding zero turns -0.0 into 0.0."""
    column = f"`{field.name}`"
    sql_by_category = {
        "time": f"unix_micros({column})",
        "number": f"double({column}) + 0.0D",
    }
    return f"string({sql_by_category.get(_type_category(field.dataType), column)})"


def _parse_limit() -> Column:
    """Parse a request's limit, using the default if absent and null if not a JSON integer."""
    is_positive_integer = has_json_type("limit", "integer") & (
        json_value("limit", "number", "double") > 0
    )
    return coalesce(
        when(isnull("limit"), DEFAULT_LIMIT),
        json_value("limit", "integer", "bigint"),
        when(is_positive_integer, MAX_LONG),
    )


def _rejection_reason(allowed: Sequence[str]) -> Column:
    """Return a request's first validation error, or null if it is valid."""

    def first_filter_error(field_name: str, prefix: str) -> Column:
        return expr(
            f"'{prefix}' || get(filter(filters, f -> f.{field_name} IS NULL), 0).column"
        )

    is_allowed = coalesce(col("table_name").isin(allowed), lit(False))
    return coalesce(
        when(~col("readable"), "the body is not a JSON object"),
        when(~is_allowed, "the table is unknown or not served"),
        when(
            expr("coalesce(`limit` < 0, true)"),
            "the limit is not a whole number from 0",
        ),
        when(isnull("filters"), "the filters are not an object"),
        first_filter_error("kind", "unknown column: "),
        first_filter_error("value", "the value does not fit the column: "),
    )
