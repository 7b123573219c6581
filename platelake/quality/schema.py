"""Schema reports for stored tables, and schema validation against the data dictionary."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when
from pyspark.sql.types import ArrayType, DataType, StructType

from platelake.dictionary import TABLES
from platelake.runtime import literal_table
from platelake.schemas import INT, TEXT, record
from platelake.sources.lake import Lake, without_event_date

SCHEMA_LEAF = record(table_name=TEXT, field_path=TEXT, data_type=TEXT, position=INT)

# Types declared in the published data dictionary for columns that the jobs write as a wider type.
PUBLISHED_TYPES = {"frame_id": INT}


def iter_leaf_fields(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Yield the path and SQL type of every leaf (non-struct, non-array) field, depth first."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_leaf_fields(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_leaf_fields(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type.simpleString()


def _describe_schemas(
    spark: SparkSession, schemas: Mapping[str, StructType]
) -> DataFrame:
    rows = [
        (name, path, data_type, position)
        for name, schema in schemas.items()
        for position, (path, data_type) in enumerate(iter_leaf_fields(schema), start=1)
    ]
    return literal_table(spark, SCHEMA_LEAF, rows)


def schema_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and leaf field, without reading any data."""
    spark = next(iter(tables.values())).sparkSession
    return _describe_schemas(
        spark, {name: table.schema for name, table in tables.items()}
    )


def _published_schema(name: str) -> StructType:
    types = {field.name: field.dataType for field in TABLES[name].schema}
    return record(**{**types, **PUBLISHED_TYPES})


def dictionary_check(lake: Lake) -> DataFrame:
    """Compare stored columns with the data dictionary, ignoring case and order.

    `status` is 'ok', 'wrong_type', 'missing' (not in the table) or 'unexpected' (not in the
    dictionary).
    """

    def select_column_types(report: DataFrame, type_alias: str) -> DataFrame:
        return report.selectExpr(
            "table_name",
            "lower(field_path) AS column_name",
            f"data_type AS {type_alias}",
        )

    stored = schema_report(
        {name: without_event_date(table) for name, table in lake.items()}
    )
    expected = _describe_schemas(
        stored.sparkSession, {name: _published_schema(name) for name in lake}
    )
    status = (
        when(isnull("stored_type"), "missing")
        .when(isnull("expected_type"), "unexpected")
        .when(expr("stored_type = expected_type"), "ok")
        .otherwise("wrong_type")
    )
    joined = select_column_types(expected, "expected_type").join(
        select_column_types(stored, "stored_type"),
        ["table_name", "column_name"],
        "full",
    )
    return joined.withColumn("status", status)
