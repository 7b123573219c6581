"""Column profiling for flat tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length
from pyspark.sql.types import IntegralType, StructField

from platelake.runtime import literal_table
from platelake.schemas import DOUBLE, INT, TEXT, TIMESTAMP, record
from platelake.sources.lake import union_tables

_COLUMN_METADATA = record(
    table_name=TEXT, position=INT, column_name=TEXT, data_type=TEXT
)


def _typed_cell_sql(field: StructField) -> str:
    """Build SQL that stores a value losslessly in one of three columns: bigint, double, string."""
    typed_exprs = {
        "whole": "bigint(NULL)",
        "number": "double(NULL)",
        "text": "string(NULL)",
    }
    quoted_name = f"`{field.name}`"
    if field.dataType == TIMESTAMP:
        typed_exprs["whole"] = f"unix_micros({quoted_name})"
    elif isinstance(field.dataType, IntegralType):
        typed_exprs["whole"] = f"bigint({quoted_name})"
    elif field.dataType == DOUBLE:
        typed_exprs["number"] = quoted_name
    else:
        typed_exprs["text"] = f"string({quoted_name})"
    return ", ".join(typed_exprs.values())


def _unpivot_columns(table: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{position}, {_typed_cell_sql(field)}"
        for position, field in enumerate(table.schema)
    )
    stack_expr = expr(f"stack({len(table.schema)}, {stack_args})")
    return table.select(stack_expr.alias("position", "whole", "number", "text"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: row, null and exact distinct counts, double range, max string length.

    Each table is scanned once, unpivoted and grouped by value, so a skewed column is
    pre-aggregated before the shuffle and an ID column is distributed across all tasks.
    """
    unpivoted = union_tables(
        {name: _unpivot_columns(table) for name, table in tables.items()}
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("cells"))
    is_null = "whole IS NULL AND number IS NULL AND text IS NULL"
    stats = value_counts.groupBy("table_name", "position").agg(
        F.sum("cells").alias("row_count"),
        expr(f"sum(if({is_null}, cells, 0)) AS null_count"),
        expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.max(length("text")).alias("max_length"),
    )
    column_metadata = [
        (name, position, field.name, field.dataType.simpleString())
        for name, table in tables.items()
        for position, field in enumerate(table.schema)
    ]
    profile = literal_table(
        unpivoted.sparkSession, _COLUMN_METADATA, column_metadata
    ).join(stats, ["table_name", "position"], "left")
    return (
        profile.fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumn("max_length", expr("if(data_type = 'string', max_length, NULL)"))
        .drop("position", "data_type")
    )
