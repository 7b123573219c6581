"""Export full tables in the same format as lookup answers."""

from pyspark.sql import DataFrame

from platelake.operators.filters import json_records
from platelake.sources.partitioned import require_replaceable


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write `df` to `path` as JSON Lines, overwriting any previous export."""
    require_replaceable(df.sparkSession, path)
    json_records(df).write.mode("overwrite").text(path)
