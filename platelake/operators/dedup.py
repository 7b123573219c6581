"""Deterministic deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key by `order_by`, ascending with nulls last.

    Null keys compare equal. The other columns break remaining ties, so the result never depends on
    input order. `count_as` names an optional column for each group's row count. Uses an aggregate
    rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sort_keys = [expr for column in order_by for expr in (isnull(column), column)]
    ranked_row = struct(struct(*sort_keys).alias("_rank"), *value_cols)
    groups = df.groupBy(*keys).agg(
        F.min(ranked_row).alias("_kept"), count("*").alias("_size")
    )
    output_cols = [name if name in keys else f"_kept.{name}" for name in df.columns]
    count_cols = [col("_size").alias(count_as)] if count_as else []
    return groups.select(*output_cols, *count_cols)
