"""Running totals, ranks and exact quantiles within groups of any size.

A window over a whole group sorts that group in a single task. This module instead splits each
group into ordered buckets, runs a window within each bucket, and adds the total of the preceding
buckets from an offset table with one row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from platelake.operators.joins import broadcast_if_small, join_null_safe
from platelake.runtime import materialize

_VALUES_PER_BUCKET_BITS = 16
_SLICE_COLUMNS = ["_slice_hash", "_slice"]


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _slice(keys: Sequence[str]) -> list[Column]:
    """Build a bucket's join keys: a hash for fast sorting, then a struct for null-safe equality."""
    bucket_key = struct(*keys, "bucket")
    return [
        expr.alias(name)
        for name, expr in zip(_SLICE_COLUMNS, (xxhash64(bucket_key), bucket_key))
    ]


def bucket_offsets(
    df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Return each bucket's offset, `<weight>_before`, and its group's `<weight>_total`.

    `keep` is an optional predicate on those columns and the keys that selects a subset of buckets.
    """
    sums = df.groupBy(*keys, "bucket").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    cumulative = _cumulative_window(keys, ["bucket"])
    group_window = Window.partitionBy(*keys)
    offsets = sums.select(
        *keys,
        *_slice(keys),
        *[
            (F.sum(name).over(cumulative) - col(name)).alias(f"{name}_before")
            for name in weights
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in weights],
    )
    return (offsets if keep is None else offsets.filter(keep)).drop(*keys)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add the inclusive running total `<weight>_so_far` and the group total `<weight>_total`.

    `df` must have a `bucket` column that is non-decreasing in `order_by`. Pass a subset of its
    `bucket_offsets` as `offsets` to return only the rows in those buckets.
    """
    if offsets is None:
        offsets = bucket_offsets(df, keys, weights)
    bucket_window = _cumulative_window(_SLICE_COLUMNS, order_by)
    totals = {
        f"{name}_so_far": col(f"{name}_before") + F.sum(name).over(bucket_window)
        for name in weights
    }
    joined = df.select("*", *_slice(keys)).join(offsets, _SLICE_COLUMNS)
    return joined.withColumns(totals).drop(
        *_SLICE_COLUMNS, *[f"{name}_before" for name in weights]
    )


def value_bucket(value: str) -> Column:
    """Bucket an integer column so that each bucket holds a bounded number of distinct values."""
    return shiftright(value, _VALUES_PER_BUCKET_BITS)


def value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return `rows`, `rows_so_far` and `rows_total` per group and distinct integer in `value`."""
    counts = df.groupBy(*keys, value).agg(count("*").alias("rows"))
    return running_totals(
        counts.withColumn("bucket", value_bucket(value)), keys, [value], ["rows"]
    )


def quantile(value: str, percent: int) -> Column:
    """Aggregate `value_ranks` output to the exact value at rank ceil(n * percent / 100)."""
    return F.min(
        when(F.expr(f"rows_so_far * 100 >= rows_total * {percent:d}"), col(value))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, with a 1-based `position`.

    Intended for small `n`: each task drops a group's rows beyond the limit before the shuffle.
    """
    ranked = df.withColumn(
        "position", row_number().over(_cumulative_window(keys, order_by))
    )
    top_rows = ranked.filter(col("position") <= n)
    return top_rows.withColumn("position", col("position").cast("bigint"))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive 0-based `position` per group by `order_by`, breaking ties arbitrarily.

    Rows are range-partitioned, sorted and materialized with their position in the partition. A
    group of any size is therefore shuffled once, and only its per-partition counts are combined.
    """
    # Break ties by input partition id so that many equal rows can span several range partitions.
    salted = df.withColumn("_origin", spark_partition_id())
    sorted_df = salted.repartitionByRange(
        *keys, *order_by, "_origin"
    ).sortWithinPartitions(*keys, *order_by)
    id_cols = {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    indexed = materialize(sorted_df.drop("_origin").withColumns(id_cols))

    partition_stats = indexed.groupBy(*keys, "_range").agg(
        F.min("_place").alias("_first"), count("*").alias("_rows")
    )
    rows_before = F.sum("_rows").over(_cumulative_window(keys, ["_range"])) - col(
        "_rows"
    )
    offsets = materialize(
        partition_stats.select(
            *keys, "_range", (rows_before - col("_first")).alias("_shift")
        )
    )
    joined = join_null_safe(indexed, broadcast_if_small(offsets), [*keys, "_range"])
    return joined.withColumn("position", F.expr("_place + _shift")).drop(
        *id_cols, "_shift"
    )
