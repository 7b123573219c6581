"""Skew-tolerant joins.

A side is broadcast only after its size has been measured. Otherwise both sides are shuffled so
that adaptive query execution can split skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

MAX_BROADCAST_BYTES = 64 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a join side for broadcast if its rows, as JSON, fit in `MAX_BROADCAST_BYTES`.

    Measuring runs `df` once, so it should be stored or cheap to compute.
    """
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return df.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared `keys` with null-safe equality, keeping the left side's key columns.

    Also useful when `right` is aggregated by `keys` and `left` has hot keys. A plain join would
    reuse the aggregate's shuffle, and Spark splits a skewed join only if both sides read directly
    from their own shuffles, as they do here.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _parent_keys(parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    return parent.select(
        *[col(key).alias(child_key) for child_key, key in on.items()]
    ).distinct()


def orphan_rows(
    child: DataFrame, parent: DataFrame, on: Mapping[str, str], null_safe: bool = False
) -> DataFrame:
    """Return the `child` rows with no match in `parent`; `on` maps child to parent columns.

    Unless `null_safe` is set, null keys never match, and `only_by_null` flags the rows that would
    match under null-safe equality.
    """
    flagged = flag_parent_exists(child, parent, on, "only_by_null")
    if null_safe:
        return flagged.filter("NOT only_by_null").drop("only_by_null")
    return flagged.filter(
        " OR ".join(["NOT only_by_null", *[f"`{key}` IS NULL" for key in on]])
    )


def flag_parent_exists(
    child: DataFrame, parent: DataFrame, on: Mapping[str, str], flag: str
) -> DataFrame:
    """Add a boolean `flag` column for whether each child row has a null-safe match in `parent`."""
    parent_keys = _parent_keys(parent, on).withColumn(flag, lit(True))
    return join_null_safe(child, parent_keys, list(on), "left").withColumn(
        flag, isnotnull(flag)
    )


def with_site(rows: DataFrame, cameras: DataFrame) -> DataFrame:
    """Look up each row's `site` by `source`; null if the camera is unknown or has no site."""
    return rows.join(
        broadcast_if_small(cameras.select("source", "site")), "source", "left"
    )
