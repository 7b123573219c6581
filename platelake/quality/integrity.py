"""Referential integrity, reconciliation and key uniqueness checks for lake tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, greatest, least, lit

from platelake.dictionary import (
    EVENT_TIME,
    KEYED_TABLES,
    PER_DETECTION_TABLES,
    RELATIONS,
    TABLES,
    Relation,
)
from platelake.operators.joins import orphan_rows
from platelake.runtime import union_all
from platelake.sources.lake import Lake, id_column, union_tables


def count_orphans(lake: Lake, relation: Relation) -> DataFrame:
    """Return one row with `child_rows` and the orphan counts under plain and null-safe equality.

    Avoids a join by unioning both tables and aggregating by label and time, which pre-aggregates
    hot keys before the shuffle.
    """
    children = lake[relation.child].selectExpr(
        f"{relation.child_column} AS label", EVENT_TIME, "true AS is_child"
    )
    parents = lake[relation.parent].selectExpr(
        f"{relation.parent_column} AS label", EVENT_TIME, "false AS is_child"
    )
    key_stats = (
        children.unionByName(parents)
        .groupBy(EVENT_TIME, "label")
        .agg(
            expr("count_if(is_child) AS children"),
            expr("bool_and(is_child) AS orphaned"),
        )
    )
    predicates = {
        "child_rows": "true",
        "plain_orphans": f"orphaned OR label IS NULL OR {EVENT_TIME} IS NULL",
        "null_safe_orphans": "orphaned",
    }
    return key_stats.selectExpr(
        *[
            f"coalesce(sum(if({predicate}, children, 0)), 0) AS {name}"
            for name, predicate in predicates.items()
        ]
    )


def integrity_check(lake: Lake, relations: Iterable[Relation] = RELATIONS) -> DataFrame:
    """Count orphans per relation. Null keys produce `plain_orphans` even in a consistent lake."""
    return union_all(
        count_orphans(lake, relation).select(
            lit(relation.name).alias("relation"),
            "*",
            expr("plain_orphans = 0 AS passed_plain"),
            expr("null_safe_orphans = 0 AS passed_null_safe"),
        )
        for relation in relations
    )


def reconcile_lake_tables(lake: Lake) -> DataFrame:
    """Return the frames whose row counts differ across the four per-detection tables.

    `only_repeats` is true if the counts would match after deduplication.
    """
    frame_keys = ["frame_id", EVENT_TIME]
    row_ids = union_tables(
        {
            name: lake[name].selectExpr(
                *frame_keys, f"{id_column(lake[name])} AS row_id"
            )
            for name in PER_DETECTION_TABLES
        }
    )
    id_counts = row_ids.groupBy(*row_ids.columns).agg(count("*").alias("copies"))

    count_columns = {
        name: TABLES[name].export_name.removeprefix("lake_") + "_rows"
        for name in PER_DETECTION_TABLES
    }
    distinct_counts = [
        expr(f"count_if(table_name = '{name}')") for name in count_columns
    ]
    counts_by_frame = id_counts.groupBy(*frame_keys).agg(
        *[
            expr(f"sum(if(table_name = '{name}', copies, 0))").alias(column)
            for name, column in count_columns.items()
        ],
        (least(*distinct_counts) == greatest(*distinct_counts)).alias("only_repeats"),
    )
    return counts_by_frame.filter(
        least(*count_columns.values()) != greatest(*count_columns.values())
    )


def duplicate_key_check(lake: Lake) -> DataFrame:
    """Return the duplicate keys in the car and plate tables.

    `distinct_ids` is 1 when the same row was written more than once.
    """

    def find_duplicate_keys(name: str) -> DataFrame:
        row_id = id_column(lake[name])
        grouped = lake[name].groupBy(*TABLES[name].key)
        return grouped.agg(
            count("*").alias("row_count"),
            count_distinct(row_id).alias("distinct_ids"),
            F.min(row_id).alias("lowest_id"),
        ).filter("row_count > 1")

    label_columns = dict.fromkeys(
        column
        for name in KEYED_TABLES
        for column in TABLES[name].key
        if column != EVENT_TIME
    )
    return union_tables(
        {name: find_duplicate_keys(name) for name in KEYED_TABLES}
    ).select(
        "table_name",
        *label_columns,
        EVENT_TIME,
        "row_count",
        "distinct_ids",
        "lowest_id",
    )


def join_cars_and_plates(cars: DataFrame, plates: DataFrame) -> DataFrame:
    """Join cars and plates on text and time; `found_in` is 'both', 'car_only' or 'plate_only'.

    The full outer join is built as a union of three parts, because Spark's skew join optimization
    supports inner and one-sided joins but not full outer joins. Duplicate rows are dropped.
    """
    join_keys = ["plateText", EVENT_TIME]
    car_columns = ["color", "bodyStyle", "make"]
    plate_columns = ["countryName", "globalConfidencev1"]
    cars = cars.selectExpr(f"{id_column(cars)} AS car_id", *join_keys, *car_columns)
    plates = plates.selectExpr(
        f"{id_column(plates)} AS plate_id", *join_keys, *plate_columns
    )
    key_mapping = dict(zip(join_keys, join_keys))
    parts = {
        "both": cars.distinct().join(plates.distinct(), join_keys),
        "car_only": orphan_rows(cars.distinct(), plates, key_mapping),
        "plate_only": orphan_rows(plates.distinct(), cars, key_mapping),
    }
    combined = union_all(
        df.withColumn("found_in", lit(name)) for name, df in parts.items()
    )
    return combined.select(
        "car_id", "plate_id", "found_in", *join_keys, *car_columns, *plate_columns
    )
