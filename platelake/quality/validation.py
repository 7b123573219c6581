"""Pass/fail validation checks for a stored lake, overall and per day."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from platelake.dictionary import CAR_BODY_STYLE, EVENT_TIME, RELATIONS, TABLES
from platelake.operators.joins import flag_parent_exists
from platelake.quality.integrity import count_orphans
from platelake.runtime import run_in_parallel, literal_table, union_all
from platelake.schemas import BOOLEAN, DATE, LONG, TEXT, record
from platelake.sources.lake import (
    Lake,
    empty_table,
    id_column,
    union_tables,
    read_stored_table,
    with_event_date,
    without_event_date,
)
from platelake.sources.partitioned import read_parquet, save, write_partitioned

logger = logging.getLogger(__name__)

CHECK_RESULT = record(check_name=TEXT, table_name=TEXT, observed=LONG, passed=BOOLEAN)

DAY_RESULT = record(
    table_name=TEXT,
    event_date=DATE,
    row_count=LONG,
    duplicate_ids=LONG,
    orphans=LONG,
    passed=BOOLEAN,
)


def row_counts(tables: Lake) -> DataFrame:
    """Return `row_count` and `has_rows` for each table in a single query."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_tables(counts).withColumn("has_rows", expr("row_count > 0"))


def validate_lake(spark: SparkSession, root: str) -> DataFrame:
    """Check the lake's column counts, that no table is empty and that each car has a body style.

    Logs the stored schemas. A table that is missing or has no files is treated as having zero
    columns and rows, so it fails both checks without raising.
    """
    stored_tables = run_in_parallel(
        spark, lambda name: read_stored_table(spark, root, name, True), TABLES
    )
    lake, column_checks = {}, []
    for name, stored in zip(TABLES, stored_tables):
        lake[name] = without_event_date(
            empty_table(spark, name) if stored is None else stored
        )
        schema = record() if stored is None else lake[name].schema
        logger.info("Schema of %s:\n%s", name, schema.treeString())
        column_count = len(schema)
        column_checks.append(
            ("columns", name, column_count, column_count == len(TABLES[name].schema))
        )
    row_checks = row_counts(lake).selectExpr(
        "'has_rows' AS check_name",
        "table_name",
        "row_count AS observed",
        "has_rows AS passed",
    )
    orphan_check = count_orphans(lake, CAR_BODY_STYLE).selectExpr(
        "'body_style_orphans' AS check_name",
        f"'{CAR_BODY_STYLE.child}' AS table_name",
        "plain_orphans AS observed",
        "plain_orphans = 0 AS passed",
    )
    return union_all(
        [literal_table(spark, CHECK_RESULT, column_checks), row_checks, orphan_check]
    )


def daily_contents(lake: Lake) -> DataFrame:
    """Compute summary statistics per table and day.

    Counts rows, null labels, and distinct IDs, times and labels, and sums bounding box coordinates.
    """

    def summarize_table(table: DataFrame) -> DataFrame:
        label_columns = [field.name for field in table.schema if field.dataType == TEXT]
        coordinate_sums = [
            F.sum(name) for name in table.columns if name.startswith("warpedBox")
        ]
        has_boxes = coalesce(*coordinate_sums, lit(None)).isNotNull()
        box_sum = sum(
            (coalesce(total, lit(0.0)) for total in coordinate_sums), lit(0.0)
        )
        return (
            with_event_date(table)
            .groupBy("event_date")
            .agg(
                count("*").alias("row_count"),
                count_distinct(id_column(table)).alias("distinct_ids"),
                count_distinct(EVENT_TIME).alias("distinct_times"),
                count_distinct(struct(*label_columns)).alias("distinct_labels"),
                sum(count_if(isnull(name)) for name in label_columns).alias(
                    "null_labels"
                ),
                when(has_boxes, box_sum).alias("box_sum"),
            )
        )

    return union_tables({name: summarize_table(table) for name, table in lake.items()})


def _dated_ids(lake: Lake) -> DataFrame:
    return union_tables(
        {
            name: with_event_date(df).selectExpr(
                "event_date", EVENT_TIME, f"{id_column(df)} AS row_id"
            )
            for name, df in lake.items()
        }
    )


def daily_counts(lake: Lake) -> DataFrame:
    """Return `row_count`, `distinct_ids` and `distinct_times` per table and non-empty day."""
    return (
        _dated_ids(lake)
        .groupBy("table_name", "event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("row_id").alias("distinct_ids"),
            count_distinct(EVENT_TIME).alias("distinct_times"),
        )
    )


def daily_id_counts(lake: Lake) -> DataFrame:
    """Return `row_count` and `distinct_ids` per table and non-empty day.

    Each range of 64 consecutive IDs is packed into one bitmap. The count is exact for any IDs, and
    little data is shuffled when the IDs are sequential.
    """
    bit_mask = expr("shiftleft(1L, int(row_id & 63))")
    return (
        _dated_ids(lake)
        .groupBy("table_name", "event_date", shiftright("row_id", 6))
        .agg(count("*").alias("rows"), bit_count(bit_or(bit_mask)).alias("ids"))
        .groupBy("table_name", "event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            expr("coalesce(sum(ids), 0) AS distinct_ids"),
        )
    )


def _daily_orphans(lake: Lake, table_name: str) -> DataFrame:
    """Count a table's rows with at least one missing parent per day, using null-safe equality."""
    relations = [relation for relation in RELATIONS if relation.child == table_name]
    foreign_keys = [relation.child_column for relation in relations]
    key_counts = (
        with_event_date(lake[table_name])
        .groupBy(EVENT_TIME, "event_date", *foreign_keys)
        .count()
    )
    for relation in relations:
        key_counts = flag_parent_exists(
            key_counts, lake[relation.parent], relation.on, relation.name
        )
    orphans = key_counts.filter(
        " OR ".join(f"NOT {relation.name}" for relation in relations)
    )
    return orphans.groupBy("event_date").agg(F.sum("count").alias("orphans"))


def daily_quality(lake: Lake) -> DataFrame:
    """Check that each table has rows, unique IDs and no orphans on every day found in any table."""
    counts = daily_counts(lake).selectExpr(
        "table_name",
        "event_date",
        "row_count",
        "row_count - distinct_ids AS duplicate_ids",
    )
    child_tables = dict.fromkeys(relation.child for relation in RELATIONS)
    orphans = union_tables({name: _daily_orphans(lake, name) for name in child_tables})
    # Fan out each metrics row to every table, so a table's missing days appear with zero counts.
    metrics = union_all([counts, orphans]).withColumnRenamed("table_name", "found_in")
    per_table = metrics.withColumn("table_name", explode(lit(list(lake))))
    results = per_table.groupBy("table_name", "event_date").agg(
        *[
            expr(
                f"coalesce(sum({metric}) FILTER (WHERE found_in = table_name), 0) AS {metric}"
            )
            for metric in ("row_count", "duplicate_ids", "orphans")
        ]
    )
    return results.withColumn(
        "passed", expr("row_count > 0 AND duplicate_ids + orphans = 0")
    )


def record_daily_quality(
    lake: Lake, destination: str, days: Sequence[date] = ()
) -> DataFrame:
    """Check all days, or only `days`, then write and return the table `<destination>/results`.

    Rerunning a day overwrites its partition. `<destination>/alerts` is rebuilt with one record per
    failing table and day, so an alert clears once its day passes.
    """
    if days:
        date_filter = col("event_date").isin(*days)
        lake = {
            name: with_event_date(df).filter(date_filter) for name, df in lake.items()
        }
    new_results = daily_quality(lake)
    path = f"{destination}/results"
    write_partitioned(new_results, path, "event_date", replace="partitions")
    results = read_parquet(new_results.sparkSession, path, DAY_RESULT).select(
        *DAY_RESULT.names
    )

    problems = concat_ws(
        ", ",
        expr("if(row_count = 0, 'no rows', NULL)"),
        expr("concat(nullif(duplicate_ids, 0), ' repeated ids')"),
        expr("concat(nullif(orphans, 0), ' orphans')"),
    )
    alerts = (
        results.filter("NOT passed").withColumn("problems", problems).drop("passed")
    )
    save(alerts.hint("rebalance"), f"{destination}/alerts")
    return results
