"""Erase plates from staging and the lake at their owners' request.

Only day partitions that contain a requested plate are rewritten. Their remaining rows are first
written to a write-ahead journal under the table path and then copied into place. If a run fails
while overwriting partitions, the next run completes the rewrite without losing or duplicating rows.

The data is already partitioned by day, so it is not shuffled. Instead, the locators of matching
rows are broadcast to the scan tasks, with days batched to keep the broadcast small enough.
"""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
)
from pyspark.sql.types import StructType

from platelake.functions.detection import detection_count
from platelake.functions.text import normalize_plate
from platelake.operators.joins import broadcast_if_small, join_null_safe
from platelake.runtime import run_in_parallel, literal_table, materialize, materialized
from platelake.schemas import DATE, LONG, TEXT, record
from platelake.sources.lake import union_tables
from platelake.sources.loads import LoadLog
from platelake.sources.partitioned import (
    read_days,
    read_parquet,
    replace_days,
    require_day_partitions,
    count_rows_by_day,
    save,
    save_with_small_row_groups,
    small_scan_tasks,
    stored_days,
)
from platelake.storage import Location

# Maximum number of matching rows in a batch of days that are rewritten together.
_HITS_PER_REWRITE = 200_000

_ROW_LOCATOR_COLUMNS = {"_file": "_metadata.file_path", "_row": "_metadata.row_index"}
_EMPTY_TABLE_SCHEMA = record(
    plateText=TEXT, event_date=DATE, _metadata=record(file_path=TEXT, row_index=LONG)
)


def erase_plates(requests: DataFrame, table_paths: Mapping[str, str]) -> DataFrame:
    """Erase every `plate_text` in `requests` from tables partitioned by event date.

    `table_paths` maps table names to paths. Matching ignores case, spaces and hyphens. Frames are
    kept with their matching detections removed. Matching lake rows are deleted, including car rows
    where a legacy job wrote the plate to `make`. Concurrent writes to the tables are not allowed.

    Returns, per table and day, the number of detections or lake rows before and after erasure,
    the remaining row count (`rows_after`), and whether the partition was `rewritten`.
    """
    spark = requests.sparkSession
    plates = (
        requests.select(normalize_plate("plate_text").alias("plate"))
        .dropna()
        .distinct()
    )
    with materialized(plates) as materialized_plates:
        listed = broadcast_if_small(materialized_plates)
        reports = run_in_parallel(
            spark,
            lambda path: _erase_from_table(spark, path, listed),
            table_paths.values(),
        )
    return union_tables(dict(zip(table_paths, reports)))


def _erase_from_table(spark: SparkSession, path: str, listed: DataFrame) -> DataFrame:
    require_day_partitions(spark, path, "event_date")
    journal = _RewriteJournal(spark, path)
    journal.finish()
    days = stored_days(spark, path, "event_date")
    table = _read_days_with_locators(spark, path, days)
    counts_before = materialize(
        _day_counts(table).selectExpr("event_date", "entries AS entries_before")
    )

    with materialized(_find_matching_rows(table, listed)) as matches:
        for batch in _batch_days(count_rows_by_day(matches)):
            days_df = literal_table(
                spark, record(event_date=DATE), [(day,) for day in batch]
            )
            batch_matches = join_null_safe(
                matches, broadcast(days_df), ["event_date"], "left_semi"
            )
            journal.record(
                _remove_matches(
                    _read_days_with_locators(spark, path, batch), batch_matches
                ),
                batch,
            )
            journal.finish()

    counts_after = _day_counts(_read_days_with_locators(spark, path, days))
    return join_null_safe(
        counts_before, counts_after, ["event_date"], "left"
    ).selectExpr(
        "event_date",
        "entries_before",
        "coalesce(entries, 0) AS entries_after",
        "coalesce(rows, 0) AS rows_after",
        "coalesce(entries, 0) < entries_before AS rewritten",
    )


def _batch_days(match_counts: Mapping[date | None, int]) -> Iterator[set[date | None]]:
    """Yield batches of days with at most `_HITS_PER_REWRITE` matching rows.

    A day that exceeds the limit gets its own batch.
    """
    batch, batch_size = set(), 0
    for day in sorted(match_counts, key=str):
        if batch and batch_size + match_counts[day] > _HITS_PER_REWRITE:
            yield batch
            batch, batch_size = set(), 0
        batch.add(day)
        batch_size += match_counts[day]
    if batch:
        yield batch


def _read_days_with_locators(
    spark: SparkSession, path: str, days: set[date | None]
) -> DataFrame:
    """Read all columns of the given day partitions, adding each row's file path and row index."""
    df = read_days(spark, path, _EMPTY_TABLE_SCHEMA, "event_date", days, as_stored=True)
    return df.withColumns(
        {name: col(source) for name, source in _ROW_LOCATOR_COLUMNS.items()}
        | {"event_date": col("event_date").cast(DATE)}
    )


def _is_frame_table(table: DataFrame) -> bool:
    return "plates" in table.columns


def _plate_texts(table: DataFrame) -> Column:
    if _is_frame_table(table):
        return col("plates.text")
    return array("plateText", *{"make"}.intersection(table.columns))


def _day_counts(table: DataFrame) -> DataFrame:
    entry_count = (
        coalesce(detection_count(), lit(0)) if _is_frame_table(table) else lit(1)
    )
    aggregations = F.sum(entry_count).alias("entries"), count("*").alias("rows")
    return table.groupBy("event_date").agg(*aggregations)


def _find_matching_rows(table: DataFrame, listed: DataFrame) -> DataFrame:
    """Return locators of rows with a plate in `listed`, with the matching positions in `_erased`.

    Only the plate text columns are scanned.
    """
    plate_texts = table.select(
        "event_date", *_ROW_LOCATOR_COLUMNS, posexplode(_plate_texts(table))
    )
    matches = plate_texts.join(
        listed, normalize_plate("col") == col("plate"), "left_semi"
    )
    return matches.groupBy("event_date", *_ROW_LOCATOR_COLUMNS).agg(
        collect_list("pos").alias("_erased")
    )


def _remove_matches(table: DataFrame, matches: DataFrame) -> DataFrame:
    joined = table.join(
        broadcast_if_small(matches.drop("event_date")),
        list(_ROW_LOCATOR_COLUMNS),
        "left",
    )
    if _is_frame_table(table):
        erased_positions = coalesce("_erased", array())
        remaining_plates = F.filter(
            "plates", lambda _, pos: ~array_contains(erased_positions, pos)
        )
        result = joined.withColumn("plates", remaining_plates)
    else:
        result = joined.filter("_erased IS NULL")
    return result.drop(*_ROW_LOCATOR_COLUMNS, "_erased")


class _RewriteJournal:
    """Write-ahead journal of replacement rows for day partitions.

    Odd-numbered log entries begin a rewrite; even-numbered entries mark it complete.
    """

    def __init__(self, spark: SparkSession, table: str):
        self._spark = spark
        self._table = table
        self._rows = f"{table}/_loads/erasure/rows"
        self._log = LoadLog(spark, table, "erasure")

    def record(self, rows: DataFrame, days: set[date | None]) -> None:
        metadata = {
            "schema": save_with_small_row_groups(rows, self._rows).schema.jsonValue(),
            "days": [day and day.isoformat() for day in days],
        }
        self._log.apply(self._log.last_applied() + 1, lambda _: metadata)

    def finish(self) -> None:
        """Apply any pending rewrite, then clear the journaled rows so that no copies remain."""
        entry_no = self._log.last_applied()
        if entry_no % 2:
            metadata = self._log.notes(entry_no)
            rows = read_parquet(
                self._spark, self._rows, StructType.fromJson(metadata["schema"])
            )
            days = [day and date.fromisoformat(day) for day in metadata["days"]]
            with small_scan_tasks(self._spark):
                replace_days(rows, self._table, "event_date", days, rebalance=False)
            self._log.apply(entry_no + 1, lambda _: None)
        if Location(self._spark, self._rows).exists():
            save(literal_table(self._spark, record(event_date=DATE)), self._rows)
