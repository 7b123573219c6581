"""Incrementally load new logs into the lake tables without a full rebuild."""

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    unix_micros,
)

from platelake.dictionary import EVENT_TIME, TABLES, LakeTable
from platelake.functions.times import utc_day
from platelake.operators.detections import detections
from platelake.operators.joins import join_null_safe
from platelake.plans.tables import derive_table, detections_with_row_ids, table_rows
from platelake.runtime import run_in_parallel, literal_table, materialized, union_all
from platelake.schemas import DATE, INT, LONG, TEXT, record
from platelake.sources.lake import id_column, read_table, write_table
from platelake.sources.loads import LoadLog, unseen_keys
from platelake.sources.partitioned import read_days, read_parquet, count_rows_by_day

DAY_ACTION = record(event_date=DATE, action=TEXT)


class LakeLoader:
    """Merges loads of new, late-arriving or replayed frames into the tables in `table_names`.

    Loads in a `series` are numbered from 1 and applied in order. The merge is insert-only: keyed
    tables receive only missing keys, however late they arrive, and existing rows and ids never
    change. Only the affected day partitions are compared and written. With `tag_rows`, inserted
    rows include their `load_no`.

    Set `private_session` if the frames belong to an isolated session, as streaming micro-batches
    do. A load's ids and days are then collected by an `Observation` during flattening, which saves
    a scan. In Spark 4.1, MLlib cannot score with a newly fitted regression model in a session that
    has used an `Observation`.

    No other job may write to the tables while a loader is in use.
    """

    def __init__(
        self,
        root: str,
        table_names: Iterable[str] = TABLES,
        series: str = "batch",
        tag_rows: bool = False,
        private_session: bool = False,
    ):
        self._root = root
        self._series = series
        self._tag_rows = tag_rows
        self._private_session = private_session
        self._tables = [TABLES[name] for name in table_names]
        self._next_id: int | None = None

    def merge(self, frames: DataFrame, load_no: int) -> None:
        """Apply one load. Interrupted loads can be retried, and completed loads are skipped."""
        load_log = LoadLog(frames.sparkSession, self._root, self._series)

        def prepare_load(incoming_path: str) -> dict:
            if self._next_id is None:
                logged_next_id = load_log.notes(load_no - 1).get("next_id", 0)
                self._next_id = self._first_free_id(frames.sparkSession, logged_next_id)
            self._write_new_rows(frames, load_no, incoming_path)
            return {"next_id": self._next_id}

        load_log.apply(load_no, prepare_load)

    def _first_free_id(self, spark: SparkSession, noted: int) -> int:
        """Return the next available id, using `noted` from the load log as a lower bound.

        File statistics let the scan skip all ids below that bound.
        """
        existing_ids = union_all(
            read_merged(spark, self._root, table.name).selectExpr(
                f"{table.id_column} AS id"
            )
            for table in self._tables
        )
        max_id = existing_ids.filter(col("id") >= noted).agg(F.max("id")).first()[0]
        return noted if max_id is None else max_id + 1

    @contextmanager
    def _numbered(
        self, frames: DataFrame
    ) -> Iterator[tuple[DataFrame, list[date | None]]]:
        """Materialize detections with the next available ids; yield them and their event dates."""
        flattened = detections_with_row_ids(frames, self._tables, self._next_id)
        aggs = (
            coalesce(F.max("row_id") + 1, lit(self._next_id)).alias("next_id"),
            collect_set(utc_day("event_time")).alias("days"),
            bool_or(isnull("event_time")).alias("has_untimed"),
        )
        observation = Observation() if self._private_session else None
        with materialized(
            flattened.observe(observation, *aggs) if observation else flattened
        ) as numbered:
            metrics = observation.get if observation else numbered.agg(*aggs).first()
            self._next_id = metrics["next_id"]
            days = (
                [*metrics["days"], None] if metrics["has_untimed"] else metrics["days"]
            )
            yield numbered, days

    def _write_new_rows(
        self, frames: DataFrame, load_no: int, incoming_path: str
    ) -> None:
        with self._numbered(frames) as (numbered, days):
            flagged_df = self._with_lateness(numbered, days)
            with materialized(flagged_df.filter("is_late")) as late_df:
                late_days = count_rows_by_day(late_df)

                def write_inserts(table: LakeTable) -> None:
                    if table.key and late_days:
                        path = f"{self._root}/{table.name}"
                        late_inserts = unseen_keys(
                            table_rows(late_df, table), path, table.key, late_days
                        )
                        inserts = table_rows(
                            flagged_df.filter("NOT is_late"), table
                        ).unionByName(late_inserts)
                    else:
                        inserts = table_rows(numbered, table)
                    if self._tag_rows:
                        inserts = inserts.withColumn("load_no", lit(load_no))
                    write_table(inserts, incoming_path, table.name)

                run_in_parallel(frames.sparkSession, write_inserts, self._tables)

    def _with_lateness(
        self, numbered: DataFrame, days: Collection[date | None]
    ) -> DataFrame:
        """Add `event_date` and `is_late` to detections whose event dates are in `days`.

        A day's high-water mark is its latest event time across the keyed tables. Event time is
        part of every key, so detections after that mark are always new. All others, however many,
        are flagged as late and must be checked against existing keys.
        """
        spark = numbered.sparkSession
        dated_df = numbered.withColumn("event_date", utc_day("event_time"))
        existing = [
            read_days(
                spark, f"{self._root}/{table.name}", table.schema, "event_date", days
            )
            for table in self._tables
            if table.key
        ]
        max_micros = F.max(unix_micros(EVENT_TIME))
        watermarks = (
            union_all(existing).groupBy(utc_day(EVENT_TIME)).agg(max_micros).collect()
            if existing
            else []
        )
        if not watermarks:
            return dated_df.withColumn("is_late", lit(False))

        watermarks = broadcast(
            literal_table(spark, record(event_date=DATE, end_micros=LONG), watermarks)
        )
        is_late = expr(
            "coalesce(unix_micros(event_time) <= end_micros, event_time IS NULL)"
        )
        return join_null_safe(dated_df, watermarks, ["event_date"], "left").withColumn(
            "is_late", is_late
        )


def read_merged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an incrementally loaded table with `event_date` and `load_no` (null if untagged)."""
    schema = record(TABLES[name].schema, load_no=INT, event_date=DATE)
    return read_parquet(spark, f"{root}/{name}", schema, missing_ok=True)


def replace_lake_days(frames: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite only the day partitions of a table for which `frames` has detections.

    `frames` must be complete for those days. New ids start above the maximum id in the retained
    partitions, so reruns are idempotent. Returns each day's `action`: 'kept', 'replaced' or 'added'.
    """
    spark, table = frames.sparkSession, TABLES[name]
    existing = read_table(spark, root, name)
    if "event_date" not in existing.columns:
        raise ValueError(f"{root}/{name} is not partitioned by event day")
    existing_id_col = id_column(existing)
    max_id_by_day = dict(
        existing.groupBy("event_date").agg(F.max(existing_id_col)).collect()
    )
    incoming_days = count_rows_by_day(
        detections(frames).withColumn("event_date", utc_day("event_time"))
    )

    retained_max_ids = {
        day: max_id for day, max_id in max_id_by_day.items() if day not in incoming_days
    }
    df = derive_table(
        frames, table, first_id=max(retained_max_ids.values(), default=-1) + 1
    )
    write_table(
        df.withColumnRenamed(table.id_column, existing_id_col), root, name, "partitions"
    )

    actions = [(day, "kept") for day in retained_max_ids]
    actions += [
        (day, "replaced" if day in max_id_by_day else "added") for day in incoming_days
    ]
    return literal_table(spark, DAY_ACTION, actions)
