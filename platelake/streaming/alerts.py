"""Alerts for cameras that produce a run of consecutive poor reads.

An arrival is all detections from one camera with the same `received_at`; it is poor if all of them
are. A streak is a sequence of poor arrivals plus the good arrival that ends it, if there is one
yet. Adjacent streaks can be merged, so a camera's history can be aggregated by hour in parallel,
and one state row per camera carries its open run across batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from platelake.functions.times import HOUR, time_bucket
from platelake.operators.detections import detections
from platelake.runtime import materialized, union_all
from platelake.schemas import BOOLEAN, INT, LONG, TEXT, TIMESTAMP, record
from platelake.sources.loads import LoadLog, RollingTable
from platelake.sources.partitioned import read_parquet, save_all
from platelake.streaming.base import write_batches_exactly_once

ALERT_THRESHOLD = 3

ALERT = record(
    source=TEXT,
    run_start=TIMESTAMP,
    raised_at=TIMESTAMP,
    run_end=TIMESTAMP,
    arrivals=LONG,
    recovered_at=TIMESTAMP,
)

_STREAK = record(
    source=TEXT,
    opened_at=TIMESTAMP,
    first_poor=ArrayType(TIMESTAMP),
    run_end=TIMESTAMP,
    arrivals=LONG,
    recovered_at=TIMESTAMP,
)
# The latest arrivals are `pending`: the next batch may contain a good read with the same timestamp.
_STORED_STREAK = record(_STREAK, pending=BOOLEAN)
_IS_UNSETTLED = "pending OR recovered_at IS NULL"


def stream_quality_alerts(
    frames: DataFrame,
    output_dir: str,
    min_confidence: float = 75,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Write each batch's new and updated alerts to `<output_dir>/alerts` until they are `settled`.

    A read is good if it has plate text and a plate confidence of at least `min_confidence`, and
    poor otherwise. A run cannot be reopened, so late reads (received before the latest read of an
    earlier batch) are written to `<output_dir>/too_late` instead.
    """

    def process_batch(reads: DataFrame, load_no: int, incoming_dir: str) -> dict:
        watermark = (
            LoadLog(reads.sparkSession, output_dir)
            .notes(load_no - 1)
            .get("newest_micros")
        )
        is_too_late = coalesce(unix_micros("received_at") < lit(watermark), lit(False))
        state = RollingTable(
            reads.sparkSession, f"{output_dir}/streaks", _STORED_STREAK
        )
        previous_state = state.after(load_no - 1).filter(_IS_UNSETTLED)
        pending_reads = previous_state.filter("pending").selectExpr(
            "source", "opened_at AS received_at", "arrivals = 1 AS poor"
        )
        on_time_reads = reads.filter(~is_too_late).unionByName(pending_reads)
        with materialized(_arrival_streaks(on_time_reads)) as arrivals:
            latest_micros = arrivals.agg(F.max(unix_micros("opened_at"))).first()[0]
            streaks = state.write(
                _update_open_runs(
                    previous_state.filter("NOT pending"), arrivals, latest_micros
                ),
                load_no,
            )
        updates = _as_alerts(streaks).withColumn("load_no", lit(load_no))
        save_all(incoming_dir, alerts=updates, too_late=reads.filter(is_too_late))
        return {"newest_micros": latest_micros}

    is_good = (col("plate_text") != "") & (col("plate_confidence") >= min_confidence)
    classified_reads = detections(frames, "plate_text", "plate_confidence").select(
        "source", "received_at", coalesce(~is_good, lit(True)).alias("poor")
    )
    return [
        write_batches_exactly_once(
            classified_reads, process_batch, output_dir, interval
        )
    ]


def read_quality_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per run of `ALERT_THRESHOLD` or more poor arrivals.

    `recovered_at` is null while the run is open.
    """
    schema = record(ALERT, settled=BOOLEAN, load_no=INT)
    last_load = LoadLog(spark, output_dir).last_applied()
    versions = read_parquet(spark, f"{output_dir}/alerts", schema, missing_ok=True)
    return versions.filter(
        f"load_no = {last_load} OR (settled AND load_no < {last_load})"
    ).to(ALERT)


def _update_open_runs(
    open_runs: DataFrame, arrivals: DataFrame, latest_micros: int | None
) -> DataFrame:
    """Merge arrivals into the open runs and drop closed runs below the alert threshold.

    The latest arrivals are left unmerged and marked `pending`.
    """
    is_latest = unix_micros("opened_at").eqNullSafe(latest_micros)
    runs = _merge_streaks_into_runs(union_all([open_runs, arrivals.filter(~is_latest)]))
    retained_runs = runs.filter(
        f"arrivals >= {ALERT_THRESHOLD} OR recovered_at IS NULL"
    )
    pending_arrivals = arrivals.filter(is_latest).withColumn("pending", lit(True))
    return retained_runs.withColumn("pending", lit(False)).unionByName(pending_arrivals)


def _as_alerts(streaks: DataFrame) -> DataFrame:
    """Build alerts from the current streaks, assuming that no more reads arrive."""
    settled = streaks.filter(f"NOT ({_IS_UNSETTLED})").withColumn("settled", lit(True))
    unsettled = _merge_adjacent_streaks(
        streaks.filter(_IS_UNSETTLED), ["source"]
    ).withColumn("settled", lit(False))
    return (
        union_all([settled, unsettled])
        .filter(col("arrivals") >= ALERT_THRESHOLD)
        .selectExpr(
            "source",
            "opened_at AS run_start",
            "array_max(first_poor) AS raised_at",
            "run_end",
            "arrivals",
            "recovered_at",
            "settled",
        )
    )


def _arrival_streaks(reads: DataFrame) -> DataFrame:
    """Group reads into arrivals and return one streak per arrival."""
    arrivals = reads.groupBy("source", "received_at").agg(
        bool_and("poor").alias("poor")
    )
    return arrivals.selectExpr(
        "source",
        "received_at AS opened_at",
        "if(poor, array(received_at), array()) AS first_poor",
        "if(poor, received_at, NULL) AS run_end",
        "if(poor, 1L, 0L) AS arrivals",
        "if(poor, NULL, received_at) AS recovered_at",
    )


def _merge_streaks_into_runs(streaks: DataFrame) -> DataFrame:
    """Merge each camera's streaks within each hour, then across hour boundaries."""
    hourly = _merge_adjacent_streaks(
        streaks.withColumn("hour", time_bucket("opened_at", HOUR)), ["source", "hour"]
    )
    is_within_hour = expr("run > 0 AND recovered_at IS NOT NULL")
    merged = [
        hourly.filter(is_within_hour),
        _merge_adjacent_streaks(hourly.filter(~is_within_hour), ["source"]),
    ]
    return union_all(merged).select(*_STREAK.names)


def _merge_adjacent_streaks(streaks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive streaks up to the next recovery. `run` is a zero-based index per group."""

    def preceding_window(*partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy("opened_at")
        return window.rowsBetween(Window.unboundedPreceding, -1)

    first_poor_sql = f"collect_list(first_poor) FILTER (WHERE coalesce(poor_before, 0) < {ALERT_THRESHOLD})"
    return (
        streaks.withColumn("run", count("recovered_at").over(preceding_window(*keys)))
        .withColumn(
            "poor_before", F.sum("arrivals").over(preceding_window(*keys, "run"))
        )
        .groupBy(*keys, "run")
        .agg(
            F.min("opened_at").alias("opened_at"),
            expr(
                f"slice(sort_array(flatten({first_poor_sql})), 1, {ALERT_THRESHOLD}) AS first_poor"
            ),
            F.max("run_end").alias("run_end"),
            F.sum("arrivals").alias("arrivals"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )
