"""Data quality checks for staged frames and health checks for the cameras that send them."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    trim,
    when,
)

from platelake.functions.detection import CORNER_POSITIONS
from platelake.functions.evaluation import with_pushdown_barrier
from platelake.functions.text import null_if_empty
from platelake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    TIMESTAMP_PARSERS,
    micros_between,
    parse_event_time,
    utc_day,
)
from platelake.operators.detections import frames_with_valid_time, with_event_time
from platelake.operators.ranking import quantile, value_ranks
from platelake.operators.sequences import event_spans, group_by_session
from platelake.runtime import union_all
from platelake.sources.partitioned import save


def classify_timestamp_formats(frames: DataFrame) -> DataFrame:
    """Return each distinct raw timestamp with its format (`form`), parsed time and frame count.

    Parses epoch and day-first timestamps in addition to the ISO format that the lake accepts.
    """
    timestamp_counts = frames.groupBy("timestamp").agg(count("*").alias("frames"))
    parsed = timestamp_counts.withColumns(
        {fmt: parse_event_time(form=fmt) for fmt in TIMESTAMP_PARSERS}
    )
    fmt = when(null_if_empty(trim("timestamp")).isNull(), "missing")
    for name in TIMESTAMP_PARSERS:
        fmt = fmt.when(isnotnull(name), name)
    return parsed.select(
        "timestamp",
        fmt.otherwise("unreadable").alias("form"),
        coalesce(*TIMESTAMP_PARSERS).alias("event_time"),
        "frames",
    )


def _value_rules() -> dict[str, Column]:
    """Map each validation rule's name to a predicate that is true when a frame violates it."""

    def is_incomplete_box(box: Column) -> Column:
        return box.isNull() | (array_size(box) <= max(CORNER_POSITIONS))

    def is_out_of_range(confidences: Column) -> Column:
        return (array_min(confidences) < 0) | (array_max(confidences) > 100)

    return {
        "no_frame_id": isnull("frame_id"),
        "no_time": isnull("event_time"),
        "future_time": micros_between("received_at", "event_time")
        > HOUR * MICROS_PER_SECOND,
        "no_text": exists("plates.text", lambda text: text.isNull() | (text == "")),
        "short_box": exists("plates.warpedBox", is_incomplete_box),
        "bad_confidence": exists("plates.confidences", is_out_of_range),
    }


def failing_frames(frames: DataFrame) -> DataFrame:
    """Return frames that would write nulls or invalid values to the lake, with `broken_rules`."""
    violations = array(
        *[when(is_violated, name) for name, is_violated in _value_rules().items()]
    )
    checked = with_event_time(frames).withColumn(
        "broken_rules", with_pushdown_barrier(array_compact(violations))
    )
    return checked.filter("array_size(broken_rules) > 0").select(
        *frames.columns, "broken_rules"
    )


def log_value_check(frames: DataFrame, failures_path: str) -> DataFrame:
    """Save the `failing_frames`, and count each rule's violations and `clean` frames per camera."""
    failures = save(failing_frames(frames), failures_path).select(
        "source", "broken_rules"
    )
    frame_count = count_if(isnull("broken_rules"))
    return (
        union_all([frames.select("source"), failures])
        .groupBy("source")
        .agg(
            frame_count.alias("frames"),
            *[
                count_if(array_contains("broken_rules", rule)).alias(rule)
                for rule in _value_rules()
            ],
            (frame_count - count("broken_rules")).alias("clean"),
        )
    )


def arrival_delays(frames: DataFrame) -> DataFrame:
    """Summarize the delay from event time to arrival per camera, in whole seconds.

    The median and the 95th percentile are exact.
    """
    delays = (
        frames_with_valid_time(frames)
        .withColumn("micros", micros_between("event_time", "received_at"))
        .selectExpr(
            "source",
            f"(micros - pmod(micros, {MICROS_PER_SECOND})) DIV {MICROS_PER_SECOND} AS delay",
        )
    )
    categories = {
        "early": "delay < 0",
        "over_hour": f"delay > {HOUR}",
        "over_day": f"delay > {DAY}",
    }
    return (
        value_ranks(delays, ["source"], "delay")
        .groupBy("source")
        .agg(
            F.sum("rows").alias("frames"),
            *[
                expr(f"sum(if({predicate}, `rows`, 0)) AS {name}")
                for name, predicate in categories.items()
            ],
            quantile("delay", 50).alias("median_delay"),
            quantile("delay", 95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def clock_faults(frames: DataFrame, max_days_behind: int = 30) -> DataFrame:
    """Find periods of clock skew, when a camera's event times are far from their arrival times.

    An event time is 'ahead' if it is over an hour after arrival, and 'behind' if it is more than
    `max_days_behind` days before, as with a clock reset or an old backlog. Such frames land in the
    wrong date partitions. A period ends when no faulty frame arrives for more than a day.
    """
    delay = micros_between("event_time", "received_at")
    direction = when(delay < -HOUR * MICROS_PER_SECOND, "ahead").when(
        delay > max_days_behind * DAY * MICROS_PER_SECOND, "behind"
    )
    faulty_frames = (
        frames_with_valid_time(frames)
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )
    keys = ["source", "direction"]
    spans = event_spans(
        faulty_frames,
        keys,
        DAY,
        count("*").alias("frames"),
        F.min("event_time").alias("earliest_logged"),
        F.max("event_time").alias("latest_logged"),
        time="received_at",
    )
    sessions = group_by_session(spans, keys, DAY).agg(
        F.min("start").alias("first_received"),
        F.max("end").alias("last_received"),
        F.sum("frames").alias("frames"),
        F.min("earliest_logged").alias("earliest_logged"),
        F.max("latest_logged").alias("latest_logged"),
    )
    return sessions.drop("session")


def camera_outages(
    frames: DataFrame, cameras: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find consecutive days from `first_day` to `last_day` when a registered camera had no logs.

    An outage is the gap between two active days. The days just outside the range are added as
    active sentinels. Frames are reduced to one row per camera and day before the window sort.
    """
    active_days = (
        frames_with_valid_time(frames)
        .select("source", utc_day("event_time").alias("day"))
        .filter(col("day").between(first_day, last_day))
        .distinct()
    )
    sentinel_days = lit([first_day - timedelta(1), last_day + timedelta(1)])
    camera_days = active_days.unionByName(
        cameras.select("source", explode(sentinel_days).alias("day"))
    )
    next_active_day = lead("day").over(Window.partitionBy("source").orderBy("day"))
    gaps = camera_days.select(
        "source",
        date_add("day", 1).alias("first_day"),
        date_sub(next_active_day, 1).alias("last_day"),
    )
    return (
        gaps.filter("first_day <= last_day")
        .join(cameras, "source")
        .select(
            "source",
            "site",
            "first_day",
            "last_day",
            (datediff("last_day", "first_day") + 1).alias("days"),
            (col("last_day") == last_day).alias("ongoing"),
        )
    )
