"""Consecutive event pairs and sessionization for keys with any number of events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lag, lead, struct, when

from platelake.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_bucket,
)


def consecutive_pairs(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slot_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Return each pair of consecutive events per key, as the structs `earlier` and `later`.

    `order_by` must start with a timestamp and be unique within a key. Events are paired within
    time slots, then between the last event of each slot and the first of the next. A window
    partition therefore holds at most one slot of a key's events, or two events per slot.
    """
    value_cols = [
        *order_by,
        *[name for name in events.columns if name not in (*keys, *order_by)],
    ]
    bucketed = events.select(
        *keys,
        time_bucket(order_by[0], slot_seconds).alias("slot"),
        struct(*value_cols).alias("later"),
    )
    sort_cols = [f"later.{name}" for name in order_by]
    slot_window = Window.partitionBy(*keys, "slot").orderBy(*sort_cols)
    pairs = bucketed.select(
        *keys,
        lag("later").over(slot_window).alias("earlier"),
        "later",
        lead("slot").over(slot_window).isNull().alias("ends_slot"),
    )
    previous_event = lag("later").over(Window.partitionBy(*keys).orderBy(*sort_cols))
    cross_slot_pairs = pairs.filter("earlier IS NULL OR ends_slot").withColumn(
        "earlier", when(isnull("earlier"), previous_event)
    )
    return (
        pairs.unionByName(cross_slot_pairs)
        .filter("earlier IS NOT NULL")
        .drop("ends_slot")
    )


def event_spans(
    events: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    *aggregates: Column,
    time: str = "event_time",
) -> DataFrame:
    """Pre-aggregate events to at most one row per key and `gap_seconds` bucket of `time`.

    Events in the same bucket always share a session, so `group_by_session` finds the same sessions
    from these spans (`start` to `end`) as from the raw events, however many events a key has.
    """
    by_slot = events.groupBy(*keys, time_bucket(time, gap_seconds).alias("slot"))
    bounds = F.min(time).alias("start"), F.max(time).alias("end")
    return by_slot.agg(*bounds, *aggregates).drop("slot")


def assign_session_ids(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a per-key `session` id that increments after each gap longer than `gap_seconds`.

    The window covers all rows of a key, so pass the output of `event_spans`, whose row count per
    key is bounded by the time range rather than the number of events.
    """
    key_window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(previous_end, "start") > gap_seconds * MICROS_PER_SECOND
    )
    return (
        spans.withColumn("opens_session", is_new_session)
        .withColumn("session", count_if("opens_session").over(key_window))
        .drop("opens_session")
    )


def group_by_session(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> GroupedData:
    """Group `spans` by key and `session`, ready to aggregate without another shuffle."""
    return assign_session_ids(spans, keys, gap_seconds).groupBy(*keys, "session")
