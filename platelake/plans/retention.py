"""Data retention: one month in the active zone, then one year in the archive.

These jobs only copy and report. Deleting expired data is the storage owner's responsibility.
"""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from platelake.functions.detection import total_detections
from platelake.functions.times import days_between, parse_event_time, utc_day
from platelake.runtime import run_in_parallel, union_all
from platelake.schemas import DATE, FRAME, record
from platelake.sources.partitioned import (
    append_partitioned,
    read_days,
    count_rows_by_day,
    save,
    stored_days,
    write_partitioned,
)

ARCHIVED_FRAME = record(FRAME, log_date=DATE)

# Start and end dates, both inclusive.
DayRange = tuple[date, date]


def months_before(day: date, months: int) -> date:
    """Subtract calendar months from `day`, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention periods relative to an explicit `as_of` date; the system clock is never used."""

    as_of: date
    active_months: int = 1
    archive_months: int = 12

    @property
    def active_from(self) -> date:
        return months_before(self.as_of, self.active_months)

    @property
    def archived_from(self) -> date:
        return months_before(self.as_of, self.active_months + self.archive_months)

    def tiers(self) -> dict[str, DayRange]:
        """Return the date range of each tier. Future dates count as active."""
        return {
            "active": (self.active_from, date.max),
            "archived": (self.archived_from, self.active_from - timedelta(1)),
            "expired": (date.min, self.archived_from - timedelta(1)),
        }


def retain_recent(
    files: DataFrame, policy: RetentionPolicy, active_path: str, manifest_path: str
) -> DataFrame:
    """Write recent raw files to `active_path`, partitioned by day, and return them.

    Metadata for older files is written to `manifest_path`.
    """
    dated_df = files.withColumn("log_date", utc_day("modified_at"))
    is_recent = col("log_date") >= policy.active_from
    save(dated_df.filter(~is_recent).drop("content"), manifest_path)
    return save(dated_df.filter(is_recent), active_path, "log_date")


def filter_frames_by_days(frames: DataFrame, day_range: DayRange) -> DataFrame:
    """Add `log_date` (event date, falling back to arrival date) and filter to `day_range`.

    For staged frames, partition pruning limits the scan to those days and the null partition,
    which holds unparseable timestamps.
    """
    start, end = (lit(day.isoformat()).cast(DATE) for day in day_range)
    if "event_date" in frames.columns:
        event_date = col("event_date")
        frames = frames.filter(event_date.isNull() | event_date.between(start, end))
    else:
        event_date = utc_day(parse_event_time())
    dated_df = frames.withColumn(
        "log_date", coalesce(event_date, utc_day("received_at"))
    )
    return dated_df.filter(col("log_date").between(start, end))


def write_archive(
    frames: DataFrame, policy: RetentionPolicy, archive_path: str
) -> None:
    """Append frames in the archived tier to the archive, skipping those already present."""
    _append_missing_frames(
        filter_frames_by_days(frames, policy.tiers()["archived"]), archive_path
    )


def archive_aged(
    frames: DataFrame, policy: RetentionPolicy, active_path: str, archive_path: str
) -> DataFrame:
    """Append frames unchanged to the active zone or the archive, and return daily counts.

    Only missing frames are appended, so reruns are idempotent, and late frames are added to their
    partition even if staging no longer has the rest of that day. Partitions that have aged out of
    the active tier are copied to the archive. Expired days are only reported, whether they come
    from `frames` or from either zone.
    """
    spark, tiers = frames.sparkSession, policy.tiers()

    def read_tier(zone_path: str, tier: str) -> DataFrame:
        start, end = tiers[tier]
        days = [
            day
            for day in stored_days(spark, zone_path, "log_date")
            if start <= day <= end
        ]
        return read_days(
            spark, zone_path, ARCHIVED_FRAME, "log_date", days, as_stored=True
        )

    def process_tier(tier: str) -> DataFrame:
        tier_df = filter_frames_by_days(frames, tiers[tier])
        if tier == "active":
            _append_missing_frames(tier_df, active_path)
            return read_tier(active_path, tier)
        if tier == "archived":
            _append_missing_frames(tier_df, archive_path)
            if not (aged_df := read_tier(active_path, tier)).isEmpty():
                _append_missing_frames(aged_df, archive_path)
            return read_tier(archive_path, tier)
        for existing in (read_tier(archive_path, tier), read_tier(active_path, tier)):
            tier_df = (
                tier_df
                if existing.isEmpty()
                else union_all([tier_df, _find_missing_frames(existing, tier_df)])
            )
        return tier_df

    return union_all(
        df.groupBy("log_date", lit(tier).alias("tier")).agg(
            count("*").alias("frames"), total_detections().alias("detections")
        )
        for tier, df in zip(tiers, run_in_parallel(spark, process_tier, tiers))
    )


def _append_missing_frames(frames: DataFrame, zone_path: str) -> None:
    """Append frames that are not yet in the zone. Only overlapping partitions are compared."""
    spark = frames.sparkSession
    existing_days = stored_days(spark, zone_path, "log_date")
    if (
        overlapping_days := existing_days
        and existing_days & count_rows_by_day(frames, "log_date").keys()
    ):
        existing = read_days(
            spark, zone_path, frames.schema, "log_date", overlapping_days
        )
        in_overlap = col("log_date").isin(*overlapping_days)
        frames = frames.filter(~in_overlap).unionByName(
            _find_missing_frames(frames.filter(in_overlap), existing)
        )
    append_partitioned(frames, zone_path, "log_date")


def _find_missing_frames(frames: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the multiset difference (EXCEPT ALL) of `frames` and `existing`, using row hashes."""

    def hash_row(df: DataFrame) -> Column:
        json_options = {
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "timeZone": "UTC",
        }
        row_json = to_json(struct(*sorted(df.columns)), json_options)
        return unhex(sha2(row_json, 256)).alias("digest")

    incoming_counts = frames.groupBy(hash_row(frames)).agg(
        count("*").alias("offered"), first(struct(*frames.columns)).alias("frame")
    )
    joined = incoming_counts.join(
        existing.groupBy(hash_row(existing)).count(), "digest", "left"
    )
    missing_copies = expr(
        "explode(array_repeat(true, int(offered - coalesce(count, 0))))"
    )
    return joined.select("frame", missing_copies).select("frame.*")


def restore_archived(
    spark: SparkSession,
    archive_path: str,
    restore_path: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Restore archived partitions from `first_day` through `last_day` and read them back.

    No other archive partitions are listed or read. Restoring a day again overwrites its partition.
    """
    days = days_between(first_day, last_day)
    archived_df = read_days(
        spark, archive_path, ARCHIVED_FRAME, "log_date", days, as_stored=True
    )
    write_partitioned(
        archived_df, restore_path, "log_date", replace="partitions", rebalance=False
    )
    return read_days(spark, restore_path, archived_df.schema, "log_date", days)
