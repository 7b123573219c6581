"""Numbered incremental loads with exactly-once semantics.

A load stages its files, writes a commit marker, and then moves the files into the tables. If it
fails before the commit, the tables are unchanged and a retry starts over; after the commit, a retry
only moves the remaining files. Published files are immutable, so streams can read the tables.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from platelake.operators.joins import join_null_safe
from platelake.runtime import literal_table
from platelake.sources.partitioned import read_days, read_parquet, save
from platelake.storage import Location

# Maximum number of keys to broadcast as 64-bit hashes.
MAX_BROADCAST_KEYS = 2_000_000


def _slot_for_load(load_no: int) -> str:
    """Alternate between two directories so a load never overwrites the previous load's output."""
    return "odd" if load_no % 2 else "even"


class LoadLog:
    """Commit log that applies loads 1, 2, 3, ... of a `series` to the tables under `root`."""

    def __init__(self, spark: SparkSession, root: str, series: str = "main"):
        self._root = Location(spark, root)
        self._folder = self._root / f"_loads/{series}"

    def apply(self, load_no: int, stage_load: Callable[[str], dict | None]) -> None:
        """Apply the next load, or resume or skip a committed one. Raises on a gap in the sequence.

        `stage_load` receives a staging directory, where it must overwrite one table for each target
        it appends to, with the same name and partitioning. It may return metadata for the next
        load, available through `notes`.
        """
        last_committed = self.last_applied(expected=load_no - 1)
        if not 1 <= load_no <= last_committed + 1:
            raise ValueError(f"the next load is {last_committed + 1}, not {load_no}")
        self._incoming(last_committed).move_into(self._root)
        if load_no > last_committed:
            metadata = stage_load(self._incoming(load_no).path)
            self._marker(load_no).publish_text(json.dumps(metadata or {}))
            self._incoming(load_no).move_into(self._root)

    def last_applied(self, expected: int = 0) -> int:
        """Find the last committed load by exponential search, as commit markers have no gaps."""
        last_committed = expected if self._marker(expected).exists() else 0
        step = 1
        while self._marker(last_committed + step).exists():
            last_committed = last_committed + step
            step = step * 2
        while step := step // 2:
            if self._marker(last_committed + step).exists():
                last_committed += step
        return last_committed

    def notes(self, load_no: int) -> dict:
        """Return the metadata a load committed for the next one; empty before the first load."""
        return json.loads(self._marker(load_no).read_text()) if load_no else {}

    def _marker(self, load_no: int) -> Location:
        return self._folder / f"{load_no}.json"

    def _incoming(self, load_no: int) -> Location:
        return self._folder / f"incoming-{_slot_for_load(load_no)}"


class RollingTable:
    """A table that each load rewrites from the previous snapshot.

    Only two snapshots are retained: that of load N stays readable until load N + 2 starts.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema

    def after(self, load_no: int) -> DataFrame:
        """Read the snapshot written by `load_no`; empty before the first load."""
        if load_no == 0:
            return literal_table(self._spark, self._schema)
        return read_parquet(
            self._spark, f"{self._path}/{_slot_for_load(load_no)}", self._schema
        )

    def write(self, rows: DataFrame, load_no: int) -> DataFrame:
        """Write the snapshot for `load_no` and return it as stored."""
        return save(rows.to(self._schema), f"{self._path}/{_slot_for_load(load_no)}")


def unseen_keys(
    rows: DataFrame, path: str, key: Sequence[str], days: Mapping[date | None, int]
) -> DataFrame:
    """Return the `rows` whose `key` is not already in the table at `path`.

    `days` maps each `event_date` to an upper bound on its row count. Only those partitions are
    read, so the key must determine the date. For small loads, a broadcast semi-join prefilters
    existing keys during the scan, so the shuffle scales with the load rather than the table.
    """
    existing = read_days(
        rows.sparkSession, path, rows.select(*key).schema, "event_date", days
    )
    if sum(days.values()) <= MAX_BROADCAST_KEYS:
        key_hashes = broadcast(rows.select(xxhash64(*key).alias("key_hash")))
        existing = existing.join(
            key_hashes, xxhash64(*key) == col("key_hash"), "left_semi"
        )
    return join_null_safe(rows, existing.select(*key), key, "left_anti")
