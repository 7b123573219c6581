import re
from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, spark_partition_id

from platelake.dictionary import TABLES
from platelake.operators import joins
from platelake.plans import (
    build,
    erasure,
    incremental,
    plate_registry,
    retention,
    tables,
    upkeep,
    views,
)
from platelake.schemas import FRAME
from platelake.sources import lake as lake_module
from platelake.sources import loads, partitioned
from platelake.sources.lake import read_lake, read_table, write_lake, write_table
from platelake.sources.staging import read_staging, write_by_day
from platelake.storage import Location
from tests.builders import at, files, frame, frames, lake, log_file, plate, table
from tests.comparison import assert_rows, rows
from tests.inspection import list_data_files, interrupted, get_physical_plan

DAY = 86_400


def test_build_lake_maps_fields_to_correct_columns(spark, folder):
    frames(spark, frame(0.000001, plate())).write.parquet(f"{folder}/staging")
    build.build_lake(spark, f"{folder}/staging", f"{folder}/lake")
    expected = {
        "bodyStyle": ("suv", 40.0),
        "car": ("blue", "suv", "AB123CD", "velmora", 10.0, 20.0, 210.0, 140.0),
        "color": ("blue", 81.0),
        "country": ("Valdrenia", None, "XV", 97.0),
        "makeModelYear": ("ardano", "velmora", "2018", 72.5),
        "plate": ("Valdrenia", "AB123CD", 70.0, 100.0, 150.0, 120.0, 90.0, 99.0),
    }
    for name, df in read_lake(spark, f"{folder}/lake").items():
        assert df.drop("event_date").schema == TABLES[name].schema
        assert_rows(
            df.drop(f"{name}_id"), [(7, *expected[name], at(0.000001), at(0).date())]
        )


def test_car_table_deduplicates_per_timestamp_keeping_lowest_frame_id(spark):
    logs = [frame(0, plate(), frame_id=n) for n in (9, None, 4)] + [
        frame(1, plate(), plate())
    ]
    cars_df = tables.car_table(frames(spark, *logs))
    assert rows(cars_df, "createDateTime", "frame_id") == [(at(0), 4), (at(1), 7)]


def test_exact_duplicates_get_unique_ids(spark):
    duplicates_df = frames(spark, *[frame(0, plate(), None)] * 20).repartition(3)
    assert len(set(rows(tables.color_table(duplicates_df), "color_id"))) == 40


def test_rerun_recovers_from_interrupted_build(spark, folder):
    staging_path = f"{folder}/staging"
    root = f"{folder}/lake"
    write_lake(spark, lake(spark, color=[(1, 0, "stale", 1.0, at(9 * DAY))]), root)
    frames(spark, frame(0, plate())).write.parquet(staging_path)
    with interrupted(
        lake_module, "write_table", lambda df, root, name, *_: name == "color"
    ):
        build.build_lake(spark, staging_path, root)
    build.build_lake(spark, staging_path, root)
    assert all(
        rows(df, "createDateTime") == [(at(0),)]
        for df in read_lake(spark, root).values()
    )


def test_raw_to_lake_resumes_from_incomplete_step(spark, folder):
    log = frame(0, plate(), plate(), plate(body_style=None))
    # The second file is intentionally truncated.
    files_df = files(spark, log_file("/a.json", log), log_file("/b.json", '{"frame_id'))
    zones = build.Zones(f"{folder}/raw", f"{folder}/staging", f"{folder}/lake")
    with interrupted(build, "build_lake"):
        build.raw_to_lake(files_df, zones, "night")
    files_before = list_data_files(zones.raw) | list_data_files(zones.staging)

    summary = dict(rows(build.raw_to_lake(files_df, zones, "night")))

    assert list_data_files(zones.raw) | list_data_files(zones.staging) == files_before
    assert summary == {
        **dict.fromkeys(["bodyStyle", "color", "country", "makeModelYear"], 3),
        **{
            "landed": 2,
            "staged": 1,
            "quarantined": 1,
            "car": 2,
            "plate": 1,
            "orphans": 1,
        },
    }


def test_flattening_report_includes_nested_and_flattened_schemas(spark):
    report = rows(views.flattening_report(frames(spark)), "table_name", "field_path")
    assert ("logs", "plates[].car.color[].name") in report
    assert ("detections", "plate.car.color[].name") in report


@pytest.mark.parametrize("broadcast_keys", [0, loads.MAX_BROADCAST_KEYS])
def test_merge_inserts_only_new_keys_when_interrupted_or_replayed(
    spark, folder, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(loads, "MAX_BROADCAST_KEYS", broadcast_keys)

    def read_car_rows():
        cars_df = incremental.read_merged(spark, folder, "car")
        return rows(cars_df, "plateText", "load_no", "car_id")

    null_ts_frame = frame(0, plate("NO-TIME"), timestamp=None)
    first_df = frames(
        spark, frame(0, plate("A")), frame(DAY, plate("B")), null_ts_frame
    )
    second_df = frames(spark, frame(0, plate("A"), plate("LATE")), null_ts_frame)
    incremental.LakeLoader(folder, ["car"], tag_rows=True).merge(first_df, 1)
    before = read_car_rows()
    files_before = list_data_files(folder)

    with interrupted(Location, "publish_text"):
        incremental.LakeLoader(folder, ["car"], tag_rows=True).merge(second_df, 2)
    for load_no, load_df in [
        (2, second_df.repartition(2)),
        (2, second_df),
        (1, first_df),
    ]:
        incremental.LakeLoader(folder, ["car"], tag_rows=True).merge(load_df, load_no)

    after = read_car_rows()
    assert [row[:2] for row in after] == [
        ("A", 1),
        ("B", 1),
        ("LATE", 2),
        ("NO-TIME", 1),
    ]
    assert set(before) < set(after) and len({row[2] for row in after}) == 4
    assert (
        files_before < list_data_files(folder)
        and len(list_data_files(folder) - files_before) == 1
    )


def test_incremental_loads_and_rebuilds_can_be_interleaved(spark, folder):
    build.build_tables(frames(spark, frame(0, plate("A"), plate("B"))), folder)
    incremental.LakeLoader(folder).merge(
        frames(spark, frame(0, plate("B"), plate("C"))), 1
    )
    incremental.replace_lake_days(frames(spark, frame(DAY, plate("D"))), folder, "car")
    incremental.LakeLoader(folder).merge(
        frames(spark, frame(DAY, plate("E"), plate("D"))), 2
    )

    cars_df = read_table(spark, folder, "car")
    assert cars_df.drop("event_date").schema == TABLES["car"].schema
    assert rows(cars_df, "plateText") == [(text,) for text in "ABCDE"]
    assert len(set(rows(cars_df, "car_id"))) == 5


def test_logistic_regression_scores_in_same_session_after_merge(spark, folder):
    incremental.LakeLoader(folder, ["car"]).merge(frames(spark, frame(0, plate())), 1)
    features = array_to_vector(array("id")).alias("features")
    train_df = spark.range(2).select(col("id").alias("label"), features)
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )


def test_partition_overwrite_preserves_other_files_and_ids(spark, folder):
    existing = [
        (10, 0, "old", 1.0, at(0)),
        (3, 0, "kept", 1.0, at(DAY)),
        (2, 0, "kept", 1.0, None),
    ]
    write_table(lake(spark, color=existing)["color"], folder, "color")
    unaffected_files = {
        name for name in list_data_files(folder) if "2024-12-02" not in name
    }
    new_df = frames(spark, frame(0, plate()), frame(2 * DAY, plate()), frame(DAY))

    actions_df = incremental.replace_lake_days(new_df, folder, "color")
    first_run_rows = rows(read_table(spark, folder, "color"), "color_id", "Name")
    incremental.replace_lake_days(new_df, folder, "color")

    assert [action for _, action in rows(actions_df)] == [
        "kept",
        "replaced",
        "kept",
        "added",
    ]
    assert [name for _, name in first_run_rows] == ["kept", "kept", "blue", "blue"]
    assert (
        rows(read_table(spark, folder, "color"), "color_id", "Name") == first_run_rows
    )
    assert unaffected_files < list_data_files(folder)


def test_plate_registry_upsert_is_idempotent(spark, folder):
    first_df = frames(
        spark, frame(100, plate(), source="cam-2"), frame(100, plate(), source="cam-3")
    )
    late_df = frames(spark, frame(0, plate()))
    plate_registry.upsert_plate_registry(first_df, folder, 1)
    with interrupted(Location, "publish_text"):
        plate_registry.upsert_plate_registry(late_df, folder, 2)
    assert rows(plate_registry.read_plate_registry(spark, folder), "sightings") == [
        (2,)
    ]

    for load_no, load_df in [
        (2, late_df),
        (2, late_df),
        (1, first_df),
        (3, frames(spark)),
    ]:
        plate_registry.upsert_plate_registry(load_df, folder, load_no)
    expected = [("AB123CD", at(0), at(100), "cam-2", 3, 1, 2)]
    assert_rows(plate_registry.read_plate_registry(spark, folder), expected)


def test_deduplication_keeps_frames_with_different_nested_fields(spark, folder):
    log = frame(0, plate())
    variants = [
        frame(0, plate(color="Blue")),
        frame(0),
        frame(0, plates=None),
        frame(0, None),
    ]
    frames_df = frames(spark, log, {**log, "received_at": at(99)}, *variants)
    deduped_df = upkeep.drop_replayed_frames(frames_df, folder)
    assert rows(deduped_df, "copies", "received_at") == [(1, at(5))] * 4 + [(2, at(5))]


@pytest.mark.parametrize("frames_per_file", [1, 3, 100])
def test_deduplication_handles_nulls_and_edge_case_values(
    spark, folder, frames_per_file
):
    null_frame = frame(0, frame_id=None, timestamp=None, plates=None, source=None)
    out_of_range_frame = frame(0, frame_id=4, timestamp="0001-01-01 00:00:00+05:00")
    frames_df = frames(
        spark,
        *[{**null_frame, "received_at": ts} for ts in (at(3), None, at(1), at(1))],
        frame(0, plate(confidence=0.0), frame_id=1),
        frame(0, plate(confidence=-0.0), frame_id=1, received_at=at(9)),
        *[frame(0, plate(confidence=float("nan")), frame_id=2)] * 2,
        frame(0, frame_id=3, received_at=None),
        *[out_of_range_frame] * 2,
    )
    deduped_df = upkeep.drop_replayed_frames(frames_df, folder, frames_per_file)
    assert deduped_df.columns == [*FRAME.names, "last_received", "copies", "event_date"]
    assert rows(deduped_df, "frame_id", "received_at", "last_received", "copies") == [
        (None, at(1), at(3), 4),
        (1, at(5), at(9), 2),
        (2, at(5), at(5), 2),
        (3, None, None, 1),
        (4, at(5), at(5), 2),
    ]
    assert upkeep.drop_replayed_frames(frames(spark), folder, frames_per_file).isEmpty()


def test_deduplication_shuffles_frames_once(spark, folder):
    with mock.patch.object(partitioned, "_write", wraps=partitioned._write) as spy:
        upkeep.drop_replayed_frames(
            frames(spark, *[frame(0, plate()), frame(DAY)] * 2), folder
        )
    assert (
        len(re.findall(r"\(\d+\) Exchange", get_physical_plan(spy.call_args.args[0])))
        == 1
    )


def test_deduplication_splits_only_large_partitions(spark, folder):
    frames_df = frames(
        spark, *[frame(n) for n in range(90)], frame(DAY), frame(DAY + 1)
    )
    assert (
        upkeep.drop_replayed_frames(frames_df, folder, frames_per_file=30).count() == 92
    )
    partitions = sorted(path.partition("/")[0] for path in list_data_files(folder))
    assert partitions == ["event_date=2024-12-02"] * 3 + ["event_date=2024-12-03"]


def test_deduplication_avoids_skew_from_duplicates_and_hot_keys(spark, folder):
    duplicates = [frame(0, plate(), received_at=at(n)) for n in range(200)]
    same_id_logs = [frame(DAY, plate(f"AB{n}")) for n in range(200)]
    with mock.patch.object(
        upkeep, "_first_arrivals", wraps=upkeep._first_arrivals
    ) as spy:
        deduped_df = upkeep.drop_replayed_frames(
            frames(spark, *duplicates, *same_id_logs), folder, 20
        )
    partition_counts_df = spy.call_args.args[0].groupBy(spark_partition_id()).count()
    assert max(rows(partition_counts_df, "count")) <= (40,)
    assert rows(deduped_df, "copies") == [(1,)] * 200 + [(200,)]


def test_compaction_splits_only_large_partitions_and_can_be_rerun(spark, folder):
    colors = [(n, 0, "red", 1.0, at(0)) for n in range(100)]
    write_lake(
        spark,
        lake(spark, color=colors + [(500, 0, None, None, None)] * 3),
        f"{folder}/0",
    )
    source_files = list_data_files(f"{folder}/0")

    first_report = rows(
        upkeep.compact_lake(spark, f"{folder}/0", f"{folder}/1", rows_per_file=10)
    )
    rerun_df = upkeep.compact_lake(spark, f"{folder}/1", f"{folder}/2")

    assert first_report[0] == ("color", None, 3, 1, 1)
    assert first_report[1][2:4] == (100, 100) and first_report[1][4] > 1
    assert rows(rerun_df, "rows_before", "rows_after", "files_after") == [
        (1, 1, 1),
        (100, 100, 1),
    ]
    assert list_data_files(f"{folder}/0") == source_files
    with pytest.raises(ValueError):
        upkeep.compact_lake(spark, f"{folder}/0", f"file:{folder}/0/")


def test_compaction_converts_timestamp_partitions_to_date_partitions(spark, folder):
    colors = [(1, 0, "red", 1.0, at(0.000123)), (2, 0, "red", 1.0, at(60))]
    for name, df in lake(spark, color=colors).items():
        df.write.partitionBy("createDateTime").parquet(f"{folder}/old/{name}")
    report_df = upkeep.compact_lake(spark, f"{folder}/old", f"{folder}/new")
    assert_rows(report_df, [("color", at(0).date(), 2, 2, 1)])
    assert_rows(read_table(spark, f"{folder}/new", "color").drop("event_date"), colors)


def test_repair_swapped_columns_is_idempotent(spark, odd_dir):
    dfs = read_lake(spark, odd_dir)
    repaired_df = upkeep.repair_swapped_columns(dfs["car"], dfs["makeModelYear"])
    rerun_df = upkeep.repair_swapped_columns(
        repaired_df.drop("repaired"), dfs["makeModelYear"]
    )
    assert repaired_df.filter("repaired").count() > 0
    assert rerun_df.filter("repaired").count() == 0


def test_retention_policy_uses_calendar_months():
    policy = retention.RetentionPolicy(date(2024, 3, 31))
    assert (policy.active_from, policy.archived_from) == (
        date(2024, 2, 29),
        date(2023, 2, 28),
    )


def test_retention_lists_old_raw_files_for_archival(spark, folder):
    files_df = files(spark, log_file("/old", "a", -DAY), log_file("/new", "b", 0))
    policy = retention.RetentionPolicy(date(2025, 1, 2))
    active_df = retention.retain_recent(
        files_df, policy, f"{folder}/active", f"{folder}/aged"
    )
    assert rows(active_df, "path", "content") == [("/new", "b")]
    assert rows(spark.read.parquet(f"{folder}/aged"), "path") == [("/old",)]


def test_archive_and_restore_round_trip_preserves_frames(spark, folder):
    expected = [frame(0, plate(), None), frame(0, timestamp="unsynced")]
    others = [
        frame(DAY),
        frame(40 * DAY),
        frame(0, timestamp=str(datetime(2000, 1, 1))),
    ]
    policy = retention.RetentionPolicy(date(2025, 1, 13))
    archive_path = f"{folder}/archive"
    frames_df = frames(spark, *expected, *others).selectExpr("*", "'kept too' AS extra")
    for _ in range(2):
        report_df = retention.archive_aged(
            frames_df, policy, f"{folder}/active", archive_path
        )
    assert rows(report_df, "tier", "frames") == [
        ("active", 1),
        ("archived", 1),
        ("archived", 2),
        ("expired", 1),
    ]

    archived_files = list_data_files(archive_path)
    day = date(2024, 12, 2)
    for _ in range(2):
        restored_df = retention.restore_archived(
            spark, archive_path, f"{folder}/back", day, day
        )
    assert rows(restored_df, *FRAME.names) == rows(frames(spark, *expected))
    assert rows(restored_df, "extra") == [("kept too",)] * 2
    assert list_data_files(archive_path) == archived_files


def test_archive_merges_late_frames_and_reports_expired_partitions(spark, folder):
    zones = f"{folder}/active", f"{folder}/archive"

    def run_archival(as_of, *logs):
        df = retention.archive_aged(
            frames(spark, *logs), retention.RetentionPolicy(as_of), *zones
        )
        return rows(df, "tier", "frames")

    early = [frame(0, plate())] * 5
    recent = frame(20 * DAY)
    late = frame(1, plate())
    assert run_archival(date(2025, 1, 13), *early, recent) == [
        ("active", 1),
        ("archived", 5),
    ]
    assert run_archival(date(2025, 1, 13), late) == [("active", 1), ("archived", 6)]
    files_before = list_data_files(folder)
    assert run_archival(date(2025, 1, 13), *early, late, recent) == [
        ("active", 1),
        ("archived", 6),
    ]
    assert list_data_files(folder) == files_before
    assert run_archival(date(2025, 3, 1), late, late) == [
        ("archived", 1),
        ("archived", 7),
    ]
    assert run_archival(date(2026, 1, 10), late, frame(2)) == [
        ("archived", 1),
        ("expired", 8),
    ]
    assert files_before < list_data_files(folder)


def test_retention_filter_prunes_staging_partitions(spark, folder):
    write_by_day(frames(spark, frame(0), frame(DAY), frame(0, timestamp=None)), folder)
    tier_df = retention.filter_frames_by_days(
        read_staging(spark, folder), (date.min, date(2024, 12, 2))
    )
    assert tier_df.count() == 2
    assert (
        "<= 2024-12-02"
        in get_physical_plan(tier_df).partition("PartitionFilters")[2].splitlines()[0]
    )


def test_lake_built_from_only_v2_logs_matches_declared_schemas(spark, folder, odd_dir):
    build.build_evolved_lake(spark, [f"{odd_dir}/frame_logs_v2.parquet"], folder)
    for name, definition in TABLES.items():
        assert (
            read_table(spark, folder, name).drop("event_date").schema
            == definition.schema
        )


def test_interrupted_erasure_resumes_and_purges_plates_from_all_files(spark, folder):
    logs = [
        frame(0, plate("A"), plate("go-ne"), None, plate("B")),
        frame(DAY, plate("C")),
    ]
    logs += [frame(0, plate("GONE"), timestamp=None)] * 2
    write_by_day(frames(spark, *logs), f"{folder}/staging")
    cars = [
        {"car_id": 1, "make": "GONE", "createDateTime": at(0)},
        {"car_id": 2, "plateText": "A"},
    ]
    write_table(lake(spark, car=cars)["car"], folder, "car")
    write_table(lake(spark)["plate"], folder, "plate")
    paths = {name: f"{folder}/{name}" for name in ("staging", "car", "plate")}
    erasure_list_df = table(spark, "plate_text string", [(" gone",), (None,), ("-",)])
    unaffected_files = {
        name for name in list_data_files(folder) if "2024-12-03" in name
    }

    with interrupted(partitioned, "stored_days"):
        erasure.erase_plates(erasure_list_df, paths)
    erasure.erase_plates(erasure_list_df, paths)
    rerun_df = erasure.erase_plates(erasure_list_df, paths)

    texts = rows(read_staging(spark, paths["staging"]), "plates.text")
    assert texts == [(["A", None, "B"],), (["C"],), ([],), ([],)]
    assert rows(read_table(spark, folder, "car"), "car_id") == [(2,)]
    assert (
        unaffected_files < list_data_files(folder)
        and rerun_df.filter("rewritten").isEmpty()
    )
    for name in list_data_files(folder):
        assert "GONE" not in str(pq.ParquetFile(f"{folder}/{name}").read().to_pylist())


def test_erasure_avoids_shuffle_when_matches_exceed_broadcast_limit(
    spark, folder, monkeypatch
):
    logs = [frame(day * DAY, plate("GONE"), plate("A")) for day in range(3)] * 10
    logs += [frame(0, plate("GONE"), plate("A"), timestamp=None)] * 10
    write_by_day(frames(spark, *logs), folder)
    plans = []
    original_write = partitioned._write
    original_record = erasure._RewriteJournal.record

    def write_spy(df, *args, **options):
        plans.append(get_physical_plan(df))
        original_write(df, *args, **options)

    def record_spy(journal, df, days):
        plans.append(get_physical_plan(df))
        original_record(journal, df, days)

    monkeypatch.setattr(partitioned, "_write", write_spy)
    monkeypatch.setattr(erasure._RewriteJournal, "record", record_spy)
    monkeypatch.setattr(erasure, "_HITS_PER_REWRITE", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 30 * (len(folder) + 130))
    erasure_list_df = table(spark, "plate_text string", [("GONE",)])
    report_df = erasure.erase_plates(erasure_list_df, {"staging": folder})

    assert (
        rows(report_df, "entries_before", "entries_after", "rows_after")
        == [(20, 10, 10)] * 4
    )
    assert rows(read_staging(spark, folder), "plates.text") == [(["A"],)] * 40
    assert len(plans) == 4 and not any(re.search(r"\bExchange", plan) for plan in plans)
