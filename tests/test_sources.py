import hashlib
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from platelake.schemas import LOG_DOCUMENT
from platelake.sources import catalog, raw, staging
from platelake.sources.inferred import (
    CORRUPT_RECORD,
    read_json_logs,
    stage_with_inferred_schema,
)
from platelake.sources.lake import read_lake, read_table, write_lake, write_table
from platelake.sources.loads import LoadLog
from platelake.sources.partitioned import write_partitioned
from platelake.sources.spool import read_files
from tests.builders import at, files, frame, frames, lake, log_file, plate, table
from tests.comparison import assert_rows, rows
from tests.inspection import list_data_files, settings

DAY = 86_400


def write_spool(root, contents):
    for name, content in contents.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content, encoding="utf-8")


def make_color_df(spark, *id_timestamp_pairs):
    return lake(spark, color=[(n, 0, "red", 1.0, ts) for n, ts in id_timestamp_pairs])[
        "color"
    ]


def test_landing_reports_unreadable_and_missing_files_without_failing(spark, folder):
    spool = f"{folder}/my spool"
    write_spool(
        spool,
        {"cam-1/x/a.json": "é", "cam-2/b.json": "{}", "c.txt": "-", "d.json": "{}"},
    )
    files_df = read_files(spark, spool)
    for name in ("cam-2/b.json", "d.json"):
        Path(spool, name).unlink()
    Path(spool, "cam-2/b.json").mkdir()

    report_df = raw.land_raw_logs(files_df, f"{folder}/raw", folder="logs")

    assert rows(report_df, "object_key", "status", "size_bytes") == [
        ("logs/a.json", "landed", 2),
        ("logs/b.json", "failed", None),
        ("logs/d.json", "failed", None),
    ]
    assert rows(raw.read_raw_zone(spark, f"{folder}/raw"), "source", "content") == [
        ("cam-1", "é")
    ]
    assert rows(spark.read.parquet(f"{folder}/raw/failures"), "source") == [
        ("",),
        ("cam-2",),
    ]


def test_landing_includes_empty_and_hidden_files(spark, folder):
    contents = {"cam-1/empty.json": "", "cam-1/_a.json": "1", "_cam/.b 100%.json": "2"}
    write_spool(f"{folder}/spool", contents)
    raw.land_raw_logs(read_files(spark, f"{folder}/spool"), f"{folder}/raw")
    raw_rows = rows(raw.read_raw_zone(spark, f"{folder}/raw"), "source", "content")
    assert raw_rows == [("_cam", "2"), ("cam-1", ""), ("cam-1", "1")]


def test_landing_counts_only_files_in_current_batch(spark, folder):
    versions = [log_file(f"/{age}/r.json", "{}", -age) for age in range(3)]
    raw.land_raw_logs(files(spark, versions[0], log_file("/other.json", "{}")), folder)
    report_df = raw.land_raw_logs(files(spark, *versions), folder)
    assert rows(report_df, "path", "matching_files") == [("/0/r.json", 3)]


def test_last_applied_finds_latest_load_for_any_hint(spark, folder):
    log = LoadLog(spark, folder)
    for load_no in range(1, 12):
        log.apply(load_no, lambda _: None)
        assert {log.last_applied(hint) for hint in range(14)} == {load_no}


def test_staging_with_inferred_schema_preserves_all_fields(spark, folder):
    logs = [
        {"timestamp": str(at(0)), "n": 1, "mixed": 1, "a.b": [[True]], "none": {}},
        {"timestamp": "unsynced", "n": 2.5, "mixed": {"x": 1}, "a.b": [], "none": None},
    ]
    contents = [
        *[json.dumps(log, separators=(",", ":")) for log in logs],
        "",
        '{"frame_id": "x"}',
    ]
    files_df = files(
        spark, *[log_file(f"/{n}.json", text) for n, text in enumerate(contents)]
    )
    for _ in range(2):
        staged_df = stage_with_inferred_schema(
            files_df, f"{folder}/frames", f"{folder}/bad"
        )
    assert staged_df.schema["document"].dataType.simpleString() == (
        "struct<a.b:array<array<boolean>>,mixed:string,n:double,"
        "none:struct<_empty:string>,timestamp:string>"
    )
    assert rows(staged_df, "event_date", "document.n", "document.mixed") == [
        (None, 2.5, '{"x":1}'),
        (date(2024, 12, 2), 1.0, "1"),
    ]
    assert rows(spark.read.parquet(f"{folder}/bad"), "content") == [
        ("",),
        (contents[3],),
    ]


def test_landing_keeps_latest_readable_file_per_name_and_is_idempotent(spark, folder):
    versions = [("/z/r.json", "old", 0), ("/a/r.json", "tie", 1), ("/b/r.json", "", 1)]
    files_df = files(
        spark, *[log_file(*v) for v in versions], log_file("/c/r.json", None, 2)
    )
    expected = (
        "recognizer_logs/r.json",
        "landed",
        "/b/r.json",
        0,
        hashlib.md5().hexdigest(),
        4,
        1,
    )
    for _ in range(2):
        assert_rows(raw.land_raw_logs(files_df, folder), [expected])
    assert raw.read_raw_zone(spark, folder).count() == 1


def test_landing_keeps_existing_objects_unless_incoming_version_is_newer(spark, folder):
    raw.land_raw_logs(
        files(spark, *[log_file(f"/{name}.json", "first") for name in "abc"]), folder
    )
    second_batch = [
        log_file("/x/a.json", "newer", 1),
        log_file("/x/b.json", "older", -1),
    ]
    raw.land_raw_logs(files(spark, *second_batch), folder)
    assert rows(raw.read_latest_objects(spark, folder), "path", "content") == [
        ("/b.json", "first"),
        ("/c.json", "first"),
        ("/x/a.json", "newer"),
    ]


def test_read_json_logs_supports_inferred_and_explicit_schemas(spark, folder):
    document = {"frame_id": 3, "plates": [plate(lane=2)]}
    # The second file is intentionally truncated.
    write_spool(
        folder,
        {"a.json": json.dumps(document, indent=2), "b.json": '{"frame_id": 4, "pl'},
    )

    inferred_df = read_json_logs(spark, f"{folder}/a*.json")
    assert rows(inferred_df, "frame_id", "plates.lane") == [(3, [2])]
    write_spool(folder, {"c.json": ""})
    for schema in (LOG_DOCUMENT, None):
        logs_df = read_json_logs(spark, f"{folder}/*.json", schema)
        assert_rows(
            logs_df.select("plates.text", isnull(CORRUPT_RECORD)),
            [(["AB123CD"], True), (None, False), (None, False)],
        )


def test_sampling_preserves_file_contents(spark, folder):
    logs = [log_file(f"/{n}.json", f"content {n}") for n in range(41)]
    expected_logs = sorted(
        logs, key=lambda log: hashlib.md5(log["path"].encode()).hexdigest()
    )[:3]
    raw.sample_log_files(files(spark, *logs), folder)
    assert rows(spark.read.parquet(folder), "draw", "content") == [
        (rank, log["content"]) for rank, log in enumerate(expected_logs, start=1)
    ]


def test_staging_preserves_frames_and_quarantines_corrupt_files_idempotently(
    spark, folder
):
    logs = [frame(0, plate(), None), frame(0, timestamp="unsynced", plates=None)]
    # The last file is intentionally truncated.
    log_files = [
        log_file(f"/{n}.json", content) for n, content in enumerate([*logs, "{"])
    ]
    files(spark, *log_files).write.parquet(f"{folder}/raw")

    for _ in range(2):
        staging.stage_logs(spark, f"{folder}/raw", f"{folder}/frames", f"{folder}/bad")

    staged_df = staging.read_staging(spark, f"{folder}/frames")
    assert rows(staged_df, *LOG_DOCUMENT.names) == rows(
        frames(spark, *logs), *LOG_DOCUMENT.names
    )
    assert rows(staged_df, "event_date") == [(None,), (date(2024, 12, 2),)]
    assert rows(staging.read_quarantine(spark, f"{folder}/bad"), "content") == [("{",)]


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_write_table_supports_full_and_partition_overwrite(spark, folder, session_mode):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        write_table(
            make_color_df(spark, (1, at(0)), (2, at(DAY)), (3, None)), folder, "color"
        )
        write_table(
            make_color_df(spark, (4, at(DAY))), folder, "color", replace="partitions"
        )
        assert rows(read_table(spark, folder, "color"), "color_id") == [
            (1,),
            (3,),
            (4,),
        ]
        write_table(make_color_df(spark, (5, None)), folder, "color")
    colors_df = read_table(spark, folder, "color")
    assert rows(colors_df, "color_id") == [(5,)]
    assert ("event_date", "date") in colors_df.dtypes


def test_write_partitioned_refuses_to_overwrite_non_table_directory(spark, folder):
    write_spool(folder, {"notes.txt": "keep me"})
    with pytest.raises(ValueError, match="not a table"):
        write_partitioned(spark.range(1).selectExpr("id", "1 AS day"), folder, "day")
    assert Path(folder, "notes.txt").exists()


def test_skewed_partition_is_written_by_multiple_tasks(spark, folder):
    df = spark.range(0, 200_000, 1, 8).selectExpr("id", "if(id % 100 = 0, 2, 1) AS day")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        write_partitioned(df, folder, "day")
    assert len(list_data_files(f"{folder}/day=1")) > 3
    assert len(list_data_files(f"{folder}/day=2")) == 1


def test_empty_table_is_readable_and_missing_table_raises(spark, folder):
    write_table(make_color_df(spark), folder, "color")
    assert read_table(spark, folder, "color").count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_lake(spark, folder)


def test_register_lake_creates_external_tables_and_recovers_partitions(spark, folder):
    root = f"{folder}/it's a lake"
    write_lake(
        spark,
        {**lake(spark), "color": make_color_df(spark, (1, at(0)), (2, None))},
        root,
    )
    catalog.register_lake(spark, root, "plates")
    write_table(make_color_df(spark, (3, at(DAY))), root, "color", replace="partitions")
    assert rows(spark.sql("SELECT color_id FROM plates.color")) == [(1,), (2,)]

    catalog.register_lake(spark, root, "plates")
    assert rows(spark.sql("SELECT color_id FROM plates.color")) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError, match="does not stand for"):
        catalog.register_lake(spark, f"{folder}/elsewhere", "plates")

    spark.sql("DROP DATABASE plates CASCADE")
    assert read_table(spark, root, "color").count() == 3
