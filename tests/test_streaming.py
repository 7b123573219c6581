import time
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from platelake.dictionary import TABLES
from platelake.plans import incremental
from platelake.runtime import work_dir
from platelake.schemas import CAMERA, FRAME, LOG_FILE
from platelake.sources import raw, staging
from platelake.sources.datasets import load_files, table_path
from platelake.sources.lake import read_lake
from platelake.storage import Location
from platelake.streaming import alerts, ingest, stays, traffic, watchlist
from platelake.streaming.base import await_all, start_foreach_batch, read_parquet_stream
from platelake.streaming.replay import replay
from tests.builders import at, frame, log_file, plate, requests, table
from tests.comparison import assert_rows, rows
from tests.inspection import interrupted

HOUR, DAY = 3_600, 86_400


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Append rows to an input directory, then run a streaming job on all available data."""
    input_dir = str(tmp_path_factory.mktemp("inbox"))

    def run(job, *records, schema=FRAME):
        if records:
            table(spark, schema, records).coalesce(1).write.mode("append").parquet(
                input_dir
            )
        await_all(job(read_parquet_stream(spark, input_dir, schema)))

    return run


def test_raw_ingestion_keeps_versions_and_reports_failures_once(spark, folder, deliver):
    def job(stream):
        return ingest.stream_raw_logs(stream, folder)

    deliver(
        job, log_file("/a/r.json", "1"), log_file("/b/r.json", None), schema=LOG_FILE
    )
    deliver(
        job,
        log_file("/c/r.json", "2", -900 * DAY),
        log_file("/d.txt", "3"),
        schema=LOG_FILE,
    )
    deliver(job, schema=LOG_FILE)

    assert rows(raw.read_raw_zone(spark, folder), "content") == [("1",), ("2",)]
    assert rows(spark.read.parquet(f"{folder}/failures"), "path") == [("/b/r.json",)]


def test_spool_files_are_ingested_with_source_camera(spark, folder):
    Path(folder, "spool/cam-7").mkdir(parents=True)
    for name in ("a.json", "b.json"):
        Path(folder, "spool/cam-7", name).write_text(name)
        await_all(ingest.stream_spool(spark, f"{folder}/spool", f"{folder}/raw"))
    raw_df = raw.read_raw_zone(spark, f"{folder}/raw")
    assert rows(raw_df, "source", "content") == [
        ("cam-7", "a.json"),
        ("cam-7", "b.json"),
    ]


def test_running_stream_records_each_new_file_as_ingested_or_failed(spark, folder):
    spool = Path(folder, "spool")
    raw_zone = f"{folder}/raw"
    spool.mkdir()
    (spool / "broken.json").touch()
    with interrupted(ingest, "stream_raw_logs"):
        ingest.stream_spool(spark, str(spool), raw_zone)
    (spool / "broken.json").unlink()
    queries = ingest.stream_spool(spark, str(spool), raw_zone, interval="1 second")
    try:
        (spool / "_empty.json").touch()
        deadline = time.monotonic() + 90
        while (
            raw.read_raw_zone(spark, raw_zone, True).isEmpty()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        queries[1].stop()
        queries[0].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert rows(raw.read_raw_zone(spark, raw_zone), "content") == [("",)]
    failures_df = spark.read.parquet(f"{raw_zone}/failures")
    assert rows(failures_df, "object_key") == [("recognizer_logs/broken.json",)]


def test_out_of_order_days_are_counted_or_sent_to_side_output(spark, folder, deliver):
    cameras_df = table(spark, CAMERA, [{"source": "cam-1", "site": "mall"}])

    def jobs(stream):
        yield from traffic.stream_traffic_windows(stream, f"{folder}/traffic")
        yield from stays.stream_site_stays(stream, cameras_df, f"{folder}/stays")
        yield from alerts.stream_quality_alerts(stream, f"{folder}/alerts")

    deliver(jobs, frame(0, plate()), frame(3 * DAY, plate()))
    deliver(jobs, frame(4 * DAY, plate()))
    deliver(jobs, frame(60, plate()))

    windows_df = traffic.read_traffic_windows(spark, f"{folder}/traffic")
    assert sum(count for (count,) in rows(windows_df, "frames")) == 4 * 4
    assert (
        rows(stays.read_site_stays(spark, f"{folder}/stays"), "sightings") == [(1,)] * 3
    )
    for job in ("stays", "alerts"):
        assert rows(spark.read.parquet(f"{folder}/{job}/too_late"), "received_at") == [
            (at(65),)
        ]


def test_streaming_staging_matches_batch_staging(spark, folder, odd_dir):
    batch_dir = f"{folder}/batch"
    stream_dir = f"{folder}/streamed"
    source_path = table_path(odd_dir, "log_files")
    staging.stage_logs(
        spark, source_path, f"{batch_dir}/frames", f"{batch_dir}/quarantine"
    )
    logs_df = load_files(spark, odd_dir)
    replay(
        logs_df,
        "modified_at",
        lambda stream: ingest.stream_to_staging(stream, stream_dir),
        2,
    )

    for name, schema in (("frames", staging.STAGED_FRAME), ("quarantine", LOG_FILE)):
        batch_df, stream_df = (
            spark.read.parquet(f"{d}/{name}") for d in (batch_dir, stream_dir)
        )
        assert rows(batch_df, *schema.names) == rows(stream_df, *schema.names)


def test_failure_between_table_writes_causes_no_data_loss_or_duplicates(
    spark, folder, deliver
):
    def job(stream):
        return ingest.stream_to_lake(stream, folder)

    incremental.LakeLoader(folder).merge(table(spark, FRAME, [frame(0, plate("A"))]), 1)
    with interrupted(
        incremental, "write_table", lambda df, root, name: name == "country"
    ):
        deliver(job, frame(0, plate("A"), plate("B")))
    with interrupted(
        Location, "rename", lambda source, target: "/country/" in target.path
    ):
        deliver(job)
    deliver(job)

    for name, table_df in read_lake(spark, folder).items():
        ids = rows(table_df, f"{name}_id")
        assert len(ids) == len(set(ids)) == (2 if TABLES[name].key else 3)


def test_only_late_frames_are_checked_against_existing_keys(
    spark, folder, deliver, monkeypatch
):
    checked_plates = []
    unseen_keys = incremental.unseen_keys

    def unseen_keys_spy(candidates_df, *args):
        checked_plates.extend(text for (text,) in rows(candidates_df, "plateText"))
        return unseen_keys(candidates_df, *args)

    def job(stream):
        return ingest.stream_to_lake(stream, folder)

    monkeypatch.setattr(incremental, "unseen_keys", unseen_keys_spy)
    duplicate_frames = [frame(9, plate("A")), frame(0, plate("B"), timestamp=None)]
    new_frames = [
        frame(9.000001, plate("D")),
        frame(DAY, plate("E")),
        frame(-DAY, plate("F")),
    ]
    deliver(job, *duplicate_frames)
    deliver(job, *duplicate_frames, frame(0, plate("C")), *new_frames * 2)

    assert sorted(checked_plates) == list("AABBCC")
    for table_df in read_lake(spark, folder, ["car", "plate"]).values():
        assert rows(table_df, "plateText") == [(text,) for text in "ABCDEF"]


def test_late_frames_are_materialized_once_per_batch(spark, folder, monkeypatch):
    inputs, unseen_keys = [], incremental.unseen_keys

    def unseen_keys_spy(candidates_df, *args):
        files = sorted(candidates_df.inputFiles())
        inputs.append((files, rows(spark.read.parquet(*files), "plate_text")))
        return unseen_keys(candidates_df, *args)

    monkeypatch.setattr(incremental, "unseen_keys", unseen_keys_spy)
    duplicate_frame = frame(0, plate("A"))
    new_frame = frame(1, plate("B"), plate("C"))
    incremental.LakeLoader(folder, ["car"]).merge(
        table(spark, FRAME, [duplicate_frame]), 1
    )
    incremental.LakeLoader(folder).merge(
        table(spark, FRAME, [duplicate_frame, new_frame]), 2
    )

    first_table_input, second_table_input = inputs
    assert first_table_input == second_table_input
    assert first_table_input[1] == [("A",)]
    for table_df in read_lake(spark, folder, ["car", "plate"]).values():
        assert rows(table_df, "plateText") == [(text,) for text in "ABC"]


def test_batch_is_not_rescanned_for_ids_and_days(spark, folder, deliver, monkeypatch):
    scanned_plates = []
    dataframe_cls = type(spark.range(0))
    collect = dataframe_cls.collect

    def collect_spy(df):
        for file in df.inputFiles():
            columns = pq.ParquetFile(urlparse(file).path).read().to_pydict()
            scanned_plates.extend(columns.get("plate_text", []))
        return collect(df)

    def job(stream):
        return ingest.stream_to_lake(stream, folder)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    deliver(job, frame(0, plate("A")))
    deliver(job, frame(-1, plate("LATE")), frame(1, plate("B")))

    assert scanned_plates == ["LATE"]


def test_ids_and_keys_stay_unique_with_empty_untimed_and_duplicate_frames(
    spark, folder, deliver
):
    def job(stream):
        return ingest.stream_to_lake(stream, folder)

    null_timestamp_frame = frame(0, plate(None), None, timestamp=None, frame_id=None)
    deliver(job, null_timestamp_frame, null_timestamp_frame)
    deliver(job, frame(0), frame(0, plates=None))
    deliver(job, null_timestamp_frame, frame(0, plate()))

    for name, table_df in read_lake(spark, folder).items():
        ids = rows(table_df, f"{name}_id")
        assert len(ids) == len(set(ids)) == (3 if TABLES[name].key else 7)


def test_large_replay_batch_is_split_into_multiple_row_groups(spark):
    row_group_counts = []

    def count_row_groups(batch_df, _load_no):
        for (path,) in batch_df.distinct().collect():
            row_group_counts.append(pq.ParquetFile(urlparse(path).path).num_row_groups)

    def job(df):
        root = work_dir(spark, "progress")
        return [
            start_foreach_batch(
                df.select("_metadata.file_path"), count_row_groups, root, None
            )
        ]

    history_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "timestamp_seconds(id) AS received_at", "sha2(string(id), 256) AS content"
    )
    replay(history_df, "received_at", job, 1)
    assert sum(row_group_counts) >= 3


def test_frame_at_lateness_threshold_is_counted_in_its_windows(spark, folder, deliver):
    def job(stream):
        return traffic.stream_traffic_windows(stream, folder)

    future_frame = frame(DAY + HOUR, source="ahead", received_at=at(DAY))
    deliver(job, frame(0, plate()), future_frame, frame(4_000 * DAY, received_at=at(0)))
    with interrupted(traffic, "save"):
        deliver(job, frame(0, received_at=at(DAY)), frame(0, received_at=at(DAY + 1)))
    deliver(job)

    windows_df = traffic.read_traffic_windows(spark, folder).filter("source = 'cam-1'")
    assert_rows(
        windows_df, [("cam-1", at(-900 * quarter), 2, 1) for quarter in range(4)]
    )
    assert rows(spark.read.parquet(f"{folder}/set_aside"), "received_at") == [
        (at(0),),
        (at(DAY + 1),),
    ]


def test_late_sighting_merges_two_stays_across_restarts(spark, folder, deliver):
    cameras_df = table(
        spark, CAMERA, [{"source": f"cam-{n}", "site": "mall"} for n in (1, 2)]
    )

    def job(stream):
        return stays.stream_site_stays(stream, cameras_df, folder)

    deliver(job, frame(0, plate()), frame(HOUR, plate()))
    assert stays.read_site_stays(spark, folder).count() == 2
    with interrupted(Location, "publish_text"):
        deliver(job, frame(1_800, plate(), source="cam-2", received_at=at(DAY)))
    deliver(job, frame(3 * DAY, plate()))

    merged = ("mall", "AB123CD", at(0), at(HOUR), 3, 2)
    still_open = ("mall", "AB123CD", at(3 * DAY), at(3 * DAY), 1, 1)
    assert_rows(stays.read_site_stays(spark, folder), [merged, still_open])
    assert rows(spark.read.parquet(f"{folder}/finished"), *stays.STAY_SCHEMA.names) == [
        merged
    ]


def test_each_watchlist_match_is_notified_once(spark, folder, deliver):
    requests_df = requests(
        spark, {"table_name": "plate", "filters": {"plateText": "AB123CD"}}
    )
    watchlist_df = watchlist.build_watchlist(requests_df)

    def job(stream):
        return watchlist.stream_watched_plates(stream, watchlist_df, folder)

    deliver(job, frame(-60, plate()), frame(0, plate(), plate("OTHER")))
    with interrupted(Location, "publish_text"):
        deliver(
            job,
            *[
                frame(seconds, plate(), received_at=at(90 * DAY))
                for seconds in (-60, 0)
            ],
        )
    deliver(job)

    actual_df = watchlist.read_notifications(spark, folder).select(
        "event_time", "first_received"
    )
    assert rows(actual_df) == [(at(-60), at(90 * DAY)), (at(0), at(5))]


def test_quality_alert_state_persists_across_batches(spark, folder, deliver):
    def job(stream):
        return alerts.stream_quality_alerts(stream, folder)

    def make_frame(hour, confidence):
        return frame(0, plate(confidence=confidence), received_at=at(hour * HOUR))

    def make_alert(end_hour, count, recovery_hour):
        recovered_at = recovery_hour and at(recovery_hour * HOUR)
        return "cam-1", at(0), at(2 * HOUR), at(end_hour * HOUR), count, recovered_at

    deliver(job, make_frame(0, 10.0), make_frame(1, None), make_frame(2, 74.9))
    assert_rows(alerts.read_quality_alerts(spark, folder), [make_alert(2, 3, None)])
    with interrupted(Location, "publish_text"):
        deliver(job, make_frame(3, 10.0), make_frame(4, 10.0))
    deliver(job, frame(0, received_at=at(4 * HOUR)))
    assert_rows(alerts.read_quality_alerts(spark, folder), [make_alert(4, 5, None)])

    deliver(job, make_frame(4, 75.0))
    deliver(job, make_frame(4, 10.0), make_frame(5, 10.0), make_frame(6, 10.0))
    assert_rows(alerts.read_quality_alerts(spark, folder), [make_alert(3, 4, 4)])
