import json
from pathlib import Path

import pytest

from platelake.cli import build_parser, run
from platelake.sources.lake import read_table
from tests.builders import frame, frames, log_file, plate
from tests.comparison import rows


@pytest.fixture
def platelake(spark):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return run(spark, build_parser().parse_args([command, *flags]))

    return run_command


@pytest.fixture
def spool(folder):
    path = Path(folder, "spool/cam-1/a.json")
    path.parent.mkdir(parents=True)
    path.write_text(
        log_file("", frame(0, plate("AB123CD"), plate("ZZ999ZZ")))["content"]
    )
    return f"{folder}/spool"


def test_batch_pipeline_from_ingestion_to_lookup(platelake, folder, spool, capsys):
    raw_zone = f"{folder}/raw"
    staging = f"{folder}/staging"
    lake = f"{folder}/lake"
    assert platelake("validate", lake=lake) == 1

    platelake("land", spool=spool, raw_zone=raw_zone)
    platelake("stage", raw_zone=raw_zone, staging=staging, quarantine=f"{folder}/bad")
    platelake("build-lake", staging=staging, lake=lake)
    assert platelake("validate", lake=lake) == 0

    capsys.readouterr()
    platelake(
        "lookup", lake=lake, table="plate", filters=json.dumps({"platetext": "ZZ999ZZ"})
    )
    stdout = capsys.readouterr().out
    assert '"plateText":"ZZ999ZZ"' in stdout and "AB123CD" not in stdout


def test_streaming_pipeline_end_to_end(spark, platelake, folder, spool):
    platelake("stream-land", spool=spool, raw_zone=f"{folder}/raw")
    platelake(
        "stream-stage", raw_zone=f"{folder}/raw", staging_zone=f"{folder}/staging"
    )
    platelake("stream-lake", staging=f"{folder}/staging/frames", lake=f"{folder}/lake")
    cars_df = read_table(spark, f"{folder}/lake", "car")
    assert rows(cars_df, "plateText") == [("AB123CD",), ("ZZ999ZZ",)]


def test_maintenance_commands(spark, platelake, folder):
    staging = f"{folder}/staging"
    lake = f"{folder}/lake"
    compacted = f"{folder}/compacted"
    frames(spark, frame(0, plate())).write.parquet(staging)

    platelake("merge-load", staging=staging, lake=lake, load_no=1)
    platelake("replace-days", staging=staging, lake=lake, table="color")
    platelake("compact", lake=lake, destination=compacted)
    checks = f"{folder}/checks"
    assert (
        platelake("check-days", lake=compacted, destination=checks, days="2024-12-02")
        == 0
    )
    assert spark.read.parquet(f"{checks}/results").count() == 6

    archive = f"{folder}/archive"
    restored = f"{folder}/restored"
    zones = {"staging": staging, "active": f"{folder}/active", "archive": archive}
    platelake("archive-aged", as_of="2025-01-13", **zones)
    date_range = {"first_day": "2024-12-01", "last_day": "2024-12-03"}
    platelake("restore", archive=archive, destination=restored, **date_range)
    platelake(
        "refresh-dashboard",
        staging=restored,
        dashboard=f"{folder}/board",
        periods="month",
    )
    assert spark.read.parquet(f"{folder}/board/month").count() == 4


def test_named_query_writes_report(spark, platelake, folder, odd_dir):
    platelake("query", name="row_counts", data_dir=odd_dir, report=f"{folder}/report")
    assert spark.read.parquet(f"{folder}/report").count() == 6
    with pytest.raises(ValueError, match="unknown query"):
        platelake("query", name="nothing", data_dir=odd_dir)
