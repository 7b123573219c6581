from datetime import date

import pyarrow.parquet as pq
import pytest

from platelake.dictionary import TABLES
from platelake.plans.tables import derive_table
from platelake.quality import integrity, queries, validation
from platelake.quality.frames import clock_faults, log_value_check
from platelake.quality.schema import schema_report
from platelake.sources.lake import write_lake
from tests.builders import at, files, frame, frames, lake, plate, table
from tests.comparison import assert_rows, rows

DAY = 86_400


@pytest.fixture
def sound_lake(spark):
    df = frames(
        spark, frame(0, plate(), plate("OTHER", body_style=None)), frame(DAY, plate())
    )
    return {name: derive_table(df, definition) for name, definition in TABLES.items()}


def test_valid_lake_has_orphans_only_from_null_join_keys(sound_lake):
    report_df = integrity.integrity_check(sound_lake)
    assert rows(report_df, "relation", "plain_orphans", "null_safe_orphans") == [
        ("car_body_style", 1, 0),
        ("car_color", 0, 0),
        ("car_make", 0, 0),
        ("plate_country", 0, 0),
    ]
    assert integrity.reconcile_lake_tables(sound_lake).isEmpty()
    assert integrity.duplicate_key_check(sound_lake).isEmpty()


def test_validation_reports_empty_tables_and_missing_tables_or_columns(
    spark, folder, sound_lake
):
    invalid_lake = {**sound_lake, "bodyStyle": lake(spark)["bodyStyle"]}
    invalid_lake["color"] = invalid_lake["color"].drop("Name")
    del invalid_lake["plate"]
    write_lake(spark, invalid_lake, folder)
    assert_rows(
        validation.validate_lake(spark, folder).filter("NOT passed").drop("passed"),
        [
            ("body_style_orphans", "car", 3),
            ("columns", "bodyStyle", 0),
            ("columns", "color", 4),
            ("columns", "plate", 0),
            ("has_rows", "bodyStyle", 0),
            ("has_rows", "plate", 0),
        ],
    )


def test_daily_quality_rerun_overwrites_results_and_alerts_for_date(
    spark, folder, sound_lake
):
    def read_alerts():
        return rows(
            spark.read.parquet(f"{folder}/alerts"),
            "event_date",
            "table_name",
            "problems",
        )

    monday = date(2024, 12, 2)
    tuesday = date(2024, 12, 3)
    validation.record_daily_quality(
        {**sound_lake, "color": lake(spark)["color"]}, folder
    )
    assert read_alerts()[:2] == [
        (monday, "car", "2 orphans"),
        (monday, "color", "no rows"),
    ]

    results_df = validation.record_daily_quality(sound_lake, folder, days=[monday])
    assert results_df.count() == 12
    assert read_alerts() == [
        (tuesday, "car", "1 orphans"),
        (tuesday, "color", "no rows"),
    ]


def test_schema_report_lists_leaf_fields_depth_first(spark):
    nested_df = table(
        spark, "Id long, a array<struct<b: array<double>, c: struct<d: int>>>", []
    )
    assert_rows(
        schema_report({"t": nested_df}),
        [
            ("t", "Id", "bigint", 1),
            ("t", "a[].b[]", "double", 2),
            ("t", "a[].c.d", "int", 3),
        ],
    )


def test_schema_report_matches_parquet_schemas(spark, data_dir):
    types = {
        "INT32": "int",
        "INT64": "bigint",
        "DOUBLE": "double",
        "BYTE_ARRAY": "string",
    }
    names = [
        "frame_logs",
        "frame_logs_v2",
        *[spec.export_name for spec in TABLES.values()],
    ]
    expected = [
        (
            name,
            leaf.path.replace(".list.element", "[]"),
            (
                "timestamp"
                if leaf.logical_type.type == "TIMESTAMP"
                else types[leaf.physical_type]
            ),
            position,
        )
        for name in names
        for position, leaf in enumerate(
            pq.ParquetFile(f"{data_dir}/{name}.parquet").schema, 1
        )
    ]
    assert_rows(queries.schema_report(spark, data_dir), expected)


def test_dictionary_check_reports_schema_mismatches(spark, odd_dir):
    assert_rows(
        queries.dictionary_check(spark, odd_dir).filter("status != 'ok'"),
        [
            *[(name, "frame_id", "int", "bigint", "wrong_type") for name in TABLES],
            ("plate", "plate_id", "bigint", None, "missing"),
            ("plate", "platewarpedbox_id", None, "bigint", "unexpected"),
        ],
    )


@pytest.mark.parametrize("dataset", ["odd_dir", "empty_dir", "data_dir"])
def test_column_profile_matches_python_reference(spark, request, dataset):
    location = request.getfixturevalue(dataset)
    expected = []
    for name in (definition.export_name for definition in TABLES.values()):
        for column, values in (
            pq.read_table(f"{location}/{name}.parquet").to_pydict().items()
        ):
            numbers = [value for value in values if isinstance(value, float)]
            lengths = [len(value) for value in values if isinstance(value, str)]
            counts = len(values), values.count(None), len(set(values) - {None})
            min_max = min(numbers, default=None), max(numbers, default=None)
            expected.append(
                (name, column, *counts, *min_max, max(lengths, default=None))
            )
    assert_rows(queries.lake_column_profile(spark, location), expected)


def test_invalid_frames_are_written_with_violated_rules(spark, folder):
    logs = [
        frame(0, plate()),
        frame(0, None, frame_id=1),
        frame(0, plate(confidence=101.0)),
    ]
    log_value_check(frames(spark, *logs), folder)
    invalid_df = spark.read.parquet(folder)
    assert rows(invalid_df, "frame_id", "broken_rules") == [
        (1, ["no_text", "short_box"]),
        (7, ["bad_confidence"]),
    ]
    assert rows(invalid_df.drop("broken_rules")) == rows(frames(spark, *logs[1:]))


def test_clock_fault_interval_ends_when_gap_exceeds_one_day(spark):
    ahead = [
        frame(400 * DAY, received_at=at(seconds)) for seconds in (0, DAY, 2 * DAY + 1)
    ]
    others = [frame(-31 * DAY, received_at=at(0)), frame(3_600, received_at=at(0))]
    assert_rows(
        clock_faults(frames(spark, *ahead, *others)).drop("source", "latest_logged"),
        [
            ("ahead", at(0), at(DAY), 2, at(400 * DAY)),
            ("ahead", at(2 * DAY + 1), at(2 * DAY + 1), 1, at(400 * DAY)),
            ("behind", at(0), at(0), 1, at(-31 * DAY)),
        ],
    )


def test_daily_id_counts_are_exact_for_boundary_values(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 127, 2**33, 2**63 - 1]
    cars = [
        {"car_id": car_id, "createDateTime": at(0)} for car_id in [*ids, *ids, None]
    ]
    counts_df = validation.daily_id_counts(lake(spark, car=[*cars, {"car_id": None}]))
    assert_rows(counts_df, [("car", at(0).date(), 27, 13), ("car", None, 1, 0)])
