from bisect import bisect_left, bisect_right
from datetime import date
from pathlib import Path

import pytest

from platelake.analytics import accuracy, queries, rollup, sketches, traffic
from platelake.schemas import PLATE_REVIEW
from platelake.sources.staging import write_by_day
from platelake.statements import with_shared_ctes
from tests.builders import frame, frames, plate, table
from tests.comparison import assert_rows, connect, rows
from tests.inspection import list_data_files

DAY = 86_400


@pytest.fixture(params=["odd_dir", "large_data_dir"])
def dataset(request):
    return request.getfixturevalue(request.param)


def run_reference_query(dataset, query):
    return connect(dataset).sql(with_shared_ctes(query)).fetchall()


def test_refresh_dashboard_overwrites_only_affected_periods_and_frequencies(
    spark, folder
):
    rollup.refresh_dashboard(
        frames(spark, frame(0, plate()), frame(7 * DAY, plate())), folder
    )
    daily_files = list_data_files(f"{folder}/day")
    corrected_df = frames(spark, frame(DAY, plate(color="red"), plate(color="red")))

    rollup.refresh_dashboard(corrected_df, folder, ["week"])

    weekly_df = rollup.read_dashboard(spark, folder, ["week"]).filter(
        "dimension = 'color'"
    )
    assert rows(weekly_df, "period_start", "label", "detections", "frames") == [
        (date(2024, 12, 2), "red", 2, 1),
        (date(2024, 12, 9), "blue", 1, 1),
    ]
    assert list_data_files(f"{folder}/day") == daily_files
    with pytest.raises(ValueError, match="unknown period"):
        rollup.refresh_dashboard(corrected_df, folder, ["fortnight"])


def test_approx_distinct_plates_are_within_five_percent(spark, dataset):
    expected = run_reference_query(
        dataset,
        """SELECT site, period, date_trunc(period, event_time)::DATE, count(*),
                  count(DISTINCT plate_text)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM sightings)
           LEFT JOIN cameras USING (source) GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row[4] for row in rows(queries.approx_distinct_plates(spark, dataset))
    }
    assert estimates.keys() == {row[:4] for row in expected}
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4]) for row in expected
    )


def test_approx_quantile_rank_error_is_within_one_percent(spark, dataset):
    confidences_by_source = dict(
        run_reference_query(
            dataset,
            """SELECT source, list(plate_confidence ORDER BY plate_confidence) FROM detections
               WHERE plate_confidence BETWEEN 0 AND 100 GROUP BY source""",
        )
    )
    actual = rows(queries.approx_confidence_quantiles(spark, dataset))
    assert len(actual) == 7 * len(confidences_by_source)
    for source, percent, count, confidence in actual:
        values = confidences_by_source[source]
        assert count == len(values) and confidence in values
        assert bisect_left(values, confidence) <= (percent + 1) / 100 * count + 1
        assert bisect_right(values, confidence) >= (percent - 1) / 100 * count - 1


def test_frequent_plates_includes_heavy_hitters_and_excludes_rare_plates(
    spark, dataset
):
    exact_counts = run_reference_query(
        dataset,
        """SELECT source, plate_text, sum(count(*)) OVER (PARTITION BY source), count(*)
           FROM sightings GROUP BY source, plate_text""",
    )
    estimates = {
        row[:3]: row[3] for row in rows(queries.frequent_plates(spark, dataset))
    }
    assert estimates.keys() <= {row[:3] for row in exact_counts}
    for source, text, total, count in exact_counts:
        estimate = estimates.get((source, text, total))
        if estimate is None:
            assert count < 0.02 * total
        else:
            assert count >= 0.01 * total and abs(estimate - count) <= 0.01 * total


def test_frequent_plates_finds_plate_at_threshold_in_high_cardinality_data(spark):
    frames_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "'cam-1' AS source",
        "'2024-12-02 08:00:00' AS timestamp",
        "array(named_struct('text', if(id % 50 = 0, 'PARKED', string(id)))) AS plates",
    )
    [(_, text, total, estimate)] = rows(sketches.frequent_plates(frames_df))
    assert (text, total) == ("PARKED", 200_000) and abs(estimate - 4_000) <= 800


def test_refresh_days_reads_and_overwrites_only_affected_periods(spark, folder):
    staging = f"{folder}/staging"
    dashboard = f"{folder}/board"
    tuesday = date(2024, 12, 3)
    initial_df = frames(spark, *[frame(day * DAY, plate()) for day in (0, 1, 7)])
    rollup.refresh_dashboard(initial_df, dashboard, ["day", "week"])
    unaffected_files = {
        name for name in list_data_files(dashboard) if "2024-12-09" in name
    }
    write_by_day(frames(spark, frame(0, *[plate()] * 3), frame(7 * DAY)), staging)
    # Deliberately corrupt this partition: the refresh must not read it.
    Path(staging, "event_date=2024-12-09/part-0.parquet").write_text("damaged")

    for _ in range(2):
        rollup.refresh_days(
            spark, staging, dashboard, tuesday, tuesday, ["day", "week"]
        )

    colors_df = rollup.read_dashboard(spark, dashboard, ["day", "week"]).filter(
        "dimension = 'color'"
    )
    assert rows(colors_df, "period", "period_start", "detections") == [
        ("day", date(2024, 12, 2), 1),
        ("day", date(2024, 12, 9), 1),
        ("week", date(2024, 12, 2), 3),
        ("week", date(2024, 12, 9), 1),
    ]
    assert unaffected_files < list_data_files(dashboard)
    with pytest.raises(ValueError, match="one folder per"):
        rollup.refresh_days(spark, f"{folder}/mistyped", dashboard, tuesday, tuesday)


def reviews(spark, *samples):
    records = [
        {"source": "cam-1", "plate": read, "true_text": label}
        for read, label in samples
    ]
    return table(spark, PLATE_REVIEW, records)


def test_character_confusions_aligns_misreads_of_any_length(spark):
    reads = ["AB12", "A812", "812", "AB1x2", None]
    result_df = accuracy.character_confusions(
        reviews(spark, *[(plate(r), "AB12") for r in reads])
    )
    assert rows(result_df.drop("rate")) == [
        ("", "x", 1, 1),
        ("1", "", 1, 5),
        ("2", "", 1, 5),
        ("A", "", 2, 5),
        ("B", "", 1, 5),
        ("B", "8", 2, 5),
    ]


def test_accuracy_weights_high_and_low_confidence_reads_by_detection_count(spark):
    frames_df = frames(
        spark, frame(0, *[plate()] * 9, None), frame(0, plate(), source="unchecked")
    )
    reviews_df = reviews(
        spark, (plate("A"), "A"), (plate("A", 50.0), "A"), (plate(None, None), "AB")
    )
    assert_rows(
        accuracy.recognition_accuracy(frames_df, reviews_df),
        [("cam-1", 10, 3, 2, 2, 0.95), ("unchecked", 1, 0, 0, 0, None)],
    )


def test_lane_speeds_includes_and_reports_implausible_values(spark):
    plates = [
        {"lane": 1, "car": {"speed": speed}}
        for speed in (50.04, 60.0, 70.0, 900.0, None)
    ]
    schema = (
        "source string, plates array<struct<lane: int, car: struct<speed: double>>>"
    )
    result_df = traffic.lane_speeds(table(spark, schema, [("cam-1", plates)]))
    assert rows(result_df) == [("cam-1", 1, 4, 60.0, 900.0, 900.0, 1)]
