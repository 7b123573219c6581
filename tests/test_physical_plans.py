"""Check that physical plans prune unused columns and run entirely in the JVM."""

import pytest

from platelake.plans.tables import color_table
from platelake.registry import dataset_queries
from platelake.sources.datasets import load_frames
from tests.inspection import get_physical_plan, get_scanned_columns

QUERIES = dataset_queries()
SIGHTING_FIELDS = {"source", "timestamp", "plates", "text"}
MODEL_FIELDS = {"car", "makeModelYear", "make", "model"}


@pytest.mark.parametrize(
    "name, needed",
    [
        ("frequent_plates", SIGHTING_FIELDS),
        ("hourly_traffic", SIGHTING_FIELDS | {"site"}),
        ("implausible_travel", SIGHTING_FIELDS | {"x_km", "y_km"}),
        ("vehicle_visits", SIGHTING_FIELDS | {"confidences"}),
        ("detection_id", SIGHTING_FIELDS | {"frame_id"}),
        ("arrival_delays", {"source", "timestamp", "received_at"}),
        ("surge_days", {"source", "received_at", "site"}),
        ("confidence_drift", {"source", "timestamp", "plates", "confidences"}),
        ("box_geometry", {"source", "plates", "warpedBox", "car"}),
        (
            "top_make_models",
            SIGHTING_FIELDS - {"source"} | {"country", "code"} | MODEL_FIELDS,
        ),
        ("country_mix", {"source", "timestamp", "plates", "country", "code", "site"}),
        ("row_counts", set()),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, name, needed):
    df = QUERIES[name](spark, data_dir)
    assert get_scanned_columns(df) == needed
    assert not any(
        node in get_physical_plan(df)
        for node in ("Python", "CartesianProduct", "NestedLoop")
    )


def test_color_table_prunes_other_candidate_arrays(spark, data_dir):
    scanned = get_scanned_columns(color_table(load_frames(spark, data_dir)))
    assert scanned == {
        "frame_id",
        "timestamp",
        "plates",
        "car",
        "color",
        "name",
        "confidence",
    }


@pytest.mark.parametrize(
    "name, costly",
    [
        ("raw_log_views", "from_json("),
        ("lookup_usage", "from_json("),
        ("vehicle_visits", "try_cast("),
    ],
)
def test_json_and_timestamps_are_parsed_once(
    spark, data_dir, monkeypatch, name, costly
):
    monkeypatch.setattr("platelake.serving.requests.materialize", lambda df: df)
    assert get_physical_plan(QUERIES[name](spark, data_dir)).count(costly) == 1


@pytest.mark.parametrize(
    "name", ["arrival_delays", "confidence_drift", "implausible_travel"]
)
def test_plan_branches_reuse_exchange(spark, data_dir, name):
    df = QUERIES[name](spark, data_dir)
    df.collect()
    assert "ReusedExchange" in get_physical_plan(df)
