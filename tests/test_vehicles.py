import itertools
import random
import re
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import col

from platelake.schemas import CAMERA
from platelake.sources.datasets import load_reviews
from platelake.vehicles import identities, queries, tracks
from platelake.vehicles.identities import resolve_vehicle_identities
from platelake.vehicles.tracks import track_vehicles
from platelake.vehicles.variants import plate_variant_clusters
from tests.builders import at, frame, frames, plate, table
from tests.comparison import assert_rows, rows
from tests.inspection import get_physical_plan

HOUR = 3_600


def test_plate_variants_cluster_transitively_across_cameras_and_time_buckets(spark):
    records = [
        frame(59, plate("AB123CD"), plate("AB123CD")),
        frame(61, plate("AB128CD")),
        frame(HOUR, plate("AB128CD"), plate("B128CD"), source="cam-2"),
        frame(HOUR + 2.000001, plate("B128C"), source="cam-2"),
        frame(HOUR, plate("AB128CO")),
    ]
    assert_rows(
        plate_variant_clusters(frames(spark, *records)),
        [
            ("AB123CD", 2, "AB123CD", 3),
            ("AB128CD", 2, "AB123CD", 3),
            ("B128CD", 1, "AB123CD", 3),
            ("B128C", 1, "B128C", 1),
            ("AB128CO", 1, "AB128CO", 1),
        ],
    )


def are_linked(obs_a, obs_b):
    (t1, *a), (t2, *b) = obs_a, obs_b
    width, height = (max(0, min(a[i + 2], b[i + 2]) - max(a[i], b[i])) for i in (0, 1))
    area_sum = sum((box[2] - box[0]) * (box[3] - box[1]) for box in (a, b))
    return abs(t1 - t2) <= 1 and 3 * width * height >= area_sum


def brute_force_tracks(observations):
    track_by_obs = {observation: {observation} for observation in observations}
    for obs_a, obs_b in itertools.combinations(observations, 2):
        if are_linked(obs_a, obs_b) and track_by_obs[obs_a] is not track_by_obs[obs_b]:
            merged = track_by_obs[obs_a] | track_by_obs[obs_b]
            track_by_obs.update(dict.fromkeys(merged, merged))
    return {(min(track), max(track)[0], len(track)) for track in track_by_obs.values()}


@pytest.mark.parametrize(
    "unit, crowded_cells, comparisons",
    [(1, 500, 1_024), (1 / 1024, 500, 1_024), (1, 15, 2)],
)
def test_tracks_match_brute_force(spark, monkeypatch, unit, crowded_cells, comparisons):
    monkeypatch.setattr("platelake.vehicles.tracks._MAX_COMPARISONS", comparisons)
    monkeypatch.setattr("platelake.vehicles.tracks._CROWDED_CELLS", crowded_cells)
    rng, observations = random.Random(4), set()
    for _ in range(450):
        second, left, top = (
            rng.randrange(150),
            rng.randrange(-90, 90),
            rng.choice([0, 8, 250]),
        )
        width, height = rng.choice([64, 70, 100, 127, 128, 140]), rng.choice(
            [60, 64, 100]
        )
        for _ in range(rng.choice([1, 2, 5])):
            x, time = left + rng.randrange(8), second + rng.randrange(4) / 4
            observations.add(
                (time, *[v * unit for v in (x, top, x + width, top + height)])
            )
    frames_df = frames(
        spark, *[frame(time, plate(car_box=box)) for time, *box in observations]
    )
    expected = [
        ("cam-1", at(first[0]), *map(float, first[1:]), at(end), count)
        for first, end, count in brute_force_tracks(observations)
    ]
    assert_rows(track_vehicles(frames_df), expected)


def test_cells_in_sparse_periods_are_shuffled_once(spark):
    frames_df = frames(spark, *[frame(second, plate()) for second in range(10)])
    with mock.patch.object(tracks, "_tried", wraps=tracks._tried) as spy:
        assert rows(track_vehicles(frames_df), "observations") == [(10,)]
    (pairs_df,) = spy.call_args.args
    assert len(pairs_df.collect()) == 9
    assert re.search(
        r"ReusedExchange .*\nOutput .*_at_home", get_physical_plan(pairs_df)
    )


def test_parked_vehicle_avoids_pairwise_comparison(spark):
    # Comparing all 200,000 observations in this four-second span would produce billions of pairs.
    frames_df = spark.range(200_000).selectExpr(
        "'cam-1' AS source",
        "timestamp_micros(id * 20) AS event_time",
        "array(named_struct('car', named_struct('warpedBox',"
        " array(1580 + rand(1) * 20, 700, 0, 0, 1870 + rand(2) * 9, 980 + rand(3) * 30)))) plates",
    )
    assert rows(track_vehicles(frames_df), "observations") == [(200_000,)]


@pytest.mark.parametrize("bridged", [False, True])
def test_adjacent_dense_cells_avoid_pairwise_comparison(spark, bridged):
    # Two dense clusters with one timestamp and box overlap just below the threshold: 10**10 pairs.
    x_expr = f"if(id = 77 AND {bridged}, 70, id % 2 * 72 + rand(1) * 4)"
    frames_df = (
        spark.range(200_000)
        .selectExpr(f"{x_expr} AS x", "rand(2) * 7 AS y")
        .selectExpr(
            "'cam-1' AS source",
            "timestamp_seconds(0) AS event_time",
            "array(named_struct('car', named_struct('warpedBox',"
            " array(x, y, 0, 0, x + 200, y + 200)))) AS plates",
        )
    )
    expected = [(200_000,)] if bridged else [(100_000,)] * 2
    assert rows(track_vehicles(frames_df), "observations") == expected


def test_resolves_chained_misreads_similar_plates_and_copies_with_same_appearance(
    spark,
):
    cameras_df = table(
        spark, CAMERA, [("cam-1", "a", 0.0, 0.0), ("cam-2", "b", 90.0, 0.0)]
    )
    red_van = {"color": "red", "body_style": "van", "make": "oshiven"}
    reads = [plate("AB123CD")] * 9 + [plate("AB128CD")] * 3 + [plate("AB128CO")]
    reads += (
        [plate("KL555MA", **red_van)] * 5 + [plate("KL555MB")] * 3 + [plate("KL555M8")]
    )
    records = [frame(hour * HOUR, read) for hour, read in enumerate(reads)]
    records += [
        frame(-hour * HOUR, plate("ZZ999ZZ"), source=source)
        for hour in range(1, 11)
        for source in ("cam-1", "cam-2")
    ]
    resolved_df = resolve_vehicle_identities(frames(spark, *records), cameras_df)
    assert rows(
        resolved_df.select("plate_text", "resolved_plate", "copied_plate").distinct()
    ) == [
        ("AB123CD", "AB123CD", False),
        ("AB128CD", "AB123CD", False),
        ("AB128CO", "AB123CD", False),
        ("KL555M8", "KL555MB", False),
        ("KL555MA", "KL555MA", False),
        ("KL555MB", "KL555MB", False),
        ("ZZ999ZZ", "ZZ999ZZ", True),
    ]


def test_merges_misread_and_unread_plates_and_splits_copied_plates(spark):
    cameras_df = table(
        spark, CAMERA, [("cam-1", "a", 0.0, 0.0), ("cam-2", "b", 90.0, 0.0)]
    )
    red_van = {"color": "red", "body_style": "van", "make": "oshiven"}
    distant_box = (900, 500, 1100, 620)
    vehicles = [
        [
            frame(0, plate("AB123CD")),
            frame(0.5, plate("ab-123-cd")),
            frame(1, plate("AB128CO", confidence=60.0)),
            frame(1.5, plate(None)),
            frame(5 * HOUR, plate("AB123CD", color="green"), source="cam-2"),
            frame(9 * HOUR, plate("AB123CD", **red_van)),
            frame(12 * HOUR, plate("A8123CD")),
            frame(0, plate("AB123CD"), timestamp="unsynced"),
        ],
        [frame(20 * HOUR, plate("AB123CE", **red_van))],
        [
            frame(0, plate("", car_box=distant_box)),
            frame(1, plate(None, car_box=distant_box)),
        ],
        [frame(0, None)],
        [frame(hours * HOUR + 99, plate("ZZ999ZZ")) for hours in (1, 2, 3)],
        [
            frame(h * HOUR + 120, plate("ZZ999ZZ", **red_van), source="cam-2")
            for h in (1, 7)
        ],
    ]
    records = [
        {**row, "frame_id": i}
        for i, sightings in enumerate(vehicles)
        for row in sightings
    ]

    resolved_df = resolve_vehicle_identities(frames(spark, *records), cameras_df)

    rows_by_vehicle = defaultdict(list)
    columns = ["frame_id", "resolved_plate", "copied_plate"]
    for vehicle_id, *row in rows(resolved_df, "vehicle_id", *columns):
        rows_by_vehicle[vehicle_id].append(tuple(row))
    expected_plates = ["AB123CD", "AB123CE", None, None, "ZZ999ZZ", "ZZ999ZZ"]
    assert sorted(rows_by_vehicle.values()) == [
        [(i, text, text == "ZZ999ZZ")] * len(vehicles[i])
        for i, text in enumerate(expected_plates)
    ]


def test_only_tracks_with_unread_or_conflicting_plates_are_ambiguous(spark):
    plates_by_track = [
        ("AB123CD", "ab-123-cd"),
        ("KL555MA", "KL555MB"),
        ("ZZ999ZZ", None),
        (None, ""),
    ]
    records = [
        frame(hour * HOUR + second, plate(text))
        for hour, track in enumerate(plates_by_track)
        for second, text in enumerate(track)
    ]
    ambiguous_df = identities._find_ambiguous_cells(frames(spark, *records))
    expected = [("KL555MB", False), ("ZZ999ZZ", False), (None, True)]
    assert_rows(ambiguous_df.select("leader", "leaves_unread"), expected * 2)


def test_resolved_plates_have_fewer_errors_than_raw_reads_on_reviewed_data(
    spark, data_dir
):
    reviews_df = load_reviews(spark, data_dir).filter("true_text IS NOT NULL")
    resolved_df = queries.resolve_vehicle_identities(spark, data_dir)
    join_keys = ["source", "frame_id", "timestamp", "plate_text"]
    eval_df = resolved_df.join(
        reviews_df.withColumn("plate_text", col("plate.text")), join_keys
    )
    raw_errors, resolved_errors = eval_df.selectExpr(
        "count_if(plate_text != true_text)",
        "count_if(NOT resolved_plate <=> true_text)",
    ).first()
    assert resolved_errors < raw_errors / 2
