import itertools
import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql.functions import col, expr

from platelake.models import queries
from platelake.models.body_style import predict_body_style
from platelake.models.calibration import calibrate_confidence
from platelake.models.camera_clusters import cluster_cameras, daily_profiles
from platelake.models.forecast import forecast_traffic
from platelake.models.misreads import misread_model
from platelake.models.queries import TEST_FROM
from platelake.operators.detections import detections
from platelake.schemas import PLATE_REVIEW
from platelake.sources.datasets import load_cameras, load_frames, load_reviews
from tests.builders import START, frame, frames, plate, table
from tests.comparison import assert_rows, rows
from tests.inspection import settings

HOUR = 3_600
IS_TEST_ROW = "reviewed_at >= TIMESTAMP '2025-01-01 00:00:00Z'"


def test_misread_model_auc_on_held_out_reviews(spark, folder, data_dir, large_data_dir):
    reviews_df = load_reviews(spark, large_data_dir)
    frames_df = load_frames(spark, data_dir)
    scored_df = misread_model(reviews_df, frames_df, folder, TEST_FROM)

    held_out = rows(scored_df.where("split = 'test'"), "misread", "probability")
    pos, neg = (
        np.array([p for y, p in held_out if y == label]) for label in (True, False)
    )
    auc = (np.sign(pos[:, None] - neg).mean() + 1) / 2
    assert auc >= 0.85
    reported = dict(rows(spark.read.parquet(f"{folder}/quality"), "split", "roc_area"))
    assert reported["test"] == pytest.approx(auc)
    valid_scores_df = spark.read.parquet(f"{folder}/scores").where(
        "probability BETWEEN 0 AND 1"
    )
    assert valid_scores_df.count() == detections(frames_df).count()


def test_misread_scores_ignore_test_labels_and_partitioning(spark, folder, odd_dir):
    reviews_df = load_reviews(spark, odd_dir).where("true_text IS NOT NULL")
    relabelled_df = reviews_df.withColumn(
        "true_text", expr(f"if({IS_TEST_ROW}, 'X', true_text)")
    )
    baseline, actual = (
        rows(
            misread_model(df, frames(spark), folder, TEST_FROM),
            "review_id",
            "probability",
        )
        for df in (reviews_df, relabelled_df.repartition(3))
    )
    assert baseline == actual


def test_body_style_accuracy_on_held_out_reviews(
    spark, folder, data_dir, large_data_dir
):
    reviews_df = load_reviews(spark, large_data_dir)
    frames_df = load_frames(spark, data_dir)
    predictions_df = predict_body_style(reviews_df, frames_df, folder, TEST_FROM)

    held_out = rows(
        predictions_df.where("split = 'test'"), "true_body_style", "predicted"
    )
    accuracy = np.mean([label == prediction for label, prediction in held_out])
    assert accuracy >= 0.7
    reported = dict(rows(spark.read.parquet(f"{folder}/quality"), "split", "accuracy"))
    assert reported["test"] == pytest.approx(accuracy)
    unlabelled_df = detections(frames_df, "has_car", "body_style").where(
        "has_car AND body_style IS NULL"
    )
    assert spark.read.parquet(f"{folder}/predictions").count() == unlabelled_df.count()


def test_body_style_predictions_ignore_test_and_recognizer_labels(
    spark, folder, odd_dir
):
    reviews_df = load_reviews(spark, odd_dir).where("true_body_style IS NOT NULL")
    relabelled_df = reviews_df.withColumns(
        {
            "true_body_style": expr(f"if({IS_TEST_ROW}, 'tank', true_body_style)"),
            "plate": col("plate").withField("car.bodyStyle", col("plate.car.color")),
        }
    )
    baseline, actual = (
        rows(
            predict_body_style(df, frames(spark), folder, TEST_FROM).drop(
                "true_body_style"
            )
        )
        for df in (reviews_df, relabelled_df.repartition(3))
    )
    assert baseline == actual
    assert all(predicted not in (None, "tank") for *_, predicted in actual)


@pytest.mark.parametrize("query", [queries.misread_model, queries.predict_body_style])
def test_models_return_empty_result_without_reviews(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_calibration_matches_isotonic_max_min_formula(spark, folder):
    rng = random.Random(5)
    reads = [(c, rng.random() * 100 < c) for c in rng.choices(range(0, 101, 2), k=400)]
    valid = [
        (float(c), "OK" if ok else rng.choice(["NO", None]), "OK") for c, ok in reads
    ]
    invalid = [(100.5, "OK", "OK"), (None, "OK", "OK"), (50.0, "OK", None)]
    reviews = [
        {"plate": plate(text, c), "true_text": label}
        for c, text, label in valid + invalid
    ]

    values = sorted({c for c, _ in reads})
    totals = [sum(c == value for c, _ in reads) for value in values]
    correct = [sum(c == value and ok for c, ok in reads) for value in values]

    def fit(idx):
        ends = range(idx + 1, len(values) + 1)
        return max(
            min(sum(correct[a:b]) / sum(totals[a:b]) for b in ends)
            for a in range(idx + 1)
        )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mapping_df = calibrate_confidence(table(spark, PLATE_REVIEW, reviews), folder)
    assert_rows(
        mapping_df,
        [(float(v), totals[i], correct[i], fit(i)) for i, v in enumerate(values)],
    )
    assert IsotonicRegressionModel.load(f"{folder}/model").predict(
        0.0
    ) == pytest.approx(fit(0))


def spread(profiles, labels):
    clusters = [profiles[np.array(labels) == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_clustering_cost_is_near_brute_force_optimum(spark, folder):
    rng = random.Random(6)
    frames_df = frames(
        spark,
        *[frame(rng.randrange(4) * HOUR, source=f"cam-{n % 8}") for n in range(40)],
    )
    profiles = np.array([profile for *_, profile in rows(daily_profiles(frames_df))])
    min_cost = min(
        spread(profiles, split) for split in itertools.product(range(3), repeat=8)
    )

    assignments = rows(cluster_cameras(frames_df, folder))

    labels = [cluster for _, _, cluster, _ in assignments]
    assert list(dict.fromkeys(labels)) == [0, 1, 2]
    assert spread(profiles, labels) <= 1.1 * min_cost
    assert_rows(cluster_cameras(frames_df.repartition(5), folder), assignments)


def test_cameras_are_assigned_to_nearest_centroid(spark, folder, data_dir):
    frames_df = load_frames(spark, data_dir)
    profiles = np.array([profile for *_, profile in rows(daily_profiles(frames_df))])
    _, _, labels, distances = map(
        np.array, zip(*rows(cluster_cameras(frames_df, folder)))
    )

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(3)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(distances, centroid_distances.min(axis=1))
    assert np.allclose(
        [centroid for *_, centroid in rows(spark.read.parquet(folder))], centroids
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark, folder):
    source_hours = {"a": [0, 1, 1], "b": [5], "c": [0, 1, 1] * 2}
    logs = [
        frame(h * HOUR, source=source)
        for source, hours in source_hours.items()
        for h in hours
    ]
    assert_rows(
        cluster_cameras(
            frames(spark, *logs, frame(0, source="d", timestamp=None)), folder
        ),
        [("a", 3, 0, 0.0), ("b", 1, 1, 0.0), ("c", 6, 0, 0.0)],
    )


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, large_data_dir):
    week = queries.forecast_traffic(spark, large_data_dir).toArrow().to_pandas()
    assert (week.groupby("site").size() == 168).all()

    def sse(predicted):
        return ((week.actual - predicted) ** 2).sum()

    assert sse(week.forecast) <= 0.8 * sse(week.last_week)
    assert sse(week.forecast) <= 0.8 * sse(
        week.groupby("site").actual.transform("mean")
    )


def test_forecast_does_not_leak_future_data(spark, odd_dir):
    frames_df = load_frames(spark, odd_dir)
    cameras_df = load_cameras(spark, odd_dir)
    augmented_df = frames_df.unionByName(frames(spark, *[frame(0)] * 50))
    baseline, actual = (
        rows(forecast_traffic(df, cameras_df, date(2024, 11, 18), START.date()))
        for df in (frames_df, augmented_df)
    )
    assert sum(row[2] for row in actual) == sum(row[2] for row in baseline) + 50
    assert [row[4] for row in baseline] == pytest.approx([row[4] for row in actual])
    assert len(baseline) == 3 * 168 and min(row[4] for row in baseline) >= 0
