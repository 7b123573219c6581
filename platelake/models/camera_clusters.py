"""K-means clustering of cameras by daily traffic profile.

A single k-means run can converge to a poor local optimum, and MLlib's initialization depends on
partitioning, so the same rows may produce different clusters. This module seeds several runs from
hashes of the camera names and iterates them together, one Spark job per iteration. Only the
centroids are collected to the driver.
"""

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, from_json, lit, pmod, posexplode
from pyspark.sql.types import ArrayType

from platelake.functions.times import HOUR, time_bucket
from platelake.operators.detections import frames_with_valid_time
from platelake.runtime import literal_table, materialize
from platelake.schemas import DOUBLE, INT, LONG, record
from platelake.sources.partitioned import save

CENTROID_SCHEMA = record(cluster=INT, cameras=LONG, centre=ArrayType(DOUBLE))

_HOURS = range(24)
_NUM_RUNS = 8
# Floating-point sums vary slightly with row order. Rounding to this precision is reproducible.
_ROUNDING_DIGITS = 12

# Centroid coordinates, indexed by run, cluster and hour.
CentroidsByRun = list[list[list[float]]]


def daily_profiles(frames: DataFrame) -> DataFrame:
    """Return each camera's `frames` count and `profile`, its share of frames by UTC hour of day."""
    hour = pmod(time_bucket("event_time", HOUR), len(_HOURS)).alias("hour")
    shares = [expr(f"sum(if(hour = {h}, count, 0)) / sum(count)") for h in _HOURS]
    return (
        frames_with_valid_time(frames)
        .groupBy("source", hour)
        .count()
        .groupBy("source")
        .agg(F.sum("count").alias("frames"), array(*shares).alias("profile"))
    )


def cluster_cameras(
    frames: DataFrame, centroids_path: str, num_clusters: int = 3
) -> DataFrame:
    """Return each camera's `cluster` and its `distance` to the centroid.

    Centroids are written to `centroids_path`. Clusters are numbered in order of their minimum
    `source`. There are fewer than `num_clusters` only if there are fewer distinct profiles.
    """
    profiles = materialize(daily_profiles(frames))
    clusters = _fit_best_clustering(profiles, _init_centroids(profiles, num_clusters))
    rows = [
        (cluster_id, row.cameras, row.centre) for cluster_id, row in enumerate(clusters)
    ]
    save(literal_table(frames.sparkSession, CENTROID_SCHEMA, rows), centroids_path)
    return _assign_clusters(profiles, [[row.centre for row in clusters]]).selectExpr(
        "source", "frames", "cluster", "sqrt(error) AS distance"
    )


def _assign_clusters(profiles: DataFrame, runs: CentroidsByRun) -> DataFrame:
    """Assign each profile its nearest `cluster` per `run`, with the squared distance as `error`."""
    centroids = from_json(lit(json.dumps(runs)), "array<array<array<double>>>")
    squared_distances = expr(
        """transform(centres, centre -> aggregate(
               zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x))"""
    )
    return (
        profiles.select("*", posexplode(centroids).alias("run", "centres"))
        .withColumn("errors", squared_distances)
        .selectExpr(
            *profiles.columns,
            "run",
            "int(array_position(errors, array_min(errors)) - 1) AS cluster",
            "array_min(errors) AS error",
        )
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> CentroidsByRun:
    """Initialize centroids with k-means++, sampling in proportion to squared distance."""
    runs: CentroidsByRun = [[] for _ in range(_NUM_RUNS)]
    for cluster_id in range(num_clusters):
        uniform_sql = (
            f"(pmod(xxhash64(source, run, {cluster_id}), 1000000) + 0.5D) / 1000000"
        )
        sample_sql = (
            f"max_by(profile, struct(coalesce(error, 1) / -ln({uniform_sql}), source))"
        )
        candidates = _assign_clusters(profiles, runs).filter(
            "error IS NULL OR error > 0"
        )
        for run, profile in candidates.groupBy("run").agg(expr(sample_sql)).collect():
            runs[run].append(profile)
    return runs


def _fit_best_clustering(profiles: DataFrame, runs: CentroidsByRun) -> list:
    """Run Lloyd's algorithm to convergence and return the best run's clusters."""
    mean = array(
        *[expr(f"round(avg(profile[{hour}]), {_ROUNDING_DIGITS})") for hour in _HOURS]
    )
    converged, visited = [], set()
    while runs:
        visited.update(map(repr, runs))
        by_cluster = _assign_clusters(profiles, runs).groupBy("run", "cluster")
        clusters_by_run = defaultdict(list)
        for row in by_cluster.agg(
            F.min("source").alias("lowest_source"),
            count("*").alias("cameras"),
            F.round(F.sum("error"), _ROUNDING_DIGITS).alias("error"),
            mean.alias("centre"),
        ).collect():
            clusters_by_run[row.run].append(row)

        next_runs = {}
        for run, clusters in clusters_by_run.items():
            clusters.sort(key=lambda row: row.lowest_source)
            centroids = [row.centre for row in clusters]
            if centroids == runs[run]:
                converged.append(clusters)
            elif repr(centroids) not in visited:
                next_runs[repr(centroids)] = centroids
        runs = list(next_runs.values())

    def cost(clusters: list) -> tuple:
        return (
            -len(clusters),
            sum(row.error for row in clusters),
            [row.centre for row in clusters],
        )

    return min(converged, key=cost, default=[])
