"""Cluster the watched tables by size, refresh rate and change volume."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.state.folders import materialize

PROFILE_FEATURES = ("max_row_count", "refresh_count", "changed_keys")

# Floating-point sums vary slightly with partitioning, so round means and costs for determinism.
ROUNDING_DECIMALS = 9

Centroids = tuple[tuple[float, ...], ...]


def build_refresh_profiles(heartbeats: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each polled table's all-time max row count, refresh count and changed key count."""
    table_stats = heartbeats.groupBy("target_table").agg(
        F.max("row_count").alias("max_row_count"),
        F.count_distinct("max_source_ts").alias("refresh_count"),
    )
    churn = changes.groupBy("target_table").agg(
        F.count_distinct("row_pk").alias("changed_keys")
    )
    return table_stats.join(churn, "target_table", "left").fillna(0, "changed_keys")


def refresh_profile_clusters(
    heartbeats: DataFrame, changes: DataFrame, k: int = 3
) -> DataFrame:
    """Return refresh profiles with a `cluster_id` for tables that could share a refresh strategy."""
    return k_means(
        materialize(build_refresh_profiles(heartbeats, changes)), PROFILE_FEATURES, k
    )


def k_means(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    num_restarts: int = 64,
    max_passes: int = 1000,
) -> DataFrame:
    """Run deterministic k-means on the log-scaled, standardised counts in `feature_cols`.

    `df` should be materialised. A single run can converge to a poor local optimum, so
    `num_restarts` runs with k-means++ initialisation share each pass over the data. Only their
    centroids and costs are collected to the driver.

    Raises:
        RuntimeError: if a run has not converged after `max_passes`.
    """
    features = _standardize_features(
        df, [F.log1p(F.greatest(name, F.lit(0))) for name in feature_cols]
    )
    points = df.select(features.alias("point"), F.xxhash64(*df.columns).alias("name"))
    active_runs, converged_runs = _init_centroids(points, k, num_restarts), []
    if not active_runs:
        return df.withColumn("cluster_id", F.lit(0))
    for _ in range(max_passes):
        means = [list(centroids) for centroids in active_runs]
        costs = [0.0] * len(active_runs)
        clusters = _assign_clusters_per_run(points, active_runs).groupBy(
            "run", "nearest.cluster"
        )
        mean_exprs = [F.avg(F.col("point")[dim]) for dim in range(len(feature_cols))]
        for run, cluster, cost, *mean in clusters.agg(
            F.sum("nearest.distance"), *mean_exprs
        ).collect():
            means[run][cluster] = _round_point(mean)
            costs[run] += cost
        run_results = list(
            zip(active_runs, map(tuple, map(sorted, means)), costs, strict=True)
        )
        converged_runs += [
            (round(cost, ROUNDING_DECIMALS - 3), new)
            for old, new, cost in run_results
            if old == new
        ]
        active_runs = sorted({new for old, new, _ in run_results if old != new})
        if not active_runs:
            best_centroids = _centroids_literal([min(converged_runs)[1]])[0]
            return df.withColumn(
                "cluster_id", _nearest_centroid(features, best_centroids)["cluster"]
            )
    raise RuntimeError(f"the clusters have not settled after {max_passes} passes")


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> Column:
    stats = [
        F.struct(F.avg(col), F.stddev_pop(col), F.max(col) > F.min(col))
        for col in features
    ]
    scaled = [
        (feature - mean) / stddev if has_variance else feature * 0
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first(), strict=True
        )
    ]
    return F.array([F.round(feature, ROUNDING_DECIMALS) for feature in scaled])


def _init_centroids(points: DataFrame, k: int, num_restarts: int) -> list[Centroids]:
    """Choose each run's initial centroids with k-means++.

    Points are weighted by their squared distance to the nearest centroid chosen so far. For the
    weighted sample, each point draws an exponential variate at that rate and the minimum is chosen.
    """
    runs: list[Centroids] = [()] * num_restarts
    weight = F.coalesce("nearest.distance", F.lit(1.0))
    for centroid_index in range(k):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("name", "run", F.lit(centroid_index)), 11)
            + 1
        ) / 2.0**53
        candidates = (
            _assign_clusters_per_run(points, runs).where(weight > 0).groupBy("run")
        )
        for run, point in candidates.agg(
            F.min_by("point", -F.log(uniform) / weight)
        ).collect():
            runs[run] += (tuple(point),)
    return sorted({tuple(sorted(centroids)) for centroids in runs if centroids})


def _assign_clusters_per_run(points: DataFrame, runs: Sequence[Centroids]) -> DataFrame:
    """Return one row per point and `run`, with the point's `nearest` centroid in that run."""
    exploded = points.select(
        "*", F.posexplode(_centroids_literal(runs)).alias("run", "centres")
    )
    return exploded.withColumn(
        "nearest", _nearest_centroid(F.col("point"), F.col("centres"))
    )


def _nearest_centroid(point: Column, centroids: Column) -> Column:
    """Return the nearest centroid's squared `distance` and `cluster` index, or null if none."""

    def compute_distance(centroid, cluster_index):
        squared_diffs = F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), cluster_index.alias("cluster"))

    return F.array_min(F.transform(centroids, compute_distance))


def _centroids_literal(runs: Sequence[Centroids]) -> Column:
    return F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")


def _round_point(point: Sequence[float]) -> tuple[float, ...]:
    return tuple(round(value, ROUNDING_DECIMALS) for value in point)
