"""Tests validating sketches and models against exact counts, exhaustive search and held-out data."""

import itertools
from datetime import timedelta
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stampwatch.functions.times import timestamp_ntz_literal
from stampwatch.model import CHANGE_LOG, HEARTBEAT_LOG
from stampwatch.operators import (
    clusters,
    forecast,
    key_filter,
    latency_limits,
    strategy,
    summaries,
)
from stampwatch.operators.profiling import key_profile_approx
from stampwatch.queries import (
    changes,
    changes_sql,
    detection,
    detection_sql,
    downstream,
    downstream_sql,
    freshness,
    freshness_sql,
    profiling,
)
from tests.support import (
    assert_tables_equal,
    make_timestamp,
    index_by_key,
    create_df,
    run_on_datasets,
    collect_sorted_tuples,
)


def test_approx_distinct_counts_are_accurate_for_all_columns(datasets):
    for dataset, result in run_on_datasets(profiling.key_profile_approx, datasets):
        assert len(result) == 25
        for (table, column), row in index_by_key(
            result, "table_name", "column_name"
        ).items():
            count_exprs = f"count(*) AS n, count({column}) AS filled, count(DISTINCT {column}) AS exact"
            row_count, non_null_count, distinct_count = (
                dataset.sql(f"SELECT {count_exprs} FROM {table}")
                .to_pylist()[0]
                .values()
            )
            assert (row["row_count"], row["null_count"]) == (
                row_count,
                row_count - non_null_count,
            )
            assert row["approx_distinct"] == pytest.approx(
                distinct_count, rel=0.03, abs=2
            )
            assert row["approx_distinct"] <= non_null_count


def test_approx_distinct_counts_are_accurate_beyond_sketch_size(spark):
    source_df = spark.range(1_000_000).selectExpr(
        "id", "string(id DIV 4) AS `odd.name`"
    )
    estimates = dict(
        collect_sorted_tuples(
            key_profile_approx(source_df), "column_name", "approx_distinct"
        )
    )
    assert estimates == pytest.approx({"id": 1_000_000, "odd.name": 250_000}, rel=0.03)


def test_changed_key_estimates_are_close_to_exact_counts(datasets):
    for dataset, result in run_on_datasets(changes.changed_keys_approx, datasets):
        expected = dataset.sql(changes_sql.EXACT_CHANGED_KEYS)
        assert_tables_equal(result.select(range(3)), expected.select(range(3)), dataset)
        exact = index_by_key(expected, "target_table", "change_day")
        for key, row in index_by_key(result, "target_table", "change_day").items():
            for column in ("keys_1d", "keys_7d", "keys_30d"):
                assert row[column] == pytest.approx(exact[key][column], rel=0.05, abs=3)


def test_daily_summaries_stay_small_and_accurate_at_high_volume(spark):
    events_df = spark.range(900_000).select(
        F.lit("T").alias("target_table"),
        F.expr("string(id DIV 2)").alias("row_pk"),
        (
            timestamp_ntz_literal(make_timestamp("12:00"))
            + F.expr("id % 3 * INTERVAL 1 DAY")
        ).alias("observed_at"),
        F.col("id").alias("observation_latency_sec"),
    )
    keys_df = summaries.daily_key_summaries(events_df)
    latency_df = summaries.daily_latency_summaries(events_df)
    assert keys_df.agg(F.max(F.length("key_sketch"))).first()[0] < 17_000
    assert latency_df.agg(F.max(F.length("latency_sketch"))).first()[0] < 25_000
    weekly_counts = [
        n
        for _, n in collect_sorted_tuples(
            summaries.changed_keys(keys_df), "change_day", "keys_7d"
        )
    ]
    assert weekly_counts == pytest.approx([300_000, 450_000, 450_000], rel=0.05)
    for month in summaries.monthly_latency(latency_df).collect():
        percentiles = month.p50_latency_sec, month.p95_latency_sec
        assert percentiles == pytest.approx((450_000, 855_000), abs=9_000)


def test_hot_row_estimates_are_within_error_bounds(datasets):
    for dataset, result in run_on_datasets(changes.hot_rows_approx, datasets):
        exact = index_by_key(
            dataset.sql(changes_sql.EVENTS_PER_KEY), "target_table", "row_pk"
        )
        total = sum(row["events"] for row in exact.values())
        reported = index_by_key(result, "target_table", "row_pk")
        assert set(reported) >= {
            key for key, row in exact.items() if row["events"] > total / 1000
        }
        for key, row in reported.items():
            assert row["log_rows"] == total
            assert exact[key]["events"] >= total / 2000
            assert row["approx_events"] == pytest.approx(
                exact[key]["events"], abs=total / 2000
            )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 990 = 0 THEN 'everywhere' WHEN id < 1020 THEN 'in one task'
                  WHEN id % 2100 = 1 THEN 'lukewarm' ELSE string(id) END AS row_pk"""
    events_df = spark.range(1_000_000, numPartitions=4).selectExpr(
        "'T' AS target_table", key_expr
    )
    actual = dict(
        collect_sorted_tuples(
            summaries.find_hot_keys(events_df), "row_pk", "approx_events"
        )
    )
    assert actual == pytest.approx({"everywhere": 1011, "in one task": 1018}, abs=250)


def test_approx_insert_detection_has_no_false_positives_and_few_misses(datasets):
    union_sql = f"FROM ({detection_sql.SEED_SEEN_KEYS}) UNION FROM ({detection_sql.SEED_RECENT_KEYS})"
    new_keys_sql = f"SELECT target_table, pk_value AS row_pk FROM ({union_sql})"
    for dataset, result in run_on_datasets(detection.detect_inserts_approx, datasets):
        exact = set(index_by_key(dataset.sql(new_keys_sql), "target_table", "row_pk"))
        detected = set(index_by_key(result, "target_table", "row_pk"))
        assert detected <= exact
        assert len(exact - detected) <= 0.0007 * len(exact) + 2


@pytest.mark.parametrize("broadcast_blocks", [0, key_filter.MAX_BROADCAST_BLOCKS])
def test_key_filter_is_compact_with_low_false_positive_rate(
    spark, folder, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    keys_df = spark.range(600_000).selectExpr(
        "id", "'T' AS target_table", "string(id) AS row_pk"
    )
    seen_df = keys_df.where("id < 300000")
    filter_df = (folder / "filter").store(
        key_filter.build_key_filter(seen_df.union(seen_df))
    )
    assert (
        sum(file.stat().st_size for file in Path(folder.path).rglob("*.parquet"))
        < 4 * 300_000
    )
    stats_df = key_filter.keys_not_in_filter(keys_df, filter_df).selectExpr(
        "min(int(row_pk))", "count(*)"
    )
    min_key, count = stats_df.first()
    assert min_key >= 300_000
    assert count >= 300_000 * (1 - 0.0001)


def test_cycle_forecast_matches_or_beats_median_baseline(datasets, sample):
    def total_absolute_error(forecasts):
        rows = forecasts.to_pylist()
        return sum(
            abs(row["actual_cycle_sec"] - row["predicted_cycle_sec"]) for row in rows
        )

    for dataset, result in run_on_datasets(freshness.cycle_forecast, datasets):
        baseline = dataset.sql(freshness_sql.MEDIAN_CYCLE_FORECAST)
        assert_tables_equal(result.select(range(4)), baseline.select(range(4)), dataset)
        assert all(
            0 <= value < np.inf for value in result["predicted_cycle_sec"].to_pylist()
        )
        assert total_absolute_error(result) <= (
            1 if dataset is sample else 1.05
        ) * total_absolute_error(baseline)


def test_cycle_model_predicts_shorter_cycle_after_late_refresh(spark):
    schema = """heartbeat_id string, target_table string, cycle_start timestamp_ntz,
                cycle_sec long, opening_staleness_sec long"""
    train_rows = [
        ("", "T", make_timestamp("03:00"), 900 - staleness, staleness)
        for staleness in range(100, 500, 5)
    ]
    model = forecast.fit_cycle_model(create_df(spark, schema, train_rows))
    test_rows = [
        ("night", "T", make_timestamp("04:00"), 0, 400),
        ("office hours", "T", make_timestamp("15:00"), 0, 400),
    ]
    forecasts_df = forecast.forecast_cycles(create_df(spark, schema, test_rows), model)
    assert collect_sorted_tuples(
        forecasts_df, "heartbeat_id", "predicted_cycle_sec"
    ) == [
        ("night", 500),
        ("office hours", 602.5),
    ]


def test_latency_limits_match_or_beat_single_limit_baseline(datasets):
    def pinball_loss(predictions):
        residuals = np.array(predictions["latency_sec"]) - np.array(
            predictions["limit_sec"]
        )
        return np.maximum(0.95 * residuals, -0.05 * residuals).sum()

    for dataset, result in run_on_datasets(changes.learned_latency_limits, datasets):
        baseline = dataset.sql(changes_sql.SINGLE_LATENCY_LIMIT)
        assert_tables_equal(result.select(range(3)), baseline.select(range(3)), dataset)
        assert all(
            r["unusual"] == (r["latency_sec"] > r["limit_sec"])
            for r in result.to_pylist()
        )
        assert pinball_loss(result) <= 1.05 * pinball_loss(baseline)


def test_latency_limits_vary_by_table_and_hour_without_overfitting_one_load(spark):
    def make_event(table, time_of_day, latency, days_ago=0):
        observed_at = make_timestamp(time_of_day) - timedelta(days=days_ago)
        return (
            "",
            table,
            "U",
            "1",
            observed_at - timedelta(seconds=latency),
            "U",
            observed_at,
            None,
        )

    patterns = [("A", "03:00", 10), ("A", "04:00", 50), ("B", "03:00", 900)]
    recurring_events = [
        make_event(*pattern, days_ago)
        for pattern in patterns
        for days_ago in range(1, 21)
    ] * 10
    one_off_load = [make_event("A", "09:00", 1, days_ago=1)] * 200
    limits = latency_limits.fit_latency_limits(
        create_df(spark, CHANGE_LOG.schema, recurring_events + one_off_load)
    )
    test_events = [
        make_event("A", "03:30", 11),
        make_event("A", "09:00", 12),
        make_event("C", "03:30", 13),
    ]
    flagged_df = latency_limits.flag_unusual_latency(
        create_df(spark, CHANGE_LOG.schema, test_events), limits
    )
    assert collect_sorted_tuples(flagged_df, "limit_sec", "unusual") == [
        (10, True),
        (50, False),
        (900, False),
    ]


def standardise(counts):
    points = np.log1p(np.array(counts, dtype=float))
    return (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0), points.std(axis=0), 1
    )


def compute_inertia(points, labels):
    return sum(
        len(p := points[labels == label]) * p.var(axis=0).sum() for label in set(labels)
    )


def compute_optimal_inertia(points):
    """Return the minimum inertia over all assignments of the points to three clusters."""
    assignments = [
        (0, *rest) for rest in itertools.product(range(3), repeat=len(points) - 1)
    ]
    one_hot = np.eye(3)[assignments]
    sums = one_hot.transpose(0, 2, 1) @ points
    sizes = one_hot.sum(axis=1).clip(1)
    return (points**2).sum() - ((sums**2).sum(axis=2) / sizes).sum(axis=1).max()


def assert_converged(points, labels):
    cluster_ids = range(min(3, len(np.unique(points, axis=0))))
    assert set(labels) == set(cluster_ids)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in cluster_ids]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()


def test_refresh_profile_clusters_minimize_inertia(datasets):
    for dataset, result in run_on_datasets(
        downstream.refresh_profile_clusters, datasets
    ):
        assert_tables_equal(
            result.drop_columns("cluster_id"),
            dataset.sql(downstream_sql.REFRESH_PROFILES),
        )
        if len(result):
            points = standardise(result.select(clusters.PROFILE_FEATURES).to_pandas())
            labels = np.array(result["cluster_id"])
            assert_converged(points, labels)
            assert compute_inertia(points, labels) == pytest.approx(
                compute_optimal_inertia(points)
            )


def test_k_means_clusters_ten_thousand_tables(spark):
    rng = Random(0)
    sizes = [10] * 9000 + [10_000] * 900 + [10_000_000] * 100
    rows = [
        (n, *rng.choices(range(size, 3 * size), k=2), 7) for n, size in enumerate(sizes)
    ]
    tables_df = create_df(spark, "n int, a long, b long, constant long", rows)

    def get_cluster_labels(df):
        return [
            row[-1]
            for row in collect_sorted_tuples(
                clusters.k_means(df, ["a", "b", "constant"], 3)
            )
        ]

    labels = get_cluster_labels(tables_df)
    assert len(set(zip(sizes, labels, strict=True))) == len(set(labels)) == 3
    assert get_cluster_labels(tables_df.repartition(3)) == labels
    assert_converged(standardise([row[1:] for row in rows]), np.array(labels))
    with pytest.raises(RuntimeError, match="not settled"):
        clusters.k_means(tables_df, ["a", "b"], 3, max_passes=1)


def test_k_means_handles_fewer_distinct_points_than_clusters(spark):
    tables_df = create_df(spark, "a long", [(5,), (5,), (900,)])
    assert collect_sorted_tuples(clusters.k_means(tables_df, ["a"], 3)) == [
        (5, 0),
        (5, 0),
        (900, 1),
    ]


def test_every_polled_table_gets_a_refresh_strategy(datasets):
    for dataset, result in run_on_datasets(downstream.refresh_bucket_choice, datasets):
        input_columns = ["target_table", "row_count", "churn"]
        expected = dataset.sql(downstream_sql.REFRESH_STRATEGY_INPUTS)
        assert_tables_equal(
            result.select(input_columns), expected.select(input_columns), dataset
        )
        assert set(result["strategy"].to_pylist()) <= {
            "full_swap",
            "incremental",
            "lazy",
        }


def test_refresh_strategy_depends_on_size_churn_and_drift(spark):
    as_of = make_timestamp("00:00")
    # Table name -> (row count, hours with changes in the last week, changed keys per such hour).
    table_profiles = {
        "QUIET": (10**6, 2, 1),
        "TINY": (50, 100, 1),
        "LARGE": (10**6, 100, 1),
        "CHURNING": (6_000, 10, 500),
        "LEAKY": (10**6, 100, 1),
    }
    heartbeats = [
        (name, name, "TS", as_of, row_count, None, None, None, as_of, 0)
        for name, (row_count, _, _) in table_profiles.items()
    ]
    events = [
        ("", name, "U", f"{hour}-{key}", None, "U", as_of - timedelta(hours=hour), None)
        for name, (_, active_hours, keys_per_hour) in table_profiles.items()
        for hour, key in itertools.product(range(active_hours), range(keys_per_hour))
    ]
    drift_rates = [("LEAKY", 0.2), ("LARGE", 0.0)]
    drift_df = create_df(
        spark, "target_table string, unlogged_drift double", drift_rates
    )
    log_dfs = create_df(spark, HEARTBEAT_LOG.schema, heartbeats), create_df(
        spark, CHANGE_LOG.schema, events
    )
    strategies_df = strategy.choose_refresh_strategy(*log_dfs, as_of, drift_df)
    assert collect_sorted_tuples(
        strategies_df, "target_table", "strategy", "reason"
    ) == [
        ("CHURNING", "full_swap", "reload_cheaper"),
        ("LARGE", "incremental", "merge_cheaper"),
        ("LEAKY", "full_swap", "log_incomplete"),
        ("QUIET", "lazy", "seldom_changes"),
        ("TINY", "full_swap", "reload_cheaper"),
    ]
