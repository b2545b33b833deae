"""Tests comparing the skew-resistant operators with naive reference implementations."""

import itertools
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stampwatch.operators import key_search, sequences
from stampwatch.operators.co_refresh import co_refresh_groups
from stampwatch.operators.components import connected_components
from stampwatch.operators.percentiles import ranked_percentile, with_ranks
from stampwatch.operators.profiling import key_inversion_rate
from stampwatch.state.folders import scratch_space
from tests.support import make_timestamp, create_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def timeline(spark):
    """Return three groups with tied timestamps, single-row and empty hours, and mostly null values."""
    rng = Random(1)
    minutes = [0, 1, 59, 60, 61, 330] * 20 + list(range(400, 4000, 50))
    timestamps = [make_timestamp("00:00") + timedelta(minutes=n) for n in minutes]
    choice = rng.choice
    rows = [
        (choice(["a", "b", None]), choice(timestamps), n, choice([None, None, n % 9]))
        for n in range(400)
    ]
    return create_df(spark, "k string, t timestamp_ntz, n long, v long", rows)


def test_window_aggregates_match_native_window_functions(timeline):
    actual_df = sequences.with_window_aggregates(
        timeline,
        ["k"],
        ["t", "n"],
        total=sequences.preceding_sum("v"),
        greatest=sequences.preceding_max("v"),
        overall=sequences.group_sum("v"),
    )
    group_window = Window.partitionBy("k")
    preceding_window = group_window.orderBy("t", "n").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_columns = [
        F.sum("v").over(preceding_window),
        F.max("v").over(preceding_window),
        F.sum("v").over(group_window),
    ]
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        timeline.select("*", *expected_columns)
    )


@pytest.mark.parametrize("condition", ["true", "previous.n < n"])
def test_with_previous_row_matches_native_lag(timeline, condition):
    actual_df = sequences.with_previous_row(
        timeline, ["k"], ["t", "n"], ["n", "v"], F.expr(condition)
    )
    lagged = F.lag(F.struct("n", "v")).over(Window.partitionBy("k").orderBy("t", "n"))
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        timeline.withColumn("previous", lagged).where(condition)
    )


@pytest.mark.parametrize("member", ["v > 2", "v IS DISTINCT FROM 4", "true"])
def test_streaks_match_sequential_scan_of_each_group(timeline, member):
    expected = []
    sorted_rows = collect_sorted_tuples(
        timeline.withColumn("inside", F.expr(member)), "k", "t", "n", "inside"
    )
    for key, group in itertools.groupby(sorted_rows, lambda row: row[0]):
        runs = [
            list(run) for _, run in itertools.groupby(group, lambda row: bool(row[3]))
        ]
        for run in runs:
            if run[0][3]:
                expected.append(
                    (key, len(run), run is runs[-1], sum(row[2] for row in run))
                )
    actual_df = sequences.find_streaks(
        timeline, ["k"], ["t", "n"], F.expr(member), total=(F.sum, "n")
    )
    assert Counter(collect_sorted_tuples(actual_df)) == Counter(expected)


def test_ranked_percentiles_match_numpy(spark):
    rng = Random(2)
    groups = {
        n: [rng.randrange(-50, 50) ** 3 for _ in range(n)] for n in (1, 2, 7, 500)
    }
    rows = [(size, v) for size, group in groups.items() for v in [*group, None]] + [
        (0, None)
    ]
    histogram_df = (
        create_df(spark, "k int, v long", rows)
        .groupBy("k", "v")
        .agg(F.count("*").alias("n"))
    )
    quantiles = [0, 0.5, 0.95, 1]
    actual_df = (
        with_ranks(histogram_df, ["k"], "v", band_width=1000)
        .groupBy("k")
        .agg(F.array(*[ranked_percentile("v", quantile) for quantile in quantiles]))
    )
    expected = {
        n: pytest.approx(np.quantile(group, quantiles)) for n, group in groups.items()
    }
    assert dict(actual_df.collect()) == {0: [None] * 4, **expected}


def test_connected_components_converges_quickly_on_long_chain(spark):
    chain_edges = itertools.pairwise(range(100))
    star_edges = [(1000, 1000 + n) for n in range(1, 50)]
    materialized_dfs = []
    with scratch_space(spark) as materialize:
        edges_df = create_df(spark, "a int, b int", [*chain_edges, *star_edges])
        components_df = connected_components(
            edges_df, lambda df: materialized_dfs.append(df) or materialize(df)
        )
        sizes_df = (
            components_df.groupBy("component")
            .agg(F.min("node"), F.count("*"))
            .drop("component")
        )
        assert collect_sorted_tuples(sizes_df) == [(0, 100), (1000, 50)]
    assert len(materialized_dfs) < 40


def test_co_refresh_groups_match_pairwise_comparison(spark):
    rng = Random(3)
    refresh_times = {"half": {1000}, "whole": {1000, 1001}, "third": {1001, 1002}}
    for n in range(40):
        start = rng.choice([0, 20, 40, 300, 600])
        sampled_minutes = {
            minute for minute in range(start, start + 150) if rng.random() < 0.68
        }
        refresh_times[f"T{n:02}"] = sampled_minutes | {999}
    refresh_times["twin"] = refresh_times["T00"]
    neighbors = {
        a: {
            b
            for b in refresh_times
            if a != b
            and 2 * len(a_times & refresh_times[b]) >= len(a_times | refresh_times[b])
        }
        for a, a_times in refresh_times.items()
    }
    groups = {name: {name} for name in refresh_times}
    for _ in refresh_times:
        groups = {
            name: group.union(*map(neighbors.get, group))
            for name, group in groups.items()
        }
    rows = [
        (t, make_timestamp("00:00") + timedelta(minutes=minute))
        for t in refresh_times
        for minute in refresh_times[t]
    ]
    heartbeats_df = create_df(
        spark, "target_table string, max_source_ts timestamp_ntz", rows
    )
    assert collect_sorted_tuples(co_refresh_groups(heartbeats_df)) == [
        (t, len(refresh_times[t]), len(neighbors[t]), min(groups[t]), len(groups[t]))
        for t in sorted(refresh_times)
    ]


def test_key_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(key_search, "SETS_PER_SCAN", 9)
    rng = Random(4)
    rows = [
        [rng.choice([None, *range(n)]) for n in (2, 9, 30, 200, 9000)]
        for _ in range(400)
    ]
    distinct_counts = {
        indices: len({tuple(row[i] for i in indices) for row in rows})
        for size in range(1, 6)
        for indices in itertools.combinations(range(5), size)
    }
    keys = [indices for indices, count in distinct_counts.items() if count >= 398]
    expected = [
        (",".join(sorted("edcba"[i] for i in key)), len(key), distinct_counts[key], 400)
        for key in keys
        if not any(set(other) < set(key) for other in keys)
    ]
    source_df = create_df(spark, "e int, d int, c int, b int, a int", rows)
    assert len(expected) > 1
    assert collect_sorted_tuples(
        key_search.find_candidate_keys(source_df, Fraction(398, 400))
    ) == sorted(expected)


def test_key_search_prunes_non_unique_branches_on_wide_table(spark):
    # Each filler column has many distinct values, but together they have only 100 combinations.
    filler_exprs = [f"hash(id % 100, {n}) % 30 AS filler_{n}" for n in range(39)]
    source_df = spark.range(1000).selectExpr("id", *filler_exprs)
    assert collect_sorted_tuples(key_search.find_candidate_keys(source_df)) == [
        ("id", 1, 1000, 1000)
    ]


def test_key_inversion_rate_across_full_id_range(spark):
    rng = Random(5)
    ids = [
        rng.randrange(-(2**bits), 2**bits)
        for bits in (3, 18, 34, 50, 63)
        for _ in range(60)
    ]
    rows = [(key, rng.randrange(20)) for key in ids]
    inversions = sum(b < a for (_, a), (_, b) in itertools.pairwise(sorted(rows)))
    source_df = create_df(spark, "id long, t int", [*rows, (None, 1), (1, None)])
    actual_df = key_inversion_rate(source_df, ["id"], "t")
    assert collect_sorted_tuples(actual_df) == [
        ("id", 299, inversions, inversions / 299)
    ]
